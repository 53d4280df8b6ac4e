-- Purchase value per marketing channel under three rules, looking back a week.
-- uses: channel_touches
WITH pairs AS (
    SELECT coalesce(t.channel, 'unattributed') AS channel, p.value_cents,
           row_number() OVER (PARTITION BY p.event_id ORDER BY t.ts, t.event_id) AS place,
           count(*) OVER (PARTITION BY p.event_id) AS places
    FROM (FROM clean_events WHERE event_type = 'purchase') p
    LEFT JOIN channel_touches t
      ON t.user_id = p.user_id AND t.ts BETWEEN p.ts - INTERVAL 7 DAY AND p.ts
)
SELECT channel, coalesce(max(touches), 0) AS touches,
       coalesce(sum(value_cents) FILTER (place = 1), 0)::BIGINT AS first_cents,
       coalesce(sum(value_cents) FILTER (place = places), 0)::BIGINT AS last_cents,
       coalesce(sum(value_cents / places), 0) AS linear_cents
FROM pairs
FULL JOIN (SELECT channel, count(*) AS touches FROM channel_touches GROUP BY ALL) USING (channel)
GROUP BY channel

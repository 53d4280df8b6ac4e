-- Purchases by the last view or click in the day before them.
-- uses: clean_events
SELECT CASE WHEN p.ts <= t.ts + INTERVAL 24 HOUR THEN t.event_type ELSE 'direct' END AS touch_type,
       count(*) AS purchases, sum(p.value_cents)::BIGINT AS value_cents
FROM (FROM clean_events WHERE event_type = 'purchase') p
ASOF LEFT JOIN (
    SELECT user_id, ts, arg_max(event_type, event_id) AS event_type
    FROM clean_events WHERE event_type IN ('view', 'click') GROUP BY user_id, ts
) t ON p.user_id = t.user_id AND p.ts > t.ts
GROUP BY 1

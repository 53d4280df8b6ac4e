-- The sessions of the accepted events.
-- uses: accepted_events
WITH marked AS (
    SELECT *, CASE WHEN ts <= lag(ts) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM accepted_events
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(value_cents) FILTER (event_type = 'purchase'), 0)::BIGINT AS purchase_cents
FROM (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts) AS session_no FROM marked)
GROUP BY user_id, session_no

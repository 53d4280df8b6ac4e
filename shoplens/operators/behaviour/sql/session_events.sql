-- Clean events with their place in the user's history and the number of their session.
-- uses: clean_events
SELECT * EXCLUDE (opens),
       (sum(opens) OVER (PARTITION BY user_id ORDER BY place))::BIGINT AS session_no
FROM (
    SELECT *, row_number() OVER w AS place,
           CASE WHEN ts <= lag(ts) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM clean_events
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
)

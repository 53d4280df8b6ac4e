-- Every user's sessions, split at pauses of more than 30 minutes.
-- uses: session_events
SELECT user_id, session_no, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM session_events
GROUP BY user_id, session_no

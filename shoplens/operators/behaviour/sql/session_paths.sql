-- The routes that sessions take, with their frequency and length.
-- uses: session_events
WITH stops AS (
    SELECT user_id, session_no, event_type, min(place) AS place, count(*) AS events
    FROM session_events GROUP BY user_id, session_no, event_type
), visits AS (
    SELECT user_id, string_agg(event_type, '>' ORDER BY place) AS route, sum(events) AS events
    FROM stops GROUP BY user_id, session_no
)
SELECT route, count(*) AS sessions, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER () AS session_share, avg(events) AS avg_events
FROM visits
GROUP BY route

-- Daily and trailing seven-day users, and their ratio.
-- uses: clean_events
WITH visits AS (
    SELECT DISTINCT user_id, ts::DATE AS seen FROM clean_events
), calendar AS (
    SELECT unnest(generate_series(min(seen)::TIMESTAMP, max(seen)::TIMESTAMP, INTERVAL 1 DAY))::DATE
               AS day
    FROM visits
)
SELECT day, count(user_id) FILTER (seen = day) AS dau, count(DISTINCT user_id) AS window_users,
       dau / nullif(window_users, 0) AS stickiness
FROM calendar LEFT JOIN visits ON seen BETWEEN day - 6 AND day
GROUP BY day

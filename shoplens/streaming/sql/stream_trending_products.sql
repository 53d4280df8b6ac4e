-- The ten products with the most visitors in 24-hour windows that start every six hours.
-- uses: accepted_events
SELECT window_start,
       row_number() OVER (
           PARTITION BY window_start ORDER BY count(DISTINCT user_id) DESC, product_id
       ) AS rank_no,
       product_id, count(DISTINCT user_id) AS users
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM accepted_events
    WHERE event_type IN ('view', 'cart') AND product_id IS NOT NULL
)
GROUP BY window_start, product_id
QUALIFY rank_no <= 10

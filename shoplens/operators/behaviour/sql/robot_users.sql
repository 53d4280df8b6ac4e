-- Every user's peaks of activity, and whether they point to a robot.
-- uses: clean_events
SELECT user_id, count(*) AS events, count(DISTINCT ts::DATE) AS active_days,
       max(minute_events) AS peak_minute_events, max(day_products) AS peak_day_products,
       peak_minute_events >= 60 OR peak_day_products >= 200 OR active_days >= 90 AS suspect
FROM (
    SELECT user_id, ts,
           count(*) OVER (
               PARTITION BY user_id ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING
           ) AS minute_events,
           count(DISTINCT CASE WHEN event_type = 'view' THEN product_id END)
               OVER (PARTITION BY user_id, ts::DATE) AS day_products
    FROM clean_events
)
GROUP BY user_id

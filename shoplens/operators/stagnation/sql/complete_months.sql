-- Every month from the first order to the last month that has ended.
-- uses: order_totals
SELECT month::DATE AS month
FROM (
    SELECT unnest(generate_series(
               date_trunc('month', min(order_date))::TIMESTAMP, max(order_date)::TIMESTAMP,
               INTERVAL 1 MONTH)) AS month,
           max(order_date) AS as_of
    FROM order_totals
)
WHERE last_day(month) <= as_of

-- Days between purchases in each customer segment.
-- uses: order_totals
WITH gaps AS (
    SELECT segment,
           date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date),
                     order_date) AS gap
    FROM (SELECT DISTINCT segment, customer_id, order_date FROM order_totals)
)
SELECT segment, count(*) AS intervals, avg(gap) AS mean_days,
       list_sort(list(gap))[(count(*) * 50 + 99) // 100] AS p50_days,
       list_sort(list(gap))[(count(*) * 90 + 99) // 100] AS p90_days
FROM gaps
WHERE gap IS NOT NULL
GROUP BY segment

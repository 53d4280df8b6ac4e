-- Each customer's purchase days, orders, revenue and recency.
-- uses: order_totals
SELECT customer_id, list_sort(list(DISTINCT order_date)) AS purchase_days, count(*) AS orders,
       sum(net_cents)::BIGINT AS net_cents, max(order_date) AS last_order_date,
       max(as_of) AS as_of, date_diff('day', max(order_date), max(as_of)) AS recency_days,
       date_diff('day', min(order_date), max(order_date))
           / nullif(count(DISTINCT order_date) - 1, 0) AS mean_gap_days
FROM (SELECT *, max(order_date) OVER () AS as_of FROM order_totals)
GROUP BY customer_id

-- The monthly sales report.
-- uses: sales_lines
SELECT month, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers,
       sum(quantity)::BIGINT AS units, sum(gross_cents)::BIGINT AS gross_cents,
       sum(discount_cents)::BIGINT AS discount_cents, sum(net_cents)::BIGINT AS net_cents,
       sum(net_cents) / count(DISTINCT order_id) AS aov_cents, avg(returned::INT) AS return_rate,
       first(category ORDER BY category_cents DESC, category) AS top_category
FROM (
    SELECT *, date_trunc('month', order_date)::DATE AS month,
           sum(net_cents) OVER (PARTITION BY date_trunc('month', order_date), category)
               AS category_cents
    FROM sales_lines
)
GROUP BY month

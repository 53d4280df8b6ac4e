-- The daily sales summary, as one computation over the whole tables.
-- uses: sales_lines
SELECT order_date, category, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
       sum(discount_cents)::BIGINT AS discount_cents, sum(net_cents)::BIGINT AS net_cents
FROM sales_lines
GROUP BY order_date, category

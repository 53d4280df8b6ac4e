-- The share of each category's quarterly revenue that products in their first year bring.
-- uses: sales_lines
SELECT date_trunc('quarter', order_date)::DATE AS quarter, s.category,
       count(DISTINCT product_id) AS products,
       count(DISTINCT product_id) FILTER (order_date < launched_on + 365) AS new_products,
       sum(net_cents)::BIGINT AS net_cents,
       coalesce(sum(net_cents) FILTER (order_date < launched_on + 365), 0)::BIGINT AS new_cents,
       new_cents / nullif(sum(net_cents), 0) AS new_share
FROM sales_lines s LEFT JOIN products USING (product_id)
GROUP BY 1, 2

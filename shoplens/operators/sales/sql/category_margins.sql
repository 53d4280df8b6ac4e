-- Each category's monthly list value as discounts, refunds, cost of goods and margin.
-- uses: sales_lines
SELECT date_trunc('month', order_date)::DATE AS month, s.category,
       sum(gross_cents)::BIGINT AS gross_cents, sum(discount_cents)::BIGINT AS discount_cents,
       sum(net_cents * returned::INT)::BIGINT AS refund_cents,
       sum(net_cents * (NOT returned AND unit_cost IS NULL)::INT)::BIGINT AS uncosted_cents,
       coalesce(sum(quantity * unit_cost * 100) FILTER (NOT returned), 0)::BIGINT AS cost_cents,
       sum(net_cents)::BIGINT - refund_cents - uncosted_cents - cost_cents AS margin_cents,
       margin_cents / nullif(margin_cents + cost_cents, 0) AS margin_rate
FROM sales_lines s LEFT JOIN products USING (product_id)
GROUP BY 1, 2

-- Quarterly revenue and discounts by the tier that customers held when they ordered.
-- uses: sales_lines, customer_tier_history
SELECT date_trunc('quarter', order_date)::DATE AS quarter, coalesce(h.tier, 'none') AS tier,
       count(DISTINCT order_id) AS orders, count(DISTINCT s.customer_id) AS buyers,
       sum(net_cents)::BIGINT AS net_cents,
       sum(discount_cents) / nullif(sum(gross_cents), 0) AS discount_rate
FROM sales_lines s
LEFT JOIN customer_tier_history h ON h.customer_id = s.customer_id AND valid_from <= ordered_at
 AND coalesce(valid_to, TIMESTAMP '9999-01-01') > ordered_at
GROUP BY 1, 2

-- Buyers, orders and revenue of every complete month, zero where there are none.
-- uses: complete_months, cohort_orders
SELECT m.month, count(DISTINCT customer_id) AS buyers, count(order_id) AS orders,
       coalesce(sum(net_cents), 0)::BIGINT AS net_cents,
       coalesce(sum(net_cents) FILTER (cohort = m.month), 0)::BIGINT AS new_cents
FROM complete_months m
LEFT JOIN cohort_orders o ON o.month = m.month
GROUP BY m.month

-- Orders, buyers, revenue and average order value at five grains.
-- uses: sales_lines
SELECT grain, date_trunc(grain, order_date)::DATE AS period,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers,
       sum(net_cents)::BIGINT AS net_cents,
       sum(net_cents) / count(DISTINCT order_id) AS aov_cents
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM sales_lines)
GROUP BY 1, 2

-- Sales by category and brand, with subtotals and a grand total.
-- uses: sales_lines
SELECT category, brand, grouping(category, brand)::BIGINT AS rollup_level,
       count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
       sum(net_cents)::BIGINT AS net_cents, avg(returned::INT) AS return_rate
FROM sales_lines
GROUP BY ROLLUP (category, brand)
HAVING count(*) > 0

-- Lines, units and revenue of every order.
-- uses: sales_lines
SELECT order_id, customer_id, order_date, segment, count(*) AS lines,
       sum(quantity)::BIGINT AS units, sum(net_cents)::BIGINT AS net_cents
FROM sales_lines
GROUP BY ALL

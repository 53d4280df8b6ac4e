-- Volume, cost, revenue and returns by depth of discount.
-- uses: sales_lines
SELECT (ceil(discount_bp / 250) * 250)::BIGINT AS band_bp, count(*) AS lines,
       sum(quantity)::BIGINT AS units, sum(discount_cents)::BIGINT AS discount_cents,
       sum(net_cents)::BIGINT AS net_cents, avg(quantity) AS units_per_line,
       avg(returned::INT) AS return_rate
FROM sales_lines
GROUP BY 1

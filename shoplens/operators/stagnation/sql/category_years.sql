-- Revenue and units of each category in the two years that are compared.
-- uses: sales_lines
SELECT category,
       coalesce(sum(net_cents) FILTER (year(order_date) = 2023), 0)::BIGINT AS base_cents,
       coalesce(sum(net_cents) FILTER (year(order_date) = 2024), 0)::BIGINT AS current_cents,
       sum(quantity) FILTER (year(order_date) = 2023) AS base_units,
       sum(quantity) FILTER (year(order_date) = 2024) AS current_units
FROM sales_lines
WHERE year(order_date) IN (2023, 2024)
GROUP BY category

-- The level of discount with the most revenue per line in each category.
-- uses: sales_lines
SELECT *
FROM (
    SELECT category, discount_bp, count(*) AS lines, sum(net_cents) / count(*) AS net_cents_per_line
    FROM sales_lines GROUP BY category, discount_bp HAVING count(*) >= 30
)
QUALIFY row_number() OVER (PARTITION BY category ORDER BY net_cents_per_line DESC, discount_bp) = 1

-- The promotion calendar that the discounts actually given imply.
-- uses: sales_lines
WITH rates AS (
    SELECT category, order_date, sum(discount_cents) * 10000 // nullif(sum(gross_cents), 0) AS rate
    FROM sales_lines
    GROUP BY GROUPING SETS ((category, order_date), (category))
), promoted AS (
    SELECT d.category, d.order_date,
           d.order_date - (row_number() OVER (PARTITION BY d.category ORDER BY d.order_date))::INT
               AS run
    FROM rates d JOIN rates usual ON usual.category = d.category AND usual.order_date IS NULL
    WHERE d.rate >= usual.rate + 100
)
SELECT category, min(order_date) AS start_date, max(order_date) AS end_date
FROM promoted
GROUP BY category, run
HAVING count(*) >= 2

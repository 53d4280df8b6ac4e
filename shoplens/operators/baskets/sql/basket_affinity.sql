-- Pairs of brands that are bought together, with support, confidence and lift.
-- uses: sales_lines
WITH baskets AS (
    SELECT * FROM (SELECT DISTINCT order_id, brand FROM sales_lines)
    QUALIFY count(*) OVER (PARTITION BY order_id) <= 100
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY brand) AS n, count(DISTINCT order_id) OVER () AS total
    FROM baskets
)
SELECT a.brand AS item_a, b.brand AS item_b, count(*) AS orders, count(*) / a.total AS support,
       count(*) / a.n AS confidence, count(*) / a.n / (b.n / a.total) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.brand < b.brand
GROUP BY a.brand, b.brand, a.n, b.n, a.total
HAVING count(*) >= 2

-- Sets of two to five products that are often bought together.
-- uses: sales_lines
WITH RECURSIVE baskets AS (
    SELECT * FROM (SELECT DISTINCT order_id, product_id FROM sales_lines)
    QUALIFY count(*) OVER (PARTITION BY order_id) <= 100
), items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n,
           count(DISTINCT order_id) OVER () AS total
    FROM baskets
), grown AS (
    SELECT order_id, [product_id] AS members, n, total, n / total AS by_chance FROM items
    UNION ALL
    SELECT g.order_id, list_append(g.members, i.product_id),
           count(*) OVER (PARTITION BY g.members, i.product_id), g.total, by_chance * i.n / i.total
    FROM grown g JOIN items i ON i.order_id = g.order_id AND i.product_id > g.members[-1]
    WHERE len(g.members) < 5 AND g.n >= 5
)
SELECT array_to_string(members, ',') AS bundle, len(members) AS bundle_size, n AS orders,
       n / total AS support, n / total / min(by_chance) AS lift
FROM grown
WHERE len(members) > 1 AND n >= 5 AND n * 100000 >= total
GROUP BY members, n, total

-- The sequences of two to four categories that at least 1% of customers follow.
-- uses: sales_lines
WITH RECURSIVE bought AS (
    SELECT DISTINCT customer_id, category, order_date FROM sales_lines
), followed AS (
    SELECT customer_id, category AS route, 1::BIGINT AS route_length,
           min(order_date) AS completed_on
    FROM bought GROUP BY customer_id, category
    UNION ALL
    SELECT f.customer_id, route || '>' || category, route_length + 1, min(order_date)
    FROM followed f JOIN bought b ON b.customer_id = f.customer_id AND order_date > completed_on
    WHERE route_length < 4
    GROUP BY f.customer_id, route, category, route_length
)
SELECT route, route_length, count(*) AS customers, count(*) / total AS support
FROM (SELECT *, (SELECT count(DISTINCT customer_id) FROM bought) AS total FROM followed)
WHERE route_length > 1
GROUP BY route, route_length, total
HAVING count(*) >= 2 AND count(*) * 100 >= total

-- Customers whose usual time to buy a product again is within 30 days.
-- uses: sales_lines
WITH owned AS (
    SELECT customer_id, product_id, list_sort(list(DISTINCT order_date), 'DESC') AS bought
    FROM sales_lines WHERE NOT returned GROUP BY customer_id, product_id
), cycles AS (
    SELECT product_id,
           list_sort(list(date_diff('day', bought[2], bought[1])))[(count(*) + 1) // 2]
               AS cycle_days
    FROM owned WHERE len(bought) > 1 GROUP BY product_id HAVING count(*) >= 5
)
SELECT customer_id, product_id, bought[1] AS last_bought, cycle_days,
       bought[1] + cycle_days::INT AS due_date
FROM owned JOIN cycles USING (product_id)
WHERE abs(due_date - (SELECT max(order_date) FROM sales_lines)) <= 30

-- Which kinds of first order bring customers who come back within a year.
-- uses: sales_lines
WITH first_lines AS (
    SELECT * FROM sales_lines
    QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY ordered_at, order_id) = 1
), entries AS (
    SELECT customer_id, order_date, first(category ORDER BY net DESC, category) AS entry_category,
           sum(discount) > 0 AS discounted
    FROM (
        SELECT customer_id, order_date, category, sum(net_cents) AS net,
               sum(discount_cents) AS discount
        FROM first_lines GROUP BY ALL
    )
    WHERE order_date <= (SELECT max(order_date) - 365 FROM sales_lines)
    GROUP BY customer_id, order_date
)
SELECT entry_category, discounted, count(DISTINCT e.customer_id) AS customers,
       count(DISTINCT s.customer_id) AS repeaters, repeaters / customers AS repeat_rate,
       coalesce(sum(s.net_cents), 0) / customers AS later_cents_per_customer
FROM entries e
LEFT JOIN sales_lines s
  ON s.customer_id = e.customer_id AND s.order_date - e.order_date BETWEEN 1 AND 365
GROUP BY entry_category, discounted

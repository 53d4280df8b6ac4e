-- Each promotion's new, active and lapsed buyers, and how many order again within 90 days.
-- uses: sales_lines
WITH takers AS (
    SELECT promo_id, customer_id, min(order_date) AS taken_on
    FROM promotions p
    JOIN sales_lines s ON s.category = p.category AND order_date BETWEEN start_date AND end_date
    WHERE s.discount_bp > 0
    GROUP BY promo_id, customer_id
), judged AS (
    SELECT promo_id,
           CASE WHEN min(order_date) = taken_on THEN 'new'
                WHEN bool_or(taken_on - order_date BETWEEN 1 AND 180) THEN 'active'
                ELSE 'lapsed' END AS buyer_state,
           taken_on <= (SELECT max(order_date) - 90 FROM sales_lines) AS seen_long,
           bool_or(order_date - taken_on BETWEEN 1 AND 90) AS came_back
    FROM takers JOIN sales_lines USING (customer_id)
    GROUP BY promo_id, customer_id, taken_on
)
SELECT promo_id, buyer_state, count(*) AS buyers, count(*) FILTER (seen_long) AS observed,
       count(*) FILTER (seen_long AND came_back) AS repeaters,
       repeaters / nullif(observed, 0) AS repeat_rate
FROM judged
GROUP BY promo_id, buyer_state

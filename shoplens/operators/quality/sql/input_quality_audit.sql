-- The rows of the raw order and tracker tables that fail each check.
WITH line_checks AS (
    SELECT 'order_lines' AS table_name, count(*) AS checked,
           count(*) - count(DISTINCT line_id) AS repeat,
           count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders)) AS no_order,
           count(*) FILTER (
               product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products)
           ) AS no_product,
           count(*) FILTER (coalesce(quantity, 0) <= 0) AS bad_quantity,
           count(*) FILTER (coalesce(gross_amount, -1) < 0) AS bad_amount,
           count(*) FILTER (discount NOT BETWEEN 0 AND 1) AS bad_discount
    FROM order_lines
), order_checks AS (
    SELECT 'shop_orders' AS table_name, count(*) AS checked,
           count(*) - count(DISTINCT order_id) AS repeat,
           count(*) - count(customer_id) AS guest,
           count(customer_id) FILTER (
               customer_id NOT IN (SELECT customer_id FROM shop_customers)
           ) AS no_customer,
           count(*) - count(ordered_at) AS no_date
    FROM shop_orders
), event_checks AS (
    SELECT 'site_events' AS table_name, count(*) AS checked,
           count(event_id) - count(DISTINCT event_id) AS repeat,
           count(*) FILTER (
               event_id IS NULL OR user_id IS NULL OR ts IS NULL OR event_type IS NULL
           ) AS incomplete,
           count(*) FILTER (received_at > ts + INTERVAL 24 HOUR) AS late,
           count(*) FILTER (ts > received_at) AS clock_ahead
    FROM site_events
)
SELECT table_name, check_name, checked, failed, failed / nullif(checked, 0) AS failed_share
FROM (
    UNPIVOT (
        FROM line_checks UNION ALL BY NAME FROM order_checks UNION ALL BY NAME FROM event_checks
    )
    ON COLUMNS(* EXCLUDE (table_name, checked)) INTO NAME check_name VALUE failed
)

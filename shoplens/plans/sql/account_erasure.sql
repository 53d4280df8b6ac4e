-- The rows that each customer table loses, or has masked, when closed accounts are erased.
WITH closed AS (
    SELECT customer_id FROM customer_updates WHERE closed
), private AS (
    SELECT user_id FROM site_events WHERE customer_id IS NOT NULL
    GROUP BY user_id HAVING bool_and(customer_id IN (FROM closed))
), marked(table_name, deleted, masked) AS (
    SELECT 'shop_customers', customer_id IN (FROM closed), false FROM shop_customers
    UNION ALL SELECT 'customer_updates', customer_id IN (FROM closed), false FROM customer_updates
    UNION ALL SELECT 'campaign_sends', customer_id IN (FROM closed), false FROM campaign_sends
    UNION ALL SELECT 'shop_orders', false, customer_id IN (FROM closed) FROM shop_orders
    UNION ALL SELECT 'site_events', false,
        customer_id IN (FROM closed) OR user_id IN (FROM private)
        OR order_id IN (SELECT order_id FROM shop_orders WHERE customer_id IN (FROM closed))
    FROM site_events
)
SELECT table_name, count(marked.table_name) AS rows_in, count(*) FILTER (deleted) AS rows_deleted,
       count(*) FILTER (masked) AS rows_masked, rows_in - rows_deleted AS rows_out
FROM unnest(['shop_customers', 'customer_updates', 'campaign_sends', 'shop_orders', 'site_events'])
    AS names(table_name)
LEFT JOIN marked USING (table_name)
GROUP BY table_name

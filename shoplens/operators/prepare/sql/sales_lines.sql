-- Valid order lines, once each, in cents, with product and customer attributes.
SELECT l.line_id, l.order_id, o.customer_id, l.product_id, o.ordered_at,
       o.ordered_at::DATE AS order_date,
       coalesce(p.brand, 'unknown') AS brand,
       coalesce(p.category, 'unknown') AS category,
       coalesce(c.segment, 'unknown') AS segment,
       coalesce(c.country, 'unknown') AS country,
       l.quantity,
       (l.gross_amount * 100)::BIGINT AS gross_cents,
       (coalesce(l.discount, 0) * 10000)::BIGINT AS discount_bp,
       (gross_cents * discount_bp + 5000) // 10000 AS discount_cents,
       gross_cents - discount_cents AS net_cents,
       coalesce(l.returned, false) AS returned
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN (SELECT DISTINCT * FROM shop_orders) o ON o.order_id = l.order_id
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
WHERE o.customer_id IS NOT NULL AND o.ordered_at IS NOT NULL AND l.product_id IS NOT NULL
  AND l.quantity > 0 AND l.gross_amount >= 0 AND coalesce(l.discount, 0) BETWEEN 0 AND 1

-- Each purchase with the views of its product in the hour before.
-- uses: accepted_events
SELECT p.event_id, p.user_id, p.product_id, count(v.ts) AS views, min(v.ts) AS first_view_at,
       (epoch_us(p.ts) - epoch_us(min(v.ts))) / 1e6 AS seconds_to_buy
FROM accepted_events p
LEFT JOIN (FROM accepted_events WHERE event_type = 'view') v
  ON v.user_id = p.user_id AND v.product_id = p.product_id
 AND v.ts < p.ts AND v.ts >= p.ts - INTERVAL 1 HOUR
WHERE p.event_type = 'purchase' AND p.product_id IS NOT NULL
GROUP BY p.event_id, p.user_id, p.product_id, p.ts

-- Every discounted line with the first kind of offer that allows its discount.
-- uses: sales_lines
WITH offers AS (
    SELECT *, nullif(upper(trim(coupon_code, ' ')), '') AS code FROM promotions
), discounted AS (
    SELECT l.*, nullif(upper(trim(coupon_code, ' ')), '') AS code
    FROM sales_lines l
    JOIN (SELECT DISTINCT order_id, coupon_code FROM shop_orders) USING (order_id)
    WHERE discount_cents > 0
), traced AS (
    SELECT l.*,
           (SELECT min(promo_id) FROM offers p
            WHERE p.category = l.category AND l.order_date BETWEEN p.start_date AND p.end_date
              AND p.discount_bp >= l.discount_bp
              AND (p.code IS NULL OR p.code = l.code)) AS promo_id,
           (SELECT last(send_id ORDER BY sent_at, send_id) FROM campaign_sends s
            WHERE s.customer_id = l.customer_id AND treated AND offer_bp >= l.discount_bp
              AND l.ordered_at > sent_at AND l.ordered_at <= sent_at + INTERVAL 14 DAY) AS send_id
    FROM discounted l
)
SELECT line_id, order_date, discount_cents,
       CASE WHEN discount_bp = 10000 THEN 'gift'
            WHEN promo_id IS NOT NULL THEN 'promotion'
            WHEN send_id IS NOT NULL THEN 'campaign'
            WHEN code IS NOT NULL AND NOT EXISTS (FROM offers p WHERE p.code = traced.code)
                THEN 'other_coupon'
            ELSE 'unexplained' END AS source,
       CASE WHEN discount_bp < 10000 THEN coalesce(promo_id, send_id) END AS source_id
FROM traced

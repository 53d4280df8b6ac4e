-- What each coupon code brought and cost, and how often it was reused or out of date.
-- uses: sales_lines
WITH offers AS (
    SELECT upper(trim(coupon_code, ' ')) AS code, start_date, end_date FROM promotions
), redeemed AS (
    SELECT code, order_id, customer_id, order_date, sum(discount_cents) AS discount_cents,
           sum(net_cents) AS net_cents
    FROM sales_lines
    JOIN (SELECT DISTINCT order_id, upper(trim(coupon_code, ' ')) AS code FROM shop_orders)
        USING (order_id)
    WHERE code <> ''
    GROUP BY ALL
), judged AS (
    SELECT *, count(*) OVER (PARTITION BY code, customer_id) AS times_used,
           (SELECT min(CASE WHEN r.order_date BETWEEN start_date AND end_date THEN 0 ELSE 1 END)
            FROM offers o WHERE o.code = r.code) AS outside
    FROM redeemed r
)
SELECT code AS coupon_code, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (times_used > 1) AS repeat_users,
       sum(discount_cents)::BIGINT AS discount_cents, sum(net_cents)::BIGINT AS net_cents,
       sum(outside)::BIGINT AS outside_orders
FROM judged
GROUP BY code

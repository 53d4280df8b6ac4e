-- Monthly revenue of the shop itself and of each marketplace.
-- uses: order_totals, order_feed_upsert
WITH all_orders AS (
    SELECT 'own_shop' AS outlet, order_date, net_cents FROM order_totals
    UNION ALL
    SELECT 'market:' || market, ordered_at::DATE, sum(net_cents)
    FROM order_feed_upsert GROUP BY market, order_ref, ordered_at
), monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS month, outlet, count(*) AS orders,
           sum(net_cents)::BIGINT AS net_cents
    FROM all_orders
    WHERE last_day(order_date) <= (SELECT max(order_date) FROM all_orders)
    GROUP BY ALL
)
SELECT m.*, m.net_cents / nullif(sum(m.net_cents) OVER (PARTITION BY m.month), 0) AS revenue_share,
       (m.net_cents - y.net_cents) / nullif(y.net_cents, 0) AS yoy
FROM monthly m
LEFT JOIN monthly y ON y.outlet = m.outlet AND y.month = m.month - INTERVAL 12 MONTH

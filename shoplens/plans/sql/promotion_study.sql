-- The scorecard of every planned promotion.
-- uses: sales_lines
WITH calendar AS (
    SELECT promo_id, category, start_date, end_date, (end_date - start_date + 1)::INT AS days,
           CASE WHEN category IS NULL OR end_date IS NULL OR end_date < start_date THEN 'invalid'
                WHEN start_date - days >= (SELECT min(order_date) FROM sales_lines)
                 AND end_date + days <= (SELECT max(order_date) FROM sales_lines) THEN 'scored'
                ELSE 'unobserved' END AS status
    FROM promotions
), compared AS (
    SELECT promo_id, net_cents, discount_cents, s.category = c.category AS own,
           (order_date >= start_date)::INT + (order_date > end_date)::INT AS phase
    FROM calendar c JOIN sales_lines s ON order_date BETWEEN start_date - days AND end_date + days
    WHERE status = 'scored'
), totals AS (
    SELECT promo_id,
           coalesce(sum(net_cents) FILTER (own AND phase = 0), 0)::BIGINT AS before_cents,
           coalesce(sum(net_cents) FILTER (own AND phase = 1), 0)::BIGINT AS during_cents,
           coalesce(sum(net_cents) FILTER (own AND phase = 2), 0)::BIGINT AS after_cents,
           coalesce(sum(discount_cents) FILTER (own AND phase = 1), 0)::BIGINT AS discount_cents,
           before_cents / nullif(sum(net_cents) FILTER (NOT own AND phase = 0), 0) AS weight,
           weight * coalesce(sum(net_cents) FILTER (NOT own AND phase = 1), 0) AS expected_during,
           weight * coalesce(sum(net_cents) FILTER (NOT own AND phase = 2), 0) AS expected_after
    FROM compared
    GROUP BY promo_id
)
SELECT promo_id, status,
       CASE status WHEN 'scored' THEN coalesce(COLUMNS('_cents$'), 0) END,
       during_cents / nullif(expected_during, 0) - 1 AS lift,
       after_cents / nullif(expected_after, 0) - 1 AS after_lift,
       (during_cents + after_cents) / nullif(expected_during + expected_after, 0) - 1 AS net_lift
FROM calendar LEFT JOIN totals USING (promo_id)

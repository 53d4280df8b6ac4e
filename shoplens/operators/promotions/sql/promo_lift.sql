-- The lift of each inferred promotion, with the other categories as control.
-- uses: promo_periods
WITH compared AS (
    SELECT p.category, start_date, end_date, net_cents, s.category = p.category AS own,
           order_date >= start_date AS running
    FROM (SELECT *, start_date - (end_date - start_date + 1)::INT AS opens FROM promo_periods) p
    JOIN sales_lines s ON order_date BETWEEN opens AND end_date
    WHERE opens >= (SELECT min(order_date) FROM sales_lines)
)
SELECT category, start_date, end_date,
       coalesce(sum(net_cents) FILTER (own AND NOT running), 0)::BIGINT AS before_cents,
       coalesce(sum(net_cents) FILTER (own AND running), 0)::BIGINT AS during_cents,
       before_cents * (coalesce(sum(net_cents) FILTER (NOT own AND running), 0)
           / nullif(sum(net_cents) FILTER (NOT own AND NOT running), 0)) AS expected_cents,
       (during_cents - expected_cents) / nullif(expected_cents, 0) AS lift
FROM compared
GROUP BY category, start_date, end_date

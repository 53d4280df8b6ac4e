-- Each promotion's savings against the lowest prices of the 30 days before it.
-- uses: sales_lines, list_prices
WITH promoted AS (
    SELECT promo_id, discount_cents, quantity * min(new_cents) - net_cents AS saving
    FROM promotions p
    JOIN sales_lines s ON s.category = p.category AND order_date BETWEEN start_date AND end_date
    LEFT JOIN list_prices l ON l.product_id = s.product_id AND valid_from < start_date
     AND coalesce(valid_to, TIMESTAMP '9999-01-01') > start_date - 30
    WHERE s.discount_bp > 0
    GROUP BY promo_id, line_id, discount_cents, quantity, net_cents
)
SELECT promo_id, count(*) AS lines, count(*) - count(saving) AS unpriced_lines,
       count(*) FILTER (saving <= 0) AS no_saving_lines,
       coalesce(sum(discount_cents) FILTER (saving IS NOT NULL), 0)::BIGINT AS claimed_cents,
       coalesce(sum(saving), 0)::BIGINT AS true_saving_cents
FROM promoted
GROUP BY promo_id

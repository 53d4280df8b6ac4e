-- Each promotion's daily revenue and running discount cost.
-- uses: sales_lines
SELECT promo_id, order_date, count(*) AS lines, sum(net_cents)::BIGINT AS net_cents,
       sum(discount_cents)::BIGINT AS discount_cents,
       (sum(sum(discount_cents)) OVER (PARTITION BY promo_id ORDER BY order_date))::BIGINT
           AS spent_cents
FROM sales_lines s
JOIN promotions p ON p.category = s.category AND order_date BETWEEN start_date AND end_date
GROUP BY promo_id, order_date

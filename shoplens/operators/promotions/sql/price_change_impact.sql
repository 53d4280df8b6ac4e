-- Units sold in the four weeks before and after each move of a list price.
-- uses: sales_lines, list_prices
SELECT change_id, p.product_id, old_cents, new_cents,
       coalesce(sum(quantity) FILTER (ordered_at < valid_from), 0)::BIGINT AS units_before,
       coalesce(sum(quantity) FILTER (ordered_at >= valid_from), 0)::BIGINT AS units_after,
       (units_after - units_before) / nullif(units_after + units_before, 0)
           / ((new_cents - old_cents) / nullif(new_cents + old_cents, 0)) AS arc_elasticity
FROM list_prices p
LEFT JOIN sales_lines s ON s.product_id = p.product_id
 AND ordered_at >= valid_from - INTERVAL 28 DAY AND ordered_at < valid_from + INTERVAL 28 DAY
WHERE old_cents <> new_cents
  AND valid_from::DATE > (SELECT min(order_date) + 28 FROM sales_lines)
  AND valid_from::DATE < (SELECT max(order_date) - 28 FROM sales_lines)
GROUP BY change_id, p.product_id, old_cents, new_cents

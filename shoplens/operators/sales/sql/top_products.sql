-- The five products with the most revenue in each category.
-- uses: sales_lines
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY net_cents DESC, product_id) AS rank_no,
       product_id, net_cents,
       net_cents / nullif(sum(net_cents) OVER (PARTITION BY category), 0) AS revenue_share
FROM (
    SELECT category, product_id, sum(net_cents)::BIGINT AS net_cents FROM sales_lines GROUP BY ALL
)
QUALIFY rank_no <= 5

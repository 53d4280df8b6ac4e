-- Products by their place in cumulative revenue.
-- uses: sales_lines
SELECT product_id, net_cents, running / nullif(total, 0) AS cumulative_share,
       CASE WHEN (running - net_cents) * 100 < total * 80 THEN 'A'
            WHEN (running - net_cents) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *, sum(net_cents) OVER (ORDER BY net_cents DESC, product_id) AS running,
           sum(net_cents) OVER () AS total
    FROM (SELECT product_id, sum(net_cents)::BIGINT AS net_cents FROM sales_lines GROUP BY ALL)
)

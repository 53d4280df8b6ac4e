-- The share of each year's revenue that each tenth of its buyers brings.
-- uses: order_totals
WITH spend AS (
    SELECT year(order_date) AS year, customer_id, sum(net_cents) AS spent
    FROM order_totals GROUP BY ALL
), ranked AS (
    SELECT *, (row_number() OVER (w ORDER BY spent DESC, customer_id) - 1) * 10
                  // count(*) OVER w + 1 AS decile
    FROM spend
    WINDOW w AS (PARTITION BY year)
)
SELECT year, decile, count(*) AS buyers, sum(spent)::BIGINT AS net_cents,
       sum(spent) / nullif(sum(sum(spent)) OVER (PARTITION BY year), 0) AS revenue_share
FROM ranked
GROUP BY year, decile

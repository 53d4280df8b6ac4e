-- Quarterly revenue by the year its buyers were won, and how much of it each layer keeps.
-- uses: cohort_orders, complete_months
WITH layers AS (
    SELECT date_trunc('quarter', month)::DATE AS quarter, year(cohort) AS won_in,
           count(DISTINCT customer_id) AS buyers, sum(net_cents)::BIGINT AS net_cents
    FROM cohort_orders
    WHERE (date_trunc('quarter', month) + INTERVAL 2 MONTH)::DATE IN (FROM complete_months)
    GROUP BY ALL
)
SELECT l.*,
       l.net_cents / nullif(sum(l.net_cents) OVER (PARTITION BY l.quarter), 0) AS revenue_share,
       l.net_cents / nullif(y.net_cents, 0) AS revenue_retention
FROM layers l
LEFT JOIN layers y ON y.won_in = l.won_in AND y.quarter = l.quarter - INTERVAL 1 YEAR

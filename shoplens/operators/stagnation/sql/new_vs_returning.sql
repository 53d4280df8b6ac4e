-- Monthly revenue from new and from returning buyers.
-- uses: complete_months, cohort_orders
SELECT *, net_cents / nullif(sum(net_cents) OVER (PARTITION BY month), 0) AS revenue_share
FROM (
    SELECT month, CASE WHEN month = cohort THEN 'new' ELSE 'returning' END AS buyer_type,
           count(DISTINCT customer_id) AS buyers, sum(net_cents)::BIGINT AS net_cents
    FROM cohort_orders JOIN complete_months USING (month)
    GROUP BY ALL
)

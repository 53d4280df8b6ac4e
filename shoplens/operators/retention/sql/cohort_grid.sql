-- Buyers and revenue of each cohort in every complete month of its life.
-- uses: cohort_orders, complete_months
SELECT c.cohort, date_diff('month', c.cohort, m.month) AS month_offset, c.cohort_size,
       count(DISTINCT o.customer_id) AS buyers, coalesce(sum(o.net_cents), 0)::BIGINT AS net_cents
FROM (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM cohort_orders GROUP BY ALL) c
JOIN complete_months m ON m.month >= c.cohort
LEFT JOIN cohort_orders o ON o.cohort = c.cohort AND o.month = m.month
GROUP BY ALL

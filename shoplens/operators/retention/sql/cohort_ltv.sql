-- Cumulative revenue per member of each monthly cohort.
-- uses: cohort_grid
SELECT cohort, month_offset, net_cents, (sum(net_cents) OVER w)::BIGINT AS cumulative_cents,
       sum(net_cents) OVER w / cohort_size AS ltv_cents
FROM cohort_grid
WINDOW w AS (PARTITION BY cohort ORDER BY month_offset)

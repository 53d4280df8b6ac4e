-- The share of each monthly cohort that buys in each later month.
-- uses: cohort_grid
SELECT cohort, month_offset, cohort_size, buyers, buyers / cohort_size AS retention
FROM cohort_grid

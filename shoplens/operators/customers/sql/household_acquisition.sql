-- How far second accounts overstate the number of new customers in each month.
-- uses: cohort_orders, identity_stitching
SELECT cohort AS month, count(*) AS new_accounts, count(*) FILTER (place = 1) AS new_households,
       avg((place > 1)::INT) AS overstatement
FROM (
    SELECT cohort,
           row_number() OVER (PARTITION BY coalesce(household_id, customer_id) ORDER BY cohort)
               AS place
    FROM (SELECT DISTINCT customer_id, cohort FROM cohort_orders)
    LEFT JOIN identity_stitching USING (customer_id)
)
GROUP BY cohort

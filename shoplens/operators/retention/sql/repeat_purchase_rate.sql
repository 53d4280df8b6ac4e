-- The share of each cohort that buys a second time within 180 days.
-- uses: customer_totals
SELECT date_trunc('month', purchase_days[1])::DATE AS cohort, count(*) AS eligible,
       count(*) FILTER (purchase_days[2] - purchase_days[1] <= 180) AS repeaters,
       repeaters / eligible AS repeat_rate
FROM customer_totals
WHERE as_of - purchase_days[1] >= 180
GROUP BY 1

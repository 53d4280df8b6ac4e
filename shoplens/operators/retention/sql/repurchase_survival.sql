-- Kaplan-Meier curve of the days from a first purchase to the second.
-- uses: customer_totals
WITH durations AS (
    SELECT date_diff('day', purchase_days[1], coalesce(purchase_days[2], as_of)) AS duration_days,
           count(purchase_days[2]) AS repurchased, count(*) - count(purchase_days[2]) AS censored
    FROM customer_totals
    GROUP BY 1
), risks AS (
    SELECT duration_days,
           (sum(repurchased + censored) OVER (ORDER BY duration_days DESC))::BIGINT AS at_risk,
           repurchased, censored
    FROM durations
)
SELECT *, round(product(1 - repurchased / at_risk) OVER (ORDER BY duration_days), 6) AS survival
FROM risks

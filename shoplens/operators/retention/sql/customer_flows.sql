-- New, retained, resurrected and lapsed buyers per month.
-- uses: cohort_orders, complete_months
SELECT month,
       count(*) FILTER (cohort = month) AS new_buyers,
       count(*) FILTER (this_month AND last_month) AS retained,
       count(*) FILTER (this_month AND NOT last_month AND cohort < month) AS resurrected,
       count(*) FILTER (last_month AND NOT this_month) AS lapsed
FROM (
    SELECT m.month, o.customer_id, o.cohort, bool_or(o.month = m.month) AS this_month,
           bool_or(o.month < m.month) AS last_month
    FROM complete_months m
    LEFT JOIN cohort_orders o ON date_diff('month', o.month, m.month) IN (0, 1)
    GROUP BY m.month, o.customer_id, o.cohort
)
GROUP BY month

-- Runs of three or more months with at most 2% growth on the year before.
-- uses: monthly_totals
SELECT min(month) AS start_month, max(month) AS end_month, count(*) AS n_months,
       sum(net_cents)::BIGINT AS net_cents, sum(prior_cents)::BIGINT AS prior_year_cents
FROM (
    SELECT m.month, m.net_cents, y.net_cents AS prior_cents,
           year(m.month) * 12 + month(m.month) - row_number() OVER (ORDER BY m.month) AS run
    FROM monthly_totals m
    JOIN monthly_totals y ON y.month = m.month - INTERVAL 12 MONTH
    WHERE y.net_cents > 0 AND (m.net_cents - y.net_cents) * 50 <= y.net_cents
)
GROUP BY run
HAVING count(*) >= 3

-- Monthly revenue with its growth rates and a three-month mean.
-- uses: monthly_totals
SELECT month, net_cents,
       (net_cents - lag(net_cents, 1) OVER w) / nullif(lag(net_cents, 1) OVER w, 0) AS mom,
       (net_cents - lag(net_cents, 12) OVER w) / nullif(lag(net_cents, 12) OVER w, 0) AS yoy,
       (net_cents + lag(net_cents, 1) OVER w + lag(net_cents, 2) OVER w) / 3 AS ma3_cents
FROM monthly_totals
WINDOW w AS (ORDER BY month)

-- Monthly revenue as buyers times orders per buyer times order value.
-- uses: monthly_totals
SELECT *, nullif(buyers, 0) AS b, orders / nullif(buyers, 0) AS f,
       net_cents / nullif(orders, 0) AS a
FROM monthly_totals

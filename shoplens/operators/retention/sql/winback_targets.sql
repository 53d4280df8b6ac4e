-- The hundred most valuable customers who are overdue by their own rhythm.
-- uses: customer_totals
SELECT customer_id, net_cents, recency_days, mean_gap_days
FROM customer_totals
WHERE len(purchase_days) >= 3 AND recency_days > 2 * mean_gap_days
ORDER BY net_cents DESC, customer_id
LIMIT 100

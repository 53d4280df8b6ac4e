-- The sheet of every buyer's value, segment, state and consent.
-- uses: customer_totals, rfm_segments, lifecycle_status, customer_profile_merge
SELECT customer_id, date_trunc('month', purchase_days[1])::DATE AS cohort, t.orders, t.net_cents,
       t.recency_days, rfm_segment, status,
       len(purchase_days) >= 3 AND t.recency_days > 2 * mean_gap_days AS overdue,
       coalesce(opted_in, false) AS contactable
FROM customer_totals t
JOIN rfm_segments USING (customer_id)
JOIN lifecycle_status USING (customer_id)
LEFT JOIN customer_profile_merge USING (customer_id)

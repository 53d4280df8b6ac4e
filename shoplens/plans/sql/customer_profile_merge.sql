-- The profiles of all open accounts after the whole log of updates.
SELECT customer_id, coalesce(u.tier, c.tier) AS tier, coalesce(u.country, c.country) AS country,
       coalesce(u.opted_in, c.opted_in) AS opted_in, coalesce(updates, 0) AS updates,
       last_changed_at
FROM shop_customers c
FULL JOIN (
    SELECT customer_id, bool_or(closed) AS closed,
           last(tier ORDER BY changed_at, update_id) FILTER (tier IS NOT NULL) AS tier,
           last(country ORDER BY changed_at, update_id) FILTER (country IS NOT NULL) AS country,
           last(opted_in ORDER BY changed_at, update_id) FILTER (opted_in IS NOT NULL) AS opted_in,
           count(DISTINCT update_id) AS updates, max(changed_at) AS last_changed_at
    FROM customer_updates
    GROUP BY customer_id
) u USING (customer_id)
WHERE closed IS NOT true

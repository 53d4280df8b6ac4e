-- The dated history of every customer's loyalty tier.
WITH observed AS (
    SELECT customer_id, signed_up_at AS valid_from, tier, NULL AS update_id FROM shop_customers
    UNION ALL
    SELECT customer_id, changed_at, tier, update_id FROM customer_updates
), kept AS (
    SELECT customer_id, valid_from, tier, closed_at
    FROM observed
    LEFT JOIN (
        SELECT customer_id, min(changed_at) AS closed_at
        FROM customer_updates WHERE closed GROUP BY customer_id
    ) USING (customer_id)
    WHERE tier IS NOT NULL AND (closed_at IS NULL OR valid_from < closed_at)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, valid_from ORDER BY update_id DESC NULLS LAST) = 1
), changed AS (
    FROM kept
    QUALIFY tier IS DISTINCT FROM lag(tier) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, row_number() OVER w AS version_no, tier, valid_from,
       coalesce(lead(valid_from) OVER w, closed_at) AS valid_to
FROM changed
WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)

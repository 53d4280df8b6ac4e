-- Each product's rate from view to purchase, against that of its category.
-- uses: session_events
WITH visits AS (
    SELECT product_id, list(event_type) AS actions
    FROM session_events WHERE product_id IS NOT NULL GROUP BY user_id, session_no, product_id
), counts AS (
    SELECT product_id, coalesce(category, 'unknown') AS category, count(*) AS view_sessions,
           count(*) FILTER (list_contains(actions, 'cart')) AS cart_sessions,
           count(*) FILTER (list_contains(actions, 'purchase')) AS purchase_sessions
    FROM visits LEFT JOIN products USING (product_id)
    WHERE list_contains(actions, 'view')
    GROUP BY 1, 2
)
SELECT *, purchase_sessions / view_sessions AS conversion_rate,
       conversion_rate / nullif(sum(purchase_sessions) OVER w / sum(view_sessions) OVER w, 0)
           AS conversion_index
FROM counts
WINDOW w AS (PARTITION BY category)

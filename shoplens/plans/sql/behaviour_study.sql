-- The profile of every visitor.
-- uses: session_events, funnel_progress
WITH favourites AS (
    SELECT user_id, category AS top_category
    FROM clean_events JOIN products USING (product_id)
    WHERE event_type = 'view' AND category IS NOT NULL
    GROUP BY user_id, category
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) = 1
)
SELECT user_id, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS events,
       max(session_no) AS sessions, count(DISTINCT ts::DATE) AS active_days,
       count(DISTINCT product_id) FILTER (event_type = 'view') AS products_viewed,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(value_cents) FILTER (event_type = 'purchase'), 0)::BIGINT AS purchase_cents,
       coalesce(max(funnel_step), 0) AS funnel_step, max(top_category) AS top_category
FROM session_events LEFT JOIN funnel_progress USING (user_id) LEFT JOIN favourites USING (user_id)
GROUP BY user_id

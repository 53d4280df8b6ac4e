-- Scores and segments at the latest order date and 365 days before it. A cut point lies strictly
-- below a value exactly if its share of the customers does.
-- uses: order_totals
WITH buyers AS (
    SELECT days_ago, customer_id,
           min(date_diff('day', order_date, as_of) - days_ago) AS recency_days,
           count(*) AS orders, sum(net_cents)::BIGINT AS net_cents
    FROM (
        SELECT *, max(order_date) OVER () AS as_of, unnest([0, 365]) AS days_ago FROM order_totals
    )
    WHERE as_of - order_date >= days_ago
    GROUP BY days_ago, customer_id
), scores AS (
    SELECT *,
           5 - (rank() OVER (w ORDER BY recency_days) - 1) * 5 // count(*) OVER w AS r,
           1 + (rank() OVER (w ORDER BY orders) - 1) * 5 // count(*) OVER w AS f,
           1 + (rank() OVER (w ORDER BY net_cents) - 1) * 5 // count(*) OVER w AS m
    FROM buyers
    WINDOW w AS (PARTITION BY days_ago)
)
SELECT *, CASE WHEN r >= 4 AND f >= 4 THEN 'champion'
               WHEN r <= 2 AND f >= 4 THEN 'slipping'
               WHEN r >= 4 THEN 'recent'
               WHEN r <= 2 THEN 'dormant'
               ELSE 'regular' END AS rfm_segment
FROM scores

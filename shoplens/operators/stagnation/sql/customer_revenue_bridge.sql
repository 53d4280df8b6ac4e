-- The change in revenue by customer segment and by what became of each customer.
-- uses: order_totals
WITH buyers AS (
    SELECT segment, customer_id, min(year(order_date)) AS first_year,
           sum(net_cents) FILTER (year(order_date) = 2023) AS earlier,
           sum(net_cents) FILTER (year(order_date) = 2024) AS later
    FROM order_totals
    GROUP BY ALL
)
SELECT segment,
       CASE WHEN earlier IS NULL AND first_year < 2023 THEN 'reactivated'
            WHEN earlier IS NULL THEN 'new'
            WHEN later IS NULL THEN 'lost'
            WHEN later > earlier THEN 'expanded'
            WHEN later < earlier THEN 'contracted'
            ELSE 'flat' END AS movement,
       count(*) AS customers,
       coalesce(sum(earlier), 0)::BIGINT AS base_cents,
       coalesce(sum(later), 0)::BIGINT AS current_cents,
       current_cents - base_cents AS delta_cents
FROM buyers
WHERE earlier IS NOT NULL OR later IS NOT NULL
GROUP BY 1, 2

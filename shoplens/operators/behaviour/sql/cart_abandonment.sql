-- What becomes of carts within a day, by day and category.
-- uses: clean_events
WITH carts AS (
    SELECT c.event_id, c.ts, c.product_id, c.value_cents,
           first(s.event_type ORDER BY s.ts, s.event_id) AS settled_by,
           c.ts + INTERVAL 24 HOUR > (SELECT max(ts) FROM clean_events) AS still_open
    FROM clean_events c
    LEFT JOIN (FROM clean_events WHERE event_type IN ('purchase', 'remove_from_cart')) s
      ON s.user_id = c.user_id AND s.product_id = c.product_id
     AND (s.ts > c.ts OR s.ts = c.ts AND s.event_id > c.event_id)
     AND s.ts <= c.ts + INTERVAL 24 HOUR
    WHERE c.event_type = 'cart' AND c.product_id IS NOT NULL
    GROUP BY c.event_id, c.ts, c.product_id, c.value_cents
)
SELECT ts::DATE AS day, coalesce(category, 'unknown') AS category, count(*) AS carts,
       count(*) FILTER (settled_by = 'purchase') AS purchased,
       count(*) FILTER (settled_by = 'remove_from_cart') AS removed,
       count(*) FILTER (settled_by IS NULL AND NOT still_open) AS abandoned,
       count(*) FILTER (settled_by IS NULL AND still_open) AS pending,
       coalesce(sum(value_cents) FILTER (settled_by IS NULL AND NOT still_open), 0)::BIGINT
           AS abandoned_cents
FROM carts LEFT JOIN products USING (product_id)
GROUP BY 1, 2

-- Tracked purchases against booked orders, order by order.
-- uses: clean_events, order_totals
SELECT order_id, net_cents AS booked_cents, tracked_cents,
       CASE WHEN tracked_cents IS NULL THEN 'untracked'
            WHEN net_cents IS NULL THEN 'unbooked'
            WHEN net_cents = tracked_cents THEN 'match'
            ELSE 'differs' END AS verdict
FROM order_totals
FULL JOIN (
    SELECT order_id, sum(value_cents)::BIGINT AS tracked_cents
    FROM clean_events WHERE event_type = 'purchase' AND order_id IS NOT NULL GROUP BY order_id
) USING (order_id)
WHERE tracked_cents IS NOT NULL
   OR order_date BETWEEN (SELECT min(ts)::DATE FROM clean_events)
                     AND (SELECT max(ts)::DATE FROM clean_events)

-- The final reminders for carts that were left alone for two hours.
-- uses: accepted_events
WITH marked AS (
    SELECT *, ts + INTERVAL 2 HOUR AS remind_at,
           event_type = 'cart' AND (lead(ts) OVER w <= ts + INTERVAL 2 HOUR) IS NOT true AS reminds
    FROM accepted_events
    WHERE event_type IN ('cart', 'purchase')
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
), runs AS (
    SELECT *, count(*) FILTER (reminds OR event_type = 'purchase')
                  OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS run
    FROM marked
)
SELECT event_id, user_id, product_id, remind_at, count(*) OVER w AS cart_adds,
       (sum(value_cents) OVER w)::BIGINT AS cart_cents
FROM runs
WINDOW w AS (PARTITION BY user_id, run)
QUALIFY reminds AND remind_at < (SELECT max(ts) - INTERVAL 24 HOUR FROM accepted_events)

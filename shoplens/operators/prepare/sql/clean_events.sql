-- The least complete delivery of every event, normalised.
SELECT *
FROM (
    SELECT event_id, ts, user_id, lower(trim(event_type, ' ')) AS event_type,
           coalesce((amount * 100)::BIGINT, 0) AS value_cents, product_id, customer_id, order_id,
           device.kind AS device_kind, search_term, landing_url
    FROM site_events
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
      AND event_type IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY ts, user_id, event_type, value_cents, product_id NULLS LAST, customer_id NULLS LAST,
             order_id NULLS LAST, device_kind NULLS LAST, search_term NULLS LAST,
             landing_url NULLS LAST
) = 1

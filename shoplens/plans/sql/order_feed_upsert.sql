-- The lines of the latest document of every marketplace order that is not cancelled.
-- uses: order_feed_ingest
WITH latest AS (
    FROM order_feed_ingest WHERE verdict = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY market, order_ref ORDER BY revision DESC, message_id DESC) = 1
)
SELECT market, order_ref, line_no, revision, status, ordered_at, line ->> 'sku' AS sku,
       (line ->> 'quantity')::BIGINT AS quantity, (line ->> 'net_cents')::BIGINT AS net_cents
FROM (
    SELECT latest.*, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM latest JOIN feed_documents USING (message_id)
    WHERE status <> 'cancelled'
)

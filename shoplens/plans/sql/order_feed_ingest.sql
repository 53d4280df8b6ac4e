-- Every marketplace message with its verdict and, if it is good, its header and totals.
-- uses: feed_documents
SELECT message_id, verdict, doc ->> 'market' AS market, doc ->> 'order_ref' AS order_ref,
       (doc ->> 'revision')::BIGINT AS revision, doc ->> 'status' AS status,
       strptime(doc ->> 'ordered_at', '%Y-%m-%dT%H:%M:%SZ') AS ordered_at,
       coalesce(list_sum([(l ->> 'quantity')::BIGINT FOR l IN lines]), 0)::BIGINT AS units,
       coalesce(list_sum([(l ->> 'net_cents')::BIGINT FOR l IN lines]), 0)::BIGINT AS net_cents
FROM feed_documents WHERE verdict = 'ok'
UNION ALL BY NAME
SELECT message_id, verdict FROM feed_documents WHERE verdict <> 'ok'

-- Every marketplace message with its verdict and its JSON document.
WITH parsed AS (
    SELECT message_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM order_feed
), listed AS (
    SELECT *, json_extract(doc, '$.lines[*]') AS lines FROM parsed
)
SELECT *,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN (json_type(doc, '$.market') = 'VARCHAR' AND (doc ->> 'market') <> ''
              AND json_type(doc, '$.order_ref') = 'VARCHAR' AND (doc ->> 'order_ref') <> ''
              AND regexp_full_match((doc -> 'revision')::VARCHAR, '[1-9]\d*')
              AND (doc ->> 'status') IN ('paid', 'shipped', 'delivered', 'cancelled')
              AND strftime(try_strptime(doc ->> 'ordered_at', '%Y-%m-%dT%H:%M:%SZ'),
                           '%Y-%m-%dT%H:%M:%SZ') = (doc ->> 'ordered_at')
            ) IS NOT true THEN 'bad_header'
            WHEN json_type(doc, '$.lines') = 'ARRAY'
             AND (len(lines) > 0 OR (doc ->> 'status') = 'cancelled')
             AND len(lines) = len([
                 l FOR l IN lines
                 IF json_type(l, '$.sku') = 'VARCHAR' AND (l ->> 'sku') <> ''
                    AND regexp_full_match(json_extract(l, '$.quantity')::VARCHAR, '[1-9]\d*')
                    AND regexp_full_match(json_extract(l, '$.net_cents')::VARCHAR, '\d+')
             ]) THEN 'ok'
            ELSE 'bad_lines' END AS verdict
FROM listed

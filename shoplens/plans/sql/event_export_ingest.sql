-- Every line of the CSV exports with its verdict and, if it is good, its typed fields.
WITH split AS (
    SELECT export_line_id, raw_line,
           regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"[^,]*|[^",][^,]*|),', 1) AS pieces
    FROM event_exports
    WHERE raw_line <> '' AND NOT starts_with(raw_line, 'event_time,')
), fields AS (
    SELECT export_line_id, len(pieces) = 6 AND array_to_string(pieces, ',') = raw_line AS shaped,
           [nullif(trim(
                CASE WHEN regexp_full_match(p, '"([^"]|"")*" *')
                     THEN replace(rtrim(p, ' ')[2:-2], '""', '"')
                     ELSE p END,
                ' '), '') FOR p IN pieces] AS f
    FROM split
), judged AS (
    SELECT *, try_strptime(f[1][1:19], '%Y-%m-%dT%H:%M:%S') AS local_time,
           CASE WHEN NOT shaped THEN 'bad_shape'
                WHEN f[1] IS NULL OR f[2] IS NULL OR f[6] IS NULL THEN 'missing_field'
                WHEN local_time IS NULL OR year(local_time) < 1 OR NOT regexp_full_match(
                    f[1], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
                ) THEN 'bad_time'
                WHEN NOT regexp_full_match(f[5], '\d{1,10}(\.\d\d?)?') THEN 'bad_price'
                ELSE 'ok' END AS verdict
    FROM fields
)
SELECT export_line_id, verdict,
       local_time - to_minutes(CASE WHEN f[1][20] = 'Z' THEN 0
           ELSE f[1][20:22]::INT * 60 + (f[1][20] || f[1][24:25])::INT END) AS ts,
       lower(f[2]) AS event_type, f[3] AS sku, f[4] AS brand,
       (f[5]::DECIMAL(12, 2) * 100)::BIGINT AS price_cents, f[6] AS visitor
FROM judged WHERE verdict = 'ok'
UNION ALL BY NAME
SELECT export_line_id, verdict FROM judged WHERE verdict <> 'ok'

-- Events with a landing address, and the marketing channel that it names.
-- uses: clean_events
SELECT event_id, user_id, ts,
       coalesce(nullif(lower(substr(
           [p FOR p IN string_split(parameters, '&') IF starts_with(p, 'utm_source=')][1], 12
       )), ''), 'direct') AS channel
FROM (
    SELECT *, split_part(landing_url, '#', 1) AS address,
           CASE WHEN contains(address, '?') THEN substr(address, strpos(address, '?') + 1) END
               AS parameters
    FROM clean_events
    WHERE landing_url IS NOT NULL
)

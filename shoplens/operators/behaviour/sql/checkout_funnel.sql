-- Where sessions drop out on the way to payment, by week and device.
-- uses: session_events
WITH visits AS (
    SELECT date_trunc('week', min(ts))::DATE AS week,
           arg_min(coalesce(device_kind, 'unknown'), place) AS device_kind,
           string_agg(
               list_position(['view', 'cart', 'checkout', 'purchase'], event_type)::VARCHAR, ''
               ORDER BY place) AS steps
    FROM session_events
    GROUP BY user_id, session_no
)
SELECT week, device_kind, count(*) AS sessions,
       count(*) FILTER (steps LIKE '%1%') AS viewed,
       count(*) FILTER (steps LIKE '%1%2%') AS carted,
       count(*) FILTER (steps LIKE '%1%2%3%') AS checked_out,
       count(*) FILTER (steps LIKE '%1%2%3%4%') AS purchased,
       purchased / nullif(carted, 0) AS completion_rate
FROM visits
GROUP BY week, device_kind

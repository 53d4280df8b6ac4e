-- The tracker's deliveries and their faults in every hour that is over.
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS deliveries,
       count(*) FILTER (lacking) AS incomplete, count(*) FILTER (delayed) AS late,
       count(*) FILTER (ahead) AS clock_ahead,
       count(*) FILTER (lacking OR delayed OR ahead) / count(*) AS fault_rate
FROM (
    SELECT received_at, received_at > ts + INTERVAL 24 HOUR AS delayed, ts > received_at AS ahead,
           event_id IS NULL OR user_id IS NULL OR ts IS NULL OR event_type IS NULL AS lacking
    FROM site_events
)
GROUP BY 1
HAVING hour_start + INTERVAL 70 MINUTE <= (SELECT max(received_at) FROM site_events)

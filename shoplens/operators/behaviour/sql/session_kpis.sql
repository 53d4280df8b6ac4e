-- Daily sessions with their bounce rate, conversion rate and mean length.
-- uses: sessionize
SELECT started_at::DATE AS day, count(*) AS sessions, avg((events = 1)::INT) AS bounce_rate,
       avg((purchases > 0)::INT) AS conversion_rate,
       avg(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS avg_seconds
FROM sessionize
GROUP BY 1

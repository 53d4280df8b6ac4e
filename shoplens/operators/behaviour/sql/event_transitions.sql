-- Which type of event follows which, and how likely.
-- uses: clean_events
SELECT from_type, to_type, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability
FROM (
    SELECT event_type AS from_type,
           lead(event_type) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS to_type
    FROM clean_events
)
WHERE to_type IS NOT NULL
GROUP BY from_type, to_type

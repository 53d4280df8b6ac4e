-- Accepted events, their users and their value per hour and type.
-- uses: accepted_events
SELECT date_trunc('hour', ts) AS hour_start, event_type, count(*) AS events,
       count(DISTINCT user_id) AS users, sum(value_cents)::BIGINT AS value_cents
FROM accepted_events
GROUP BY 1, 2

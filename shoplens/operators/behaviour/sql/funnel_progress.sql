-- The furthest step from view over click to purchase that each viewer reaches within a day.
-- uses: clean_events
WITH viewed AS (
    SELECT user_id, min(ts) AS reached_at, min(ts) + INTERVAL 24 HOUR AS deadline
    FROM clean_events WHERE event_type = 'view' GROUP BY user_id
), clicked AS (
    SELECT user_id, min(ts) AS reached_at, deadline
    FROM clean_events JOIN viewed v USING (user_id)
    WHERE event_type = 'click' AND ts > v.reached_at AND ts <= deadline
    GROUP BY user_id, deadline
), bought AS (
    SELECT DISTINCT user_id
    FROM clean_events JOIN clicked USING (user_id)
    WHERE event_type = 'purchase' AND ts > reached_at AND ts <= deadline
)
SELECT user_id, count(*) AS funnel_step
FROM (SELECT user_id FROM viewed UNION ALL SELECT user_id FROM clicked UNION ALL FROM bought)
GROUP BY user_id

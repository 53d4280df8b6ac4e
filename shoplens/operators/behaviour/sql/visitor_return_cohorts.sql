-- How many of each week's new visitors return, and have bought, in later weeks.
-- uses: clean_events
WITH weekly AS (
    SELECT *, date_trunc('week', ts)::DATE AS week FROM clean_events
), members AS (
    SELECT user_id, min(week) AS cohort_week, list(DISTINCT week) AS active_weeks,
           min(week) FILTER (event_type = 'purchase') AS first_bought
    FROM weekly GROUP BY user_id
), calendar AS (
    SELECT unnest(generate_series(
        min(week)::TIMESTAMP, (max(ts)::DATE - 6)::TIMESTAMP, INTERVAL 7 DAY))::DATE AS week
    FROM weekly
)
SELECT cohort_week, date_diff('day', cohort_week, week) // 7 AS week_offset,
       count(*) AS cohort_size,
       count(*) FILTER (list_contains(active_weeks, week)) AS visitors,
       visitors / cohort_size AS return_rate,
       count(*) FILTER (first_bought <= week) AS buyers_so_far
FROM members JOIN calendar ON week >= cohort_week
GROUP BY cohort_week, week

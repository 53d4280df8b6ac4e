-- Users per funnel step, and the rates between steps.
-- uses: funnel_progress
SELECT *, users / nullif(lag(users) OVER w, 0) AS rate_from_previous,
       users / nullif(first_value(users) OVER w, 0) AS rate_from_first
FROM (
    SELECT step_no::BIGINT AS step_no, step, count(user_id) AS users
    FROM (VALUES (1, 'view'), (2, 'click'), (3, 'purchase')) steps (step_no, step)
    LEFT JOIN funnel_progress ON funnel_step >= step_no
    GROUP BY ALL
)
WINDOW w AS (ORDER BY step_no)

-- Search terms, and how often each leads to a cart or to leaving.
-- uses: session_events
SELECT term, count(*) AS searches, count(DISTINCT user_id) AS users,
       count(*) FILTER (later_events = 0) AS exits, count(*) FILTER (next_step = 'cart') AS carted,
       carted / searches AS cart_rate
FROM (
    SELECT user_id, event_type,
           lower(trim(regexp_replace(search_term, ' +', ' ', 'g'), ' ')) AS term,
           count(*) OVER later AS later_events,
           first_value(CASE WHEN event_type IN ('search', 'cart') THEN event_type END IGNORE NULLS)
               OVER later AS next_step
    FROM session_events
    WINDOW later AS (
        PARTITION BY user_id, session_no ORDER BY place
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    )
)
WHERE event_type = 'search' AND term <> ''
GROUP BY term

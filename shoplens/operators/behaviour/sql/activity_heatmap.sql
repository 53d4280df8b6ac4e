-- Traffic and buying by weekday and hour.
-- uses: clean_events
SELECT isodow(ts) AS iso_weekday, hour(ts) AS hour_of_day, count(*) AS events,
       count(DISTINCT user_id) AS users, avg((event_type = 'purchase')::INT) AS purchase_share
FROM clean_events
GROUP BY 1, 2

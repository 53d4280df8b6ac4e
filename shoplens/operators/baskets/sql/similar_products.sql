-- For each product, the ten that its viewers most tend to view as well.
-- uses: clean_events
WITH viewed AS (
    SELECT * FROM (
        SELECT DISTINCT user_id, product_id
        FROM clean_events WHERE event_type = 'view' AND product_id IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY user_id) <= 200
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM viewed
)
SELECT a.product_id,
       row_number() OVER (
           PARTITION BY a.product_id ORDER BY count(*) * count(*) / b.n DESC, b.product_id
       ) AS rank_no,
       b.product_id AS similar_id, count(*) AS shared_users,
       count(*) / sqrt(a.n * b.n) AS similarity
FROM counted a JOIN counted b ON a.user_id = b.user_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING count(*) >= 2
QUALIFY rank_no <= 10

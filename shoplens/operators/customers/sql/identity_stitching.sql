-- Every account with the household that shared devices and mailboxes put it in.
-- uses: clean_events
WITH RECURSIVE sign_ins AS (
    SELECT DISTINCT user_id, customer_id FROM clean_events WHERE customer_id IS NOT NULL
), personal AS (
    FROM sign_ins QUALIFY count(*) OVER (PARTITION BY user_id) <= 20
), shared AS (
    SELECT customer_id, 'device ' || user_id AS token FROM personal
    UNION ALL
    SELECT customer_id, 'mailbox ' || lower(trim(email, ' '))
    FROM shop_customers WHERE trim(email, ' ') <> ''
), stars AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY token) AS b FROM shared
), links AS (
    SELECT a, b FROM stars UNION SELECT b, a FROM stars
), reached (customer_id, origin) AS (
    SELECT customer_id, customer_id
    FROM (SELECT customer_id FROM shop_customers UNION SELECT customer_id FROM sign_ins)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b
), members AS (
    SELECT customer_id, min(origin) AS household_id FROM reached GROUP BY customer_id
)
SELECT customer_id, household_id, accounts, devices
FROM members
JOIN (
    SELECT household_id, count(DISTINCT customer_id) AS accounts, count(DISTINCT user_id) AS devices
    FROM members LEFT JOIN personal USING (customer_id)
    GROUP BY household_id
) USING (household_id)

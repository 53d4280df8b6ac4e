-- Every customer as active, at risk or churned.
-- uses: customer_totals
SELECT customer_id, last_order_date, recency_days,
       CASE WHEN recency_days <= 180 THEN 'active'
            WHEN recency_days <= 365 THEN 'at_risk'
            ELSE 'churned' END AS status
FROM customer_totals

-- The effect of an offer by the number of offers that the customer had been sent before.
-- uses: campaign_responses
SELECT earlier_offers, count(*) FILTER (treated) AS treated_customers,
       count(*) FILTER (NOT treated) AS holdout_customers,
       avg(converted::INT) FILTER (treated) AS treated_rate,
       avg(converted::INT) FILTER (NOT treated) AS holdout_rate,
       treated_customers
           * (avg(response_cents) FILTER (treated) - avg(response_cents) FILTER (NOT treated))
           AS incremental_cents,
       (treated_rate - holdout_rate) / nullif(sqrt(
           avg(converted::INT) * (1 - avg(converted::INT))
           * (1 / nullif(treated_customers, 0) + 1 / nullif(holdout_customers, 0))), 0) AS z_score
FROM (
    SELECT *, count(*) FILTER (treated) OVER (PARTITION BY customer_id ORDER BY sent_at, send_id)
                  - treated::INT AS earlier_offers
    FROM campaign_responses
)
GROUP BY earlier_offers

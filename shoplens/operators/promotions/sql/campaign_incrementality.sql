-- What each campaign added within 14 days, against its holdout group.
-- uses: campaign_responses
SELECT campaign, count(*) FILTER (treated) AS treated_customers,
       count(*) FILTER (NOT treated) AS holdout_customers,
       avg(converted::INT) FILTER (treated) AS treated_rate,
       avg(converted::INT) FILTER (NOT treated) AS holdout_rate,
       treated_customers
           * (avg(response_cents) FILTER (treated) - avg(response_cents) FILTER (NOT treated))
           AS incremental_cents,
       (treated_rate - holdout_rate) / nullif(sqrt(
           avg(converted::INT) * (1 - avg(converted::INT))
           * (1 / nullif(treated_customers, 0) + 1 / nullif(holdout_customers, 0))), 0) AS z_score
FROM campaign_responses
GROUP BY campaign

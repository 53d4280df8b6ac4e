-- Each customer's first send of each campaign, and what they bought in the next 14 days.
-- uses: sales_lines
SELECT c.campaign, c.customer_id, c.send_id, c.sent_at, c.treated, count(line_id) > 0 AS converted,
       coalesce(sum(net_cents), 0) AS response_cents
FROM (
    FROM campaign_sends
    QUALIFY row_number() OVER (PARTITION BY campaign, customer_id ORDER BY sent_at, send_id) = 1
) c
LEFT JOIN sales_lines s ON s.customer_id = c.customer_id
 AND s.ordered_at > c.sent_at AND s.ordered_at <= c.sent_at + INTERVAL 14 DAY
GROUP BY ALL

-- Every product's return rate, and whether it stands out from that of its category.
-- uses: sales_lines
WITH counts AS (
    SELECT product_id, category, count(*) AS lines, count(*) FILTER (returned) AS returns,
           sum(net_cents * returned::INT)::BIGINT AS refund_cents
    FROM sales_lines GROUP BY product_id, category
), peers AS (
    SELECT *, nullif(sum(lines) OVER w - lines, 0) AS peer_lines,
           sum(returns) OVER w - returns AS peer_returns,
           sum(returns) OVER w / sum(lines) OVER w AS p
    FROM counts
    WINDOW w AS (PARTITION BY category)
)
SELECT product_id, category, lines, returns, refund_cents, returns / lines AS return_rate,
       peer_returns / peer_lines AS peer_rate,
       (return_rate - peer_rate) / nullif(sqrt(p * (1 - p) * (1 / lines + 1 / peer_lines)), 0)
           AS z_score,
       coalesce(returns >= 5 AND z_score >= 3, false) AS hotspot
FROM peers

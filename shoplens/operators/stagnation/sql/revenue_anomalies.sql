-- Daily revenue of each category against the same weekday of the nine weeks before.
-- uses: sales_lines
WITH calendar AS (
    SELECT unnest(generate_series(
        min(order_date)::TIMESTAMP, max(order_date)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day
    FROM sales_lines
), daily AS (
    SELECT c.category, d.day, coalesce(sum(s.net_cents), 0)::BIGINT AS net_cents
    FROM (SELECT DISTINCT category FROM sales_lines) c
    JOIN calendar d ON true
    LEFT JOIN sales_lines s ON s.category = c.category AND s.order_date = d.day
    GROUP BY ALL
), history AS (
    SELECT d.*, h.net_cents AS past_cents,
           (median(h.net_cents) OVER (PARTITION BY d.category, d.day))::BIGINT AS median_cents
    FROM daily d
    JOIN daily h ON h.category = d.category AND isodow(h.day) = isodow(d.day)
     AND d.day - h.day BETWEEN 7 AND 63
)
SELECT category, day, net_cents, median_cents,
       median(abs(past_cents - median_cents))::BIGINT AS mad_cents,
       (net_cents - median_cents) / nullif(mad_cents, 0) AS score,
       coalesce(abs(score) > 5, false) AS anomalous
FROM history
GROUP BY category, day, net_cents, median_cents
HAVING count(*) = 9

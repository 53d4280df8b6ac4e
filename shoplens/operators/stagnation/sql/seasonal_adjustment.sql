-- Trend, seasonal index and adjusted revenue per category and month.
-- uses: sales_lines, complete_months
WITH monthly AS (
    SELECT c.category, m.month, coalesce(sum(s.net_cents), 0)::BIGINT AS net_cents
    FROM (SELECT DISTINCT category FROM sales_lines) c
    JOIN complete_months m ON true
    LEFT JOIN sales_lines s
      ON s.category = c.category AND date_trunc('month', s.order_date) = m.month
    GROUP BY ALL
), trends AS (
    SELECT m.category, m.month, m.net_cents,
           CASE WHEN count(*) = 13 THEN sum(
               n.net_cents * CASE abs(date_diff('month', m.month, n.month)) WHEN 6 THEN 1 ELSE 2 END
           ) / 24 END AS trend_cents
    FROM monthly m
    JOIN monthly n ON n.category = m.category AND abs(date_diff('month', m.month, n.month)) <= 6
    GROUP BY m.category, m.month, m.net_cents
), raw_indexes AS (
    SELECT category, month(month) AS month_no, avg(net_cents / trend_cents) AS raw_index
    FROM trends WHERE trend_cents > 0 GROUP BY ALL
), scaled AS (
    SELECT category, month_no, raw_index / nullif(avg(raw_index) OVER w, 0) AS seasonal_index
    FROM raw_indexes
    WINDOW w AS (PARTITION BY category)
    QUALIFY count(*) OVER w = 12
)
SELECT t.*, seasonal_index, net_cents / nullif(seasonal_index, 0) AS adjusted_cents
FROM trends t
LEFT JOIN scaled i ON i.category = t.category AND i.month_no = month(t.month)

-- How customers moved between segments over the last year.
-- uses: rfm_snapshots
SELECT from_segment, to_segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS from_share,
       sum(spent)::BIGINT AS net_cents
FROM (
    SELECT coalesce(e.rfm_segment, 'none') AS from_segment, n.rfm_segment AS to_segment,
           n.net_cents - coalesce(e.net_cents, 0) AS spent
    FROM rfm_snapshots n
    LEFT JOIN rfm_snapshots e ON e.customer_id = n.customer_id AND e.days_ago = 365
    WHERE n.days_ago = 0
)
GROUP BY from_segment, to_segment

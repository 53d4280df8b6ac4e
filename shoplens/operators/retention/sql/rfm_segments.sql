-- Recency, frequency and spend scores and a segment for every customer.
-- uses: rfm_snapshots
SELECT * EXCLUDE (days_ago) FROM rfm_snapshots WHERE days_ago = 0

-- The one customer of each lapsed household that has not been contacted lately, before the draw.
-- uses: retention_study, identity_stitching, order_totals
WITH sheet AS (
    SELECT s.*, coalesce(household_id, customer_id) AS household_id
    FROM retention_study s LEFT JOIN identity_stitching USING (customer_id)
), excluded AS (
    SELECT household_id FROM sheet WHERE status = 'active'
    UNION
    SELECT coalesce(household_id, customer_id)
    FROM campaign_sends LEFT JOIN identity_stitching USING (customer_id)
    WHERE treated AND sent_at::DATE >= (SELECT max(order_date) FROM order_totals) - 30
)
SELECT household_id, customer_id, rfm_segment, net_cents
FROM sheet
WHERE contactable AND status <> 'active' AND household_id NOT IN (FROM excluded)
QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY net_cents DESC, customer_id) = 1

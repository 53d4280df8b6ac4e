-- Each month against the same month a year earlier, with the factor that cost the most.
-- uses: monthly_factors
SELECT month, buyers, orders, net_cents, new_cents, yoy, stagnant,
       CASE WHEN list_min(effects) < 0
            THEN ['buyers', 'frequency', 'aov'][list_position(effects, list_min(effects))]
       END AS main_drag
FROM (
    SELECT m.*, (m.net_cents - p.net_cents) / nullif(p.net_cents, 0) AS yoy,
           coalesce(p.net_cents > 0 AND (m.net_cents - p.net_cents) * 50 <= p.net_cents, false)
               AS stagnant,
           [round((m.b - p.b) * p.f * p.a, 4), round(m.b * (m.f - p.f) * p.a, 4),
            round(m.b * m.f * (m.a - p.a), 4)] AS effects
    FROM monthly_factors m
    LEFT JOIN monthly_factors p ON p.month = m.month - INTERVAL 12 MONTH
)

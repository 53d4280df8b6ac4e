-- Each month's change in revenue as due to buyers, order frequency and order value.
-- uses: monthly_factors
SELECT m.month, m.net_cents - p.net_cents AS delta_cents,
       (m.b - p.b) * p.f * p.a AS buyers_effect,
       m.b * (m.f - p.f) * p.a AS frequency_effect,
       m.b * m.f * (m.a - p.a) AS aov_effect
FROM monthly_factors m
JOIN monthly_factors p ON p.month = m.month - INTERVAL 1 MONTH

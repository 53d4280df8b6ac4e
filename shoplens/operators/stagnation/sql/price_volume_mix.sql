-- Each category's change in revenue as volume, mix, price and entry or exit.
-- uses: category_years
WITH continuing AS (
    SELECT category, sum(base_units) OVER () AS t0, sum(current_units) OVER () AS t1,
           base_cents / base_units AS p0, current_cents / current_units AS p1
    FROM category_years
    WHERE base_units > 0 AND current_units > 0
)
SELECT category, current_cents - base_cents AS delta_cents,
       coalesce((t1 - t0) * (base_units / t0) * p0, 0) AS volume_effect,
       coalesce(t1 * (current_units / t1 - base_units / t0) * p0, 0) AS mix_effect,
       coalesce(current_units * (p1 - p0), 0) AS price_effect,
       (CASE WHEN t0 IS NULL THEN delta_cents ELSE 0 END)::DOUBLE AS entry_exit_effect
FROM category_years LEFT JOIN continuing USING (category)

-- What each category adds to the growth from one year to the next.
-- uses: category_years
SELECT category, base_cents, current_cents, current_cents - base_cents AS delta_cents,
       (current_cents - base_cents) / nullif(sum(base_cents) OVER (), 0) AS contribution
FROM category_years

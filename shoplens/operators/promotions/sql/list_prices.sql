-- Each product's prices in cents, with the one before and the time at which each ends.
SELECT change_id, product_id, valid_from, lead(valid_from) OVER w AS valid_to,
       (lag(list_price) OVER w * 100)::BIGINT AS old_cents, (list_price * 100)::BIGINT AS new_cents
FROM (
    FROM price_changes WHERE list_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY change_id DESC) = 1
)
WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)

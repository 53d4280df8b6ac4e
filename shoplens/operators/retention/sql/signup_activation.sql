-- The share of each month's new accounts that place an order within 30 days.
-- uses: customer_totals
SELECT date_trunc('month', signed_up_at)::DATE AS month, count(*) AS accounts,
       count(*) FILTER (purchase_days[1] <= signed_up_at::DATE + 30) AS activated,
       count(orders) - activated AS activated_later, count(*) - count(orders) AS never_ordered,
       activated / accounts AS activation_rate
FROM shop_customers LEFT JOIN customer_totals USING (customer_id)
WHERE signed_up_at::DATE BETWEEN (SELECT min(order_date) FROM order_totals)
                             AND (SELECT max(order_date) - 30 FROM order_totals)
GROUP BY 1

-- Orders with their month and the month of their customer's first order.
-- uses: order_totals
SELECT *, date_trunc('month', order_date)::DATE AS month,
       date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort
FROM order_totals

-- How much of what each customer buys is discounted.
-- uses: sales_lines
SELECT customer_id, count(*) AS lines, count(*) FILTER (discount_bp >= 500) AS deep_lines,
       deep_lines / lines AS deep_share,
       CASE WHEN 3 * deep_lines >= 2 * lines THEN 'high'
            WHEN 3 * deep_lines >= lines THEN 'mixed'
            ELSE 'low' END AS reliance
FROM sales_lines
GROUP BY customer_id

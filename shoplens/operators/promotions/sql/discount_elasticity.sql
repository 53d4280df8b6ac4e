-- How quantities go with discounts in each category.
-- uses: sales_lines
SELECT category, count(*) AS lines,
       round(regr_slope(ln(quantity), ln(1 - discount_bp / 10000)), 6) AS elasticity,
       round(regr_intercept(ln(quantity), ln(1 - discount_bp / 10000)), 6) AS intercept
FROM sales_lines
WHERE discount_bp < 10000
GROUP BY category
HAVING count(*) >= 30 AND count(DISTINCT discount_bp) >= 2

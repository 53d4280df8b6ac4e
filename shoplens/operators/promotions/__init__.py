"""Cost and impact analysis of discounts, promotions, coupons, campaigns and price changes."""

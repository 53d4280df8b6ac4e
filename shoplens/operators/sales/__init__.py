"""Sales analytics: KPIs, rollups, top products and sales channels."""

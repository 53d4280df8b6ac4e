"""Market basket analysis: co-purchases, co-views and purchase sequences."""

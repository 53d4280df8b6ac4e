"""Clean raw exports into the three base DataFrames for analysis: sales, orders and events."""

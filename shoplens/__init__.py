"""E-commerce analytics on PySpark: behaviour, retention, sales and promotions."""

__version__ = "0.1.0"

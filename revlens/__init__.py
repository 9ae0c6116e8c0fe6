"""Subscription analytics on Spark: cleaning, revenue, churn, retention, product and support reports."""

__version__ = "0.1.0"

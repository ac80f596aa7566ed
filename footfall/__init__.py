"""Clickstream and ad-click analytics for a web shop, on Spark."""

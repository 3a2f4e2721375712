"""Delivery-performance analytics on Spark: star schema, KPIs and late-delivery prediction."""

__version__ = "0.1.0"

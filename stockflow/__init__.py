"""Spark pipelines that turn inventory and price events into stock levels, price history and quality reports."""

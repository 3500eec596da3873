"""Retail sales analytics on Spark, from a raw star schema to a scored churn model.

``functions`` builds column expressions, ``operators`` provides generic DataFrame transformations,
``sources`` reads and writes tables, ``plans`` defines analytical queries on the star schema,
``jobs`` maintains warehouse tables and ``streaming`` updates them incrementally as sales arrive.
"""

__version__ = "0.1.0"

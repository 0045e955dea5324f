"""starload: a car-rental star schema loaded and analysed with stock Apache Spark.

The package turns raw daily rental records and customer CSV feeds into a
type 2 customer dimension and a rentals fact table, audits data quality along
the way, and answers revenue, customer and trend questions over the star.
Every step is a DataFrame-in, DataFrame-out function so Catalyst can plan,
prune and push down across the whole chain.
"""

__all__ = ["session", "schemas"]

"""shopsense: shop footfall, health-check regression and order-sequence jobs on Spark.

Every job is a plain function from DataFrames to a DataFrame, built from
Spark's own column expressions so Catalyst can prune, push down and plan it.
"""

__all__ = ["session"]

"""strata: layered (raw, clean, summary) batch analytics for a paged brewery directory on Spark.

Every step is a DataFrame transformation that Spark plans, partitions and runs on executors:
fetching pages, parsing JSON, typing and partitioning records, and counting them by type and
location. See the README for the layout of the package.
"""

__all__ = ["schemas"]

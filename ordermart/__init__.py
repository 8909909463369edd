"""ordermart: order analytics and data quality on Spark.

Raw orders, customers and products are cleaned (staging), joined into an
order fact, and rolled up into a customer dimension and a daily KPI mart.
Declarative checks validate every layer; their results, mart row counts and
ingest runs are kept as queryable log tables. Everything is expressed with
the public DataFrame API so Catalyst plans it and the same code runs on a
laptop or a large cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

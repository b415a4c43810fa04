"""shipcast: weekly demand and warehouse-volume planning on Spark DataFrames.

The package turns raw shipment lines into a clean, de-duplicated line table, rolls
it up into Monday-start weekly series per (category, brand, warehouse), checks data
quality, builds leakage-safe calendar, holiday and history features, trains and
backtests boosted-tree models, scores forecast requests in batch
and derives accuracy, capacity and planning tables.

Every operator takes and returns a ``pyspark.sql.DataFrame`` and stays lazy; only
contract guards, model fits and sinks start Spark jobs.
"""

__version__ = "0.1.0"

SERIES_KEYS = ("category", "brand", "whseid")
TARGETS = ("total_qty", "total_cbm")

"""storeops: store-operations analytics for a coffee bar, built on Spark DataFrames.

Typed loading and validation of the raw till, menu, recipe, stock and staffing
exports, and reports on sales, customers, menu, stock and staffing.  See README.md.
"""

from storeops.sources.tables import StoreTables, load_tables

__all__ = ["StoreTables", "load_tables"]

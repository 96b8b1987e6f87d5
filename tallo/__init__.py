"""tallo: load, validate and report on related order-entry tables with Spark.

The library turns raw operational exports (Parquet tables or SQL insert
scripts) into constraint-checked tables: surrogate keys in arrival order,
declared types, lengths, required values, primary and foreign keys, with
bad rows set aside together with their reasons.  On top of the loaded
tables it offers cleaning operators and business reports, all written as
Spark DataFrame plans.
"""

__all__ = ["session", "spec", "retail"]

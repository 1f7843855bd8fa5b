"""barwise: keyed market time-series analytics on Spark.

Everything works on long DataFrames keyed by a symbol (``coin``) and a bar
time (``ts``).  Sub-packages:

* ``sources``   -- table schemas, readers, ingest/cleaning jobs and stores.
* ``functions`` -- column expressions (guards, element-wise maths, price
  transforms, candlestick rules) that stay inside whole-stage codegen.
* ``operators`` -- keyed series operators: windows, grids, fills, per-series
  kernels (recurrences, filters, warping), pair statistics, regimes, models
  and backtests.
* ``plans``     -- the named jobs, each a function ``(spark, base_dir)`` that
  reads the input tables under ``base_dir`` and returns a DataFrame.
* ``streaming`` -- Structured Streaming jobs over the same tables.
"""

__all__ = ["config", "sources", "functions", "operators", "plans", "streaming"]

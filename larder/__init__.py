"""larder: inventory analytics for perishable stock held in many fridges, on Spark.

The package cleans raw orders, stock movements and manual counts, models them as a
star schema, and derives a stock ledger whose running balance restarts at each
physical count.  Reports, quality checks, incremental loads, snapshots and
streaming views are built on top of it, all as DataFrame plans.

Layout:
    larder.sources    raw table schemas, readers and table storage
    larder.functions  shared column expressions (event order, name keys, ...)
    larder.operators  DataFrame -> DataFrame steps (staging, star, ledger, reports)
    larder.plans      jobs that read raw tables and run whole analyses or builds
    larder.streaming  Structured Streaming versions of the live views
"""

__version__ = "0.1.0"

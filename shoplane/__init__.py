"""shoplane: order ingestion and sales analytics for an online shop, on Spark.

The library is a set of DataFrame -> DataFrame transforms (``operators``),
column expressions (``functions``), readers and writers (``sources``),
named end-to-end queries over a folder of tables (``plans``), Structured
Streaming jobs (``streaming``) and MLlib models (``models``).
"""

__version__ = "0.1.0"

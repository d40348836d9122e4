"""tillpulse: retail analytics on Spark.

Batch reports, data-quality checks, warehouse loading and real-time sensor
processing for a retail chain (tills, loyalty members, store sensors), written
on the public DataFrame, SQL and Structured Streaming APIs.
"""

__version__ = "0.1.0"

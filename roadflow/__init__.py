"""Road-camera passage analytics on Spark.

Land, clean and compact vehicle passage streams into partitioned tables, rank
the busiest roads per area, track road and camera speeds over sliding windows,
flag vehicles on a changing watch list, and train and apply per-camera models
that forecast the next minute's speed class.

Every operator is a plain function from DataFrame to DataFrame built from Spark
SQL expressions, so batch jobs and Structured Streaming jobs share them.
"""

__all__ = ["functions", "sources", "operators", "sinks", "streaming", "plans"]

"""Jobs: each reads the tables under a data folder, runs its operators and returns the result.

Every job function takes ``(spark, data_dir)``, where ``data_dir`` holds the
tables as ``<name>.parquet``. Jobs that maintain tables write them to a fresh
folder under the session's shared ``spark.checkpoint.dir`` and return what
they wrote, read back.
"""

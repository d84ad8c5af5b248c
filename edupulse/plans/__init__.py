"""Jobs and queries of the warehouse and the metrics.

Every query function takes ``(spark, tables_dir)`` where ``tables_dir`` holds the landed
tables as ``<name>.parquet``, and returns a DataFrame without collecting it.  Jobs that
write tables take the target folder as an argument as well.
"""

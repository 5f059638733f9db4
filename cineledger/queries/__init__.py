"""All jobs and reports, exposed as functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` holds the landed Parquet tables and is read-only. Jobs that write use new directories
under ``spark.checkpoint.dir`` and their own copy of the store, then read back and return their output.
"""

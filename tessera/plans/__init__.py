"""End-to-end jobs.  Every public job takes ``(spark, data_dir)`` and returns a
DataFrame; ``data_dir`` holds one Parquet dataset per input table."""

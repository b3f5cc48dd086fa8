"""End-to-end jobs. Each job takes ``(spark, base_dir)``, reads its input
tables from ``base_dir/<table>.parquet`` and returns a DataFrame; jobs that
publish tables also write them under the session's checkpoint folder."""

"""End-to-end jobs. Each public job takes ``(spark, source_dir)``, where
``source_dir`` holds the review tables as Parquet, and returns a DataFrame."""

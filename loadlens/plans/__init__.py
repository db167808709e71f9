"""Batch jobs. Each takes ``(spark, data_dir)``, plus ``output_dir`` if it writes output, and returns a DataFrame."""

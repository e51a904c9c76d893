"""End-to-end jobs and table-level entry points ``f(spark, data_dir)``."""

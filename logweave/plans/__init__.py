"""End-to-end jobs.

Each module holds the DataFrame-level jobs of one log family and an entry
point per job taking ``(spark, tables_dir)``, where ``tables_dir`` holds
the raw tables as ``<name>.parquet``.
"""

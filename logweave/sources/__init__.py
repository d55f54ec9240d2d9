"""Readers and writers: text lines, Parquet tables, day folders, list stores."""

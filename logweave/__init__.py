"""logweave: log analytics on Spark DataFrames.

Raw delimited logs (campus network actions, portal logins, cell-station
events, access/URL/course logs, session accounting lines, message streams)
are parsed, validated, joined and ranked with built-in Spark SQL
expressions so that every job runs distributed and inside whole-stage
code generation.

Package layout:

- ``sources``: readers for text lines, day-partitioned folders, Parquet
  tables and streams; writers for text, JSON lines, per-key folders and
  list stores.
- ``functions``: column expressions (field splitting, time parsing, IPv4
  numbers, URL pieces, JSON rules).
- ``operators``: DataFrame operators (counting, ranking, skew-safe ordered
  prefix aggregates, as-of and range joins, stays, sessions, regression).
- ``plans``: the end-to-end jobs, each a function of DataFrames plus an
  entry point taking ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming versions of the counting and tagging
  jobs.
- ``cli``: command-line entry for the scheduled jobs (``python -m logweave``).
"""

__version__ = "0.1.0"

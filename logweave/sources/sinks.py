"""Writers for job results: text part files, delimited exports, JSON lines,
per-key folders, day partitions, list stores and the console."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.fields import join_fields
from logweave.sources.lists import deliver


def write_text(df: DataFrame, path: str, cols: list[str] | None = None, sep: str = ",",
               null_text: str = "null", mode: str = "overwrite") -> None:
    """Write each row as one delimited line into text part files."""
    cols = cols or df.columns
    df.select(join_fields(cols, sep, null_text).alias("value")).write.mode(mode).text(path)


def append_delimited(df: DataFrame, path: str, cols: list[str], sep: str = ",",
                     leading_sep: bool = False) -> None:
    """Append the chosen fields of every row to an export folder.

    NULL (an absent field) is written as the empty string.  Each run adds
    new part files; earlier exports stay.
    """
    line = join_fields(cols, sep, "", leading_sep=leading_sep)
    df.select(line.alias("value")).write.mode("append").text(path)


def task_output_path(base: str, task_id: str) -> str:
    """``<base>/<task_id>``, rejecting ids that are empty or leave the base."""
    if not task_id or task_id in (".", "..") or "/" in task_id or "\\" in task_id:
        raise ValueError(f"invalid task id: {task_id!r}")
    return posixpath.join(base.rstrip("/"), task_id)


def write_json_lines(df: DataFrame, base: str, task_id: str, single_file: bool = True) -> str:
    """Replace ``<base>/<task_id>`` with the rows as JSON lines.

    Only that task's folder is overwritten; sibling tasks stay.  With
    ``single_file`` the rows are shuffled into one partition at the end, so
    everything upstream keeps its parallelism.
    """
    path = task_output_path(base, task_id)
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").json(path)
    return path


def write_by_key(df: DataFrame, path: str, key: str, mode: str = "overwrite",
                 files_per_key: int = 1, sort: list[str] | None = None) -> None:
    """Write one output folder per value of ``key`` (``key=value/``).

    Rows are shuffled by key, so a folder gets few files.  Adaptive execution splits a key
    that it measures as large over several tasks.  Raise ``files_per_key`` to
    spread every key over that many tasks (the same row always lands in the same file).
    Within a file, rows are in the order of the columns ``sort``.
    """
    if files_per_key > 1:
        salt = F.abs(F.xxhash64(*[F.col(c) for c in df.columns])) % files_per_key
        out = df.repartition(key, salt)
    else:
        out = df.hint("rebalance", key)
    if sort:
        out = out.sortWithinPartitions(key, *sort)
    out.write.mode(mode).partitionBy(key).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: str, fmt: str = "parquet") -> None:
    """Write a table partitioned by ``by``, replacing only the partitions present in ``df``.

    Rerunning one day therefore rewrites just that day.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(by).format(fmt).save(path))


def partition_values(df: DataFrame, by: str) -> list[str]:
    """The values of the partition column in ``df``, such as the days of a load."""
    return [str(r[0]) for r in df.select(by).distinct().collect()]


def replace_partitions(df: DataFrame, path: str, by: str, values: list[str]) -> None:
    """Replace the partitions ``values`` of a table by the rows of ``df``.

    A partition for which ``df`` has no row becomes empty.
    """
    write_partitioned(df, path, by)
    nothing = df.drop(by).limit(0).coalesce(1)
    for value in set(values) - set(partition_values(df, by)):
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{by}={value}")


def push_list(df: DataFrame, key: str, value_col: str, store_factory) -> None:
    """Push every row's ``value_col`` onto the single list ``key`` (see :func:`lists.deliver`)."""
    deliver(df.select(F.lit(key).alias("key"), F.col(value_col).alias("value")), store_factory)


def push_list_by_key(df: DataFrame, key_col: str, value_col: str, store_factory) -> None:
    """Push each row's ``value_col`` onto the list named by its ``key_col`` (see :func:`lists.deliver`)."""
    deliver(df.select(F.col(key_col).alias("key"), F.col(value_col).alias("value")), store_factory)


def write_console(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows."""
    df.show(n, truncate=False)


def with_line(df: DataFrame, cols: list[str], sep: str = ",", null_text: str = "null",
              name: str = "line") -> DataFrame:
    """Add ``name``: the row's values joined into one unquoted line."""
    return df.withColumn(name, join_fields(cols, sep, null_text))


def with_document(df: DataFrame, cols: list[str], name: str = "document") -> DataFrame:
    """Add ``name``: the row as one JSON object with the given keys."""
    return df.withColumn(name, F.to_json(F.struct(*[F.col(c) for c in cols])))

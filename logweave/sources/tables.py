"""Readers for raw log lines and the Parquet tables that hold them."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; projections and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """One row (``value``) per line of the given files, folders or globs."""
    if isinstance(paths, str):
        paths = [paths]
    paths = list(paths)
    if not paths:
        raise ValueError("no input paths")
    return spark.read.text(paths)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """``seq, line`` of a log kept as text files or, if ``path`` ends with ``.parquet``, as a table.

    For text files, ``seq`` only tells lines apart.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("seq", "line")
    return read_lines(spark, path).select(F.monotonically_increasing_id().alias("seq"), F.col("value").alias("line"))


def day_list(start_day: str, end_day: str) -> list[str]:
    """Days ``yyyy-MM-dd`` from ``start_day`` to ``end_day`` inclusive; raises when reversed."""
    start = _dt.date.fromisoformat(start_day)
    end = _dt.date.fromisoformat(end_day)
    if end < start:
        raise ValueError(f"reversed day range: {start_day} > {end_day}")
    return [(start + _dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]


def day_paths(template: str, start_day: str, end_day: str) -> list[str]:
    """Paths of each day in a range.

    ``template`` holds ``{day}`` (e.g. ``/logs/{day}/*`` or ``/logs/{day}.txt``);
    without it the day and ``/*`` are appended to the base.
    """
    fmt = template if "{day}" in template else template + "{day}/*"
    return [fmt.format(day=d) for d in day_list(start_day, end_day)]


def _day_from_path_pattern(template: str) -> str:
    """Regex that captures the day in a file path laid out by ``template``."""
    import re

    suffix = template.split("{day}", 1)[1]
    parts = []
    for ch in suffix:
        if ch == "*":
            parts.append("[^/]*")
        elif ch == "?":
            parts.append("[^/]")
        else:
            parts.append(re.escape(ch))
    # e.g. "{day}/*" -> "<day>/[^/]*$", "{day}.txt" -> "<day>\.txt$"
    return r"([0-9]{4}-[0-9]{2}-[0-9]{2})" + "".join(parts) + "$"


def _day_of(path: Column, template: str) -> Column:
    """The day in a file path laid out by ``template`` (see :func:`day_paths`)."""
    fmt = template if "{day}" in template else template + "{day}/*"
    return F.regexp_extract(path, _day_from_path_pattern(fmt), 1)


def read_day_range(spark: SparkSession, template: str, start_day: str, end_day: str,
                   skip_missing: bool = False) -> DataFrame:
    """Lines of the days in ``[start_day, end_day]`` laid out one folder or file per day.

    All day paths go to a single scan (Spark lists them in parallel); the
    day of each line is read back from its file path into ``log_day`` and
    its file-order position kept in ``seq`` (see :func:`with_file_order`).
    A missing day fails the scan unless ``skip_missing`` is set.
    """
    days = day_list(start_day, end_day)
    fmt = template if "{day}" in template else template + "{day}/*"
    paths = [fmt.format(day=d) for d in days]
    if skip_missing:
        exists = _glob_exists(spark)
        paths = [p for p in paths if exists(p)]
    if not paths:
        raise FileNotFoundError(f"no input for days {start_day}..{end_day}")
    lines = spark.read.text(paths)
    lines = lines.withColumn("log_day", _day_of(F.col("_metadata.file_path"), template))
    return with_file_order(lines).withColumnRenamed("value", "line")


def stored_days(spark: SparkSession, template: str) -> list[str]:
    """The days for which files laid out by ``template`` (see :func:`day_paths`) exist, in order."""
    import re

    fmt = template if "{day}" in template else template + "{day}/*"
    digits = "-".join(["[0-9]" * 4, "[0-9]" * 2, "[0-9]" * 2])
    path = spark._jvm.org.apache.hadoop.fs.Path(fmt.format(day=digits))
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    day = re.compile(_day_from_path_pattern(fmt))
    return sorted({day.search(status.getPath().toString()).group(1) for status in found})


def numbered_lines(spark: SparkSession, template: str, start_day: str | None = None, end_day: str | None = None,
                   skip_missing: bool = False) -> DataFrame:
    """``log_day, pos, line``: every line of a range of days as written, numbered from 1 within its day.

    Lines count in file order: files by name, then from the top.  Without a range,
    all days with files are read.  The lines stay where they are read: their row ids
    grow by one inside a file split, so a first pass that only counts the lines of each
    split gives the distance between row id and position.
    """
    if start_day is None or end_day is None:
        days = stored_days(spark, template)
        if not days:
            raise FileNotFoundError(f"no day of {template}")
        lines = read_day_range(spark, template, start_day or days[0], end_day or days[-1], skip_missing=True)
    else:
        lines = read_day_range(spark, template, start_day, end_day, skip_missing)
    lines = lines.select(F.col("seq.file_path").alias("file"), F.col("seq.file_block_start").alias("start"),
                         F.col("seq.row").alias("id"), "line")
    sizes = lines.groupBy("file", "start").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")) \
        .withColumn("log_day", _day_of(F.col("file"), template))
    earlier = Window.partitionBy("log_day").orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("file", "start", "log_day",
                          (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(F.broadcast(shifts), ["file", "start"]) \
        .select("log_day", (F.col("id") + F.col("shift")).alias("pos"), "line")  # one shift for each file split


def with_file_order(df: DataFrame, name: str = "seq", day_col: str | None = "log_day") -> DataFrame:
    """Add ``name``: a sortable position of each line in file order.

    Spark hands file splits to tasks largest first, so a row id alone does
    not follow file order.  The position is ``(day, file path, split
    start, row id)``: row ids grow with the line order inside a split, and
    splits of a file are ordered by their start offset.  Must be applied
    directly on a file scan.
    """
    parts = [F.col(day_col)] if day_col else []
    parts += [F.col("_metadata.file_path"), F.col("_metadata.file_block_start"),
              F.monotonically_increasing_id().alias("row")]
    return df.withColumn(name, F.struct(*parts))


def _glob_exists(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def exists(path: str) -> bool:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        found = fs.globStatus(p)
        return found is not None and len(found) > 0

    return exists


def filter_day_range(df: DataFrame, start_day: str, end_day: str, day_col: str = "log_day",
                     require_all: bool = False) -> DataFrame:
    """Rows whose ``day_col`` lies in ``[start_day, end_day]``.

    The comparison is pushed into the Parquet scan (or prunes ``day=``
    partitions).  With ``require_all`` a day of the range without any row
    raises, mirroring a missing day folder; that check reads only the
    distinct days, one value per day.
    """
    days = day_list(start_day, end_day)
    out = df.where(F.col(day_col).between(start_day, end_day))
    if require_all:
        present = {r[0] for r in out.select(day_col).distinct().collect()}
        missing = [d for d in days if d not in present]
        if missing:
            raise FileNotFoundError(f"no input for days {missing}")
    return out


def split_fields(df: DataFrame, sep: str = ",", col: str = "value", out: str = "fields") -> DataFrame:
    """Add ``out``: the fields of ``col`` split on the literal ``sep`` (trailing empties kept)."""
    from logweave.functions.fields import split_line

    return df.withColumn(out, split_line(col, sep))


def read_table(spark: SparkSession, paths: str | Iterable[str], fields: str, sep: str = ",") -> DataFrame:
    """Delimited text files as an all-string table with columns named by ``fields``.

    Short lines get NULL for absent fields; extra fields are ignored.
    """
    from logweave.functions.fields import field, with_fields

    names = [n.strip() for n in fields.split(",")]
    lines = read_lines(spark, paths).withColumnRenamed("value", "line")
    s = with_fields(lines, "line", sep)
    return s.select(*[field("f", i).alias(n) for i, n in enumerate(names)])


def read_labeled_points(spark: SparkSession, paths: str | Iterable[str], dim: int = 8) -> DataFrame:
    """``label double, features array<double>`` from ``label,f1 f2 ... fn`` text lines."""
    from logweave.plans.learning import labeled_points

    return labeled_points(read_lines(spark, paths).withColumnRenamed("value", "line"), dim)

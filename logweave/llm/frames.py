"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.config import work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder in the shared work folder that the application removes when it ends."""
    path = work_dir(spark, purpose)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    system.mkdirs(target)
    system.deleteOnExit(target)
    return path


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to the shared work folder and read back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    The folder lasts until the application ends, which removes it.
    """
    path = work_folder(df.sparkSession, purpose) + "/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """Column names that ``df`` does not use yet, ``names`` where possible."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def carried(df: DataFrame, *own: str) -> tuple[DataFrame, list[Column]]:
    """The columns ``own`` of ``df`` with all others in one struct, and expressions that give back every column.

    Names that an operator adds on the way can then not clash with the input's.
    """
    (rest,) = free_names(df, "carried_columns")
    others = [F.col(f"`{c}`") for c in df.columns if c not in own]
    back = [F.col(c) if c in own else F.col(rest).getField(c).alias(c) for c in df.columns]
    return df.select(*own, (F.struct(*others) if others else F.lit(None)).alias(rest)), back


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def unit_hash(*cols: Column) -> Column:
    """A repeatable pseudo-random double strictly between 0 and 1 for the given values."""
    bits = F.xxhash64(*cols).bitwiseAND(F.lit((1 << 52) - 1))
    return (bits.cast("double") + 0.5) / F.lit(float(1 << 52))


def most_frequent(counts: DataFrame, count_col: str, limit: int) -> DataFrame:
    """The rows with the highest counts, at most ``limit`` of them.

    Counts are compared in steps of about a twelfth, so equal counts stay or go
    together and only one row for each step reaches the driver.
    """
    step = F.floor(F.log2(count_col) * 8)
    sizes = {r[0]: r[1] for r in counts.groupBy(step).count().collect()}
    least, total = max(sizes, default=0) + 1, 0
    for at in sorted(sizes, reverse=True):
        total += sizes[at]
        if total > limit:
            break
        least = at
    return counts.where(step >= least)


def joined(table: pa.Array, places: np.ndarray) -> memoryview:
    """The binary values at ``places`` of ``table`` (64-bit offsets), one after the other."""
    values = table.take(pa.array(places))
    _, ends, data = values.buffers()
    return memoryview(data or b"").cast("B")[:np.frombuffer(ends, np.int64)[len(values)]]

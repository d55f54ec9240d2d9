"""Exact duplicates by sorting whole texts.

Texts are range-partitioned by splitters taken from a sample, sorted, and each
text is compared in full with its neighbour, so equal texts form a run.  A text
that fills several ranges is dealt over them; its totals come from one small
aggregate beside the sort.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logweave.llm.frames import ascii_lower, carried, free_names, load, partitions

SAMPLES_PER_RANGE = 20


def _splitters(keys: DataFrame, ranges: int) -> list[str]:
    """``ranges`` - 1 keys that cut the sorted rows into ranges of about equal length."""
    share = min(1.0, SAMPLES_PER_RANGE * ranges / max(keys.count(), 1))
    sample = sorted(r[0] for r in keys.sample(fraction=share, seed=17).collect())
    return [sample[i * len(sample) // ranges] for i in range(1, ranges)] if sample else []


def _with_range(df: DataFrame, key: str, spread: Column, splitters: list[str], out: str) -> DataFrame:
    """Add ``out``, the range of ``key`` found by binary search.

    A key that is several splitters fills as many ranges; ``spread`` picks one.
    """
    times = Counter(splitters)
    cuts = sorted(times)
    if not cuts:
        return df.withColumn(out, F.lit(0))
    widths = [times[c] for c in cuts]
    ends = [sum(widths[:i + 1]) for i in range(len(cuts))]
    cut_list = F.split(F.lit(",".join(cuts)), ",")
    steps = F.array(*(F.lit(1 << b) for b in reversed(range(len(cuts).bit_length()))))
    passed = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(cut_list, at + step - 1) <= F.col(key), at + step).otherwise(at))
    last = F.col(out) - 1
    end, width = (F.get(F.array(*map(F.lit, x)), last) for x in (ends, widths))
    return df.withColumn(out, passed).withColumn(
        out, F.when(F.col(out) == 0, 0)
        .when(F.get(cut_list, last) == F.col(key), end - F.pmod(spread, width))
        .otherwise(end).cast("int"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 keep: str = "largest", ranges: int | None = None) -> DataFrame:
    """Every row of ``docs`` with its group of equal texts.

    Texts are equal when identical after lower-casing A-Z; NULL equals the empty
    text.  Added columns: ``keep_id`` (largest or smallest id of the group),
    ``group_size``, ``kept`` (true for one row of each group, also where ids
    repeat) and ``text_sha256`` of the lower-cased text.  NULL ids count as the
    last choice.  Input columns with those names are replaced.  An empty table
    gives an empty result.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep is 'largest' or 'smallest'")
    best = F.max if keep == "largest" else F.min
    docs = docs.drop("keep_id", "group_size", "kept", "text_sha256")
    columns = docs.columns
    n = ranges or partitions(docs.sparkSession)
    key, part, prev, first, run, total, top = free_names(
        docs, "sort_key", "range", "previous", "starts_run", "run", "hot_rows", "hot_id")
    text, ident = F.coalesce(F.col(text_col), F.lit("")), F.col(id_col)
    lowered = ascii_lower(text)
    # The first characters order the rows by content; the digest tells long common openings apart.
    keyed = docs.withColumn(key, F.concat(F.hex(F.substring(lowered, 1, 16)), F.sha2(lowered, 256)))
    splitters = _splitters(keyed.select(key), n)

    dealt = _with_range(keyed, key, F.xxhash64(ident), splitters, part).repartitionById(n, F.col(part))
    order = ident.desc_nulls_last() if keep == "largest" else ident.asc_nulls_last()
    by_content = W.partitionBy(part).orderBy(F.col(key), order)
    same = F.when(F.lag(key).over(by_content) == F.col(key),
                  ascii_lower(F.col(prev)) == lowered).otherwise(False)
    runs = (dealt.withColumn(prev, F.lag(text).over(by_content))
            .withColumn(first, ~same).drop(prev)
            .withColumn(run, F.sum(F.col(first).cast("long")).over(by_content)))
    in_run = W.partitionBy(part, run)
    out = (runs.withColumn("group_size", F.count(F.lit(1)).over(in_run))
           .withColumn("keep_id", best(ident).over(in_run)))

    hot = [k for k, times in Counter(splitters).items() if times > 1]
    if hot:  # at most one row for each range
        totals = (keyed.where(F.col(key).isin(hot)).groupBy(F.col(key))
                  .agg(F.count(F.lit(1)).alias(total), best(ident).alias(top)))
        out = (out.join(F.broadcast(totals), key, "left")
               .withColumn("group_size", F.coalesce(total, "group_size"))
               .withColumn("keep_id", F.coalesce(top, "keep_id")))
    return out.select(*columns, "keep_id", "group_size",
                      (F.col(first) & ident.eqNullSafe(F.col("keep_id"))).alias("kept"),
                      F.right(F.col(key), F.lit(64)).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    rows, back = carried(docs, id_col, text_col)
    return exact_groups(rows, id_col, text_col).where("kept").select(*back)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return exact_groups(docs).drop("text")

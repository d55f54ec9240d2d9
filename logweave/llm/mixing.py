"""Mixing sources to target weights by weighted random order.

Every document gets an exponential key divided by its quality weight, so better
documents tend to come first.  A source first gives whole epochs; the rest of
its budget is filled from its documents in key order.  Where that order stops is
found from sums over key bins and then inside one bin, so no source is ever
sorted in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logweave.llm.frames import carried, free_names, load, unit_hash, written

WORD = r"[^\x20\x09-\x0D]+"
KEY_BINS = 4096


def prose_share(text: Column) -> Column:
    """Share of a text's characters that are letters, white space, commas or full stops."""
    other = F.length(F.regexp_replace(text, r"[\p{L}\s.,]+", ""))
    return F.when(F.length(text) > 0, 1 - other / F.length(text)).otherwise(0.0)


def source_targets(sizes: DataFrame, source_col: str, weights: Sequence[float],
                   max_epochs: int) -> DataFrame:
    """Target of each source: its weight's share of all sizes, at most ``max_epochs`` its size.

    ``sizes`` has one row for each source with ``source_size``.  Sources take the
    weights in turn, in code-point order with NULL last.  What a cap cuts off
    goes to the others by weight: with sources ordered by cap over weight, the
    common level is the largest of (what is left) / (weight left).
    """
    every = W.orderBy(F.col(source_col).asc_nulls_last())
    by_ratio = W.orderBy(F.col("cap") / F.col("weight"), F.col("place"))
    before = by_ratio.rowsBetween(W.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(W.currentRow, W.unboundedFollowing)
    whole = W.partitionBy()
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    return (sizes.withColumn("place", F.row_number().over(every) - 1)
            .withColumn("weight", F.get(cycle, F.col("place") % len(weights)))
            .withColumn("cap", F.col("source_size") * float(max_epochs))
            .withColumn("level", (F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            .withColumn("target", F.least("cap", F.max("level").over(whole) * F.col("weight")))
            .select(source_col, "source_size", "target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 0) -> DataFrame:
    """Every row of ``docs`` with how often the mix takes it.

    Added columns: ``size`` (words; 0 for NULL), ``source_size``, ``target`` (both
    of the row's source), ``copies`` and ``taken`` (size times copies).  A source's
    taken words differ from its target by at most half of one document.  The same
    rows always give the same mix; rows equal in id and text share their fate.
    Input columns with the added names are replaced; an empty table stays empty.
    """
    added = ["size", "source_size", "target", "copies", "taken"]
    docs = docs.drop(*added)
    key, bin_, cut, epochs, own = free_names(docs, "mix_key", "mix_bin", "mix_cut", "mix_epochs", "mix_source")
    text = F.coalesce(F.col(text_col), F.lit(""))
    weight = 0.5 + prose_share(text)
    sized = (docs.withColumn("size", F.regexp_count(text, F.lit(WORD)).cast("long"))
             .withColumn(key, -F.log(unit_hash(F.col(id_col), F.crc32(text), F.lit(seed))) / weight))
    rows = written(sized.select(F.col(source_col).alias(own), "size", key)
                   .withColumn(bin_, F.floor((1 - F.exp(-F.col(key))) * KEY_BINS).cast("int")), "mix-sizes")

    bins = rows.groupBy(own, bin_).agg(F.sum("size").alias("bin_size"))
    targets = source_targets(bins.groupBy(own).agg(F.sum("bin_size").alias("source_size")),
                             own, weights, max_epochs)
    plan = (targets.withColumn(epochs, F.when(F.col("source_size") > 0, F.floor(
                F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
            .withColumn("rest", F.col("target") - F.col(epochs) * F.col("source_size")))
    plan = written(plan, "mix-plan")

    def joined(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        right = right.select(*(F.col(c).alias(f"r_{c}") if c in keys else F.col(c) for c in right.columns))
        on = [left[k].eqNullSafe(right[f"r_{k}"]) for k in keys]
        return left.join(right, on).drop(*(f"r_{k}" for k in keys))

    # The bin in which a source's order passes its remaining budget, then the last key taken in it.
    order = W.partitionBy(own).orderBy(bin_)
    last_bin = (joined(bins.withColumn("upto", F.sum("bin_size").over(order)), plan.select(own, "rest"), own)
                .where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("bin_size") <= F.col("rest")))
                .select(own, bin_, (F.col("rest") - F.col("upto") + F.col("bin_size")).alias("in_bin")))
    by_key = W.partitionBy(own).orderBy(key)
    last_key = (joined(rows, last_bin, own, bin_)
                .withColumn("middle", F.sum("size").over(by_key) - F.col("size") / 2)
                .groupBy(own, bin_)
                .agg(F.max(F.when(F.col("middle") <= F.col("in_bin"), F.col(key))).alias("last_key")))
    # Without a key taken in that bin, the order stops where the bin begins.
    stop = last_key.select(own, F.coalesce("last_key", -F.log(1 - F.col(bin_) / KEY_BINS)).alias(cut),
                           F.col("last_key").isNotNull().alias("closed"))
    plan = plan.join(stop.withColumnRenamed(own, "r"), F.col(own).eqNullSafe(F.col("r")), "left").drop("r", "rest")
    plan = written(plan, "mix-stops")  # its size is then known when Spark plans the join
    extra = F.when(F.col("closed"), F.col(key) <= F.col(cut)).otherwise(F.col(key) < F.col(cut))
    return (sized.join(plan, F.col(source_col).eqNullSafe(F.col(own)))
            .withColumn("copies", F.col(epochs) + F.coalesce(extra, F.lit(False)).cast("int"))
            .withColumn("taken", F.col("size") * F.col("copies"))
            .select(*docs.columns, *added))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          **options: object) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken."""
    rows, back = carried(docs, id_col, text_col, source_col)
    taken = mix_sources(rows, id_col=id_col, text_col=text_col, source_col=source_col, **options).where("copies > 0")
    return taken.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*back)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix of the sources by weights 5, 2, 1 takes."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")

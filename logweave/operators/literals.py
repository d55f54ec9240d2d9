"""Finding which of many thousand literals occur in each text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.config import checkpoint_root

BLOCK_CHARS = 1 << 22  # literals searched for at once


def _search(literals: object):
    """Numbers of the literals in each text, found by one walk over the text."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        index = ahocorasick.Automaton()
        for number, literal in literals.value:
            index.add_word(literal, number)
        index.make_automaton()
        for batch in batches:
            found = [sorted({n for _, n in index.iter(text)}) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["text_no", "found"])

    return search


def literal_matches(texts: DataFrame, text_col: str, literals: DataFrame, literal_col: str) -> tuple[DataFrame, DataFrame]:
    """Which literals occur anywhere in which text, as two tables.

    The first has the rows of ``texts`` with ``text_no`` and ``found``, the sorted numbers of the
    literals that its text holds.  The second has the different literals with their
    ``literal_no``.  Case matters and no character is special; NULL or empty literals and NULL
    texts match nothing.  Literals are searched for in blocks of bounded size, each with an
    index that every task builds, so a text is read once for each block however many literals there are.
    """
    spark = texts.sparkSession
    checkpoint_root(spark)
    numbered = texts.withColumn("text_no", F.monotonically_increasing_id()).checkpoint()
    known = literals.select(F.col(literal_col).alias("literal")).where("literal <> ''").distinct() \
        .withColumn("literal_no", F.monotonically_increasing_id()).withColumn("size", F.length("literal").cast("long"))
    known = known.checkpoint()
    # Blocks follow from the sizes of the partitions, so no task sees all literals.
    part = F.shiftright("literal_no", 33)
    sizes = known.groupBy(part.alias("part")).agg(F.sum("size").alias("all"))
    before = sizes.select("part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("before"))
    within = F.sum("size").over(Window.partitionBy("part").orderBy("literal_no"))
    blocks = known.withColumn("part", part).join(F.broadcast(before), "part").select(
        "literal", "literal_no", F.floor((F.col("before") + within) / BLOCK_CHARS).alias("block")).checkpoint()

    searched = numbered.where(F.col(text_col).isNotNull()).select("text_no", text_col)
    hits = None
    for block, in sorted(blocks.select("block").distinct().collect()):
        chosen = [tuple(r) for r in blocks.where(F.col("block") == block).select("literal_no", "literal").collect()]
        some = searched.mapInArrow(_search(spark.sparkContext.broadcast(chosen)), "text_no long, found array<long>")
        hits = some if hits is None else hits.unionByName(some)
    if hits is None:
        hits = spark.createDataFrame([], "text_no long, found array<long>")
    hits = hits.where(F.size("found") > 0).groupBy("text_no").agg(
        F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))  # one list for each block
    none = F.array().cast("array<long>")
    return (numbered.join(hits, "text_no", "left").withColumn("found", F.coalesce("found", none)),
            blocks.select("literal", "literal_no"))

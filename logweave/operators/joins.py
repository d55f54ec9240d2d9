"""Joins Spark has no single operator for: inclusive range lookup, overlap
listing and the two login-attribution rules (as-of joins)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.ordered import prefix_aggregate


HIGHEST_KEY = (1 << 32) - 1
MOST_BINS = 64  # ranges over more bins than that go into wide bins, of which the keys have as many
WIDE_BITS = 26


def _bin(key: Column, bits: int) -> Column:
    """Bin of a key among bins of ``2^bits`` keys; keys outside 0..2^32-1 share the first or last one.

    Bins of different widths have different numbers.
    """
    return F.shiftright(F.greatest(F.least(key, F.lit(HIGHEST_KEY)), F.lit(0)), bits).cast("long") + (bits << 40)


def _usable(ranges: DataFrame, lo: str, hi: str, bin_bits: int) -> DataFrame:
    """Ranges with ``lo <= hi``, and if they are ``_wide``."""
    r = ranges.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    return r.withColumn("_wide", _bin(F.col(hi), bin_bits) - _bin(F.col(lo), bin_bits) >= MOST_BINS)


def _binned(ranges: DataFrame, lo: str, hi: str, bits: int) -> DataFrame:
    """One row per range and bin of ``2^bits`` keys it touches (column ``_bin``)."""
    return ranges.withColumn("_bin", F.explode(F.sequence(_bin(F.col(lo), bits), _bin(F.col(hi), bits))))


def range_bins(ranges: DataFrame, lo: str, hi: str, bin_bits: int) -> DataFrame:
    """One row per range and bin it touches (column ``_bin``), at most 64 for each range.

    Bins hold ``2^bin_bits`` keys, or ``2^26`` for ranges over many of them.  Ranges
    with ``lo > hi`` match nothing and are dropped.
    """
    r = _usable(ranges, lo, hi, bin_bits)
    return _binned(r.where("not _wide"), lo, hi, bin_bits).unionByName(
        _binned(r.where("_wide"), lo, hi, WIDE_BITS)).drop("_wide")


def range_lookup(df: DataFrame, key: str, ranges: DataFrame, lo: str = "lo", hi: str = "hi",
                 how: str = "inner", bin_bits: int = 16) -> DataFrame:
    """Join each row to every range with ``lo <= key <= hi`` (both inclusive).

    Ranges are cut into bins of the key, narrow ones into narrow bins and wide ones
    into wide bins, so the join is an equi-join on the bin plus a residual
    ``between``; a plain ``between`` join would plan a nested loop.  ``how="left"``
    keeps rows with no range (or a NULL key) once, with NULL range columns; for that
    it reads ``df`` twice.  Overlapping or repeated ranges give one row each.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    binned = range_bins(ranges, lo, hi, bin_bits)
    widths = (bin_bits, WIDE_BITS)

    def within(rows: DataFrame) -> Column:
        return (rows["_probe_bin"] == binned["_bin"]) & (rows[key] >= binned[lo]) & (rows[key] <= binned[hi])

    probe = df.withColumn("_probe_bin", F.explode(F.array(*(_bin(F.col(key), bits) for bits in widths))))
    found = probe.join(binned, within(probe)).drop("_probe_bin", "_bin")
    if how == "inner":
        return found
    missed = df
    for bits in widths:
        missed = missed.withColumn("_probe_bin", _bin(F.col(key), bits))
        missed = missed.join(binned, within(missed), "left_anti").drop("_probe_bin")
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in ranges.schema]
    return found.union(missed.select("*", *nothing))


def overlapping_pairs(ranges: DataFrame, order_cols: list[str], lo: str = "lo", hi: str = "hi",
                      bin_bits: int = 16) -> DataFrame:
    """Every unordered pair of distinct rows whose ranges overlap.

    Two ranges overlap when ``lo_a <= hi_b`` and ``lo_b <= hi_a``.  Rows
    must be distinct on ``order_cols`` (which include ``lo`` and ``hi``);
    ``a`` is the smaller row in that order.  Narrow ranges meet in narrow bins, and
    wide ranges meet all others in wide bins.  Each pair is kept only at the first bin
    both touch, so no pair repeats and no cross join is planned.  Columns come
    back suffixed ``_a`` and ``_b``.
    """
    cols = [*order_cols, *(c for c in ranges.columns if c not in order_cols)]
    usable = _usable(ranges, lo, hi, bin_bits)
    row = F.struct(*cols)

    def met(left: DataFrame, right: DataFrame, bits: int) -> DataFrame:
        x = _binned(left, lo, hi, bits).select("_bin", row.alias("x"), F.col("_wide").alias("x_wide"))
        y = _binned(right, lo, hi, bits).select("_bin", row.alias("y"), F.col("_wide").alias("y_wide"))
        first = F.greatest(_bin(F.col(f"x.{lo}"), bits), _bin(F.col(f"y.{lo}"), bits))
        once = (F.col("x") < F.col("y")) | (F.col("x_wide") & ~F.col("y_wide"))
        return x.join(y, "_bin").where(
            once & (F.col("_bin") == first)
            & (F.col(f"x.{lo}") <= F.col(f"y.{hi}")) & (F.col(f"y.{lo}") <= F.col(f"x.{hi}")))

    narrow = usable.where("not _wide")
    pairs = met(narrow, narrow, bin_bits).unionByName(met(usable.where("_wide"), usable, WIDE_BITS))
    pairs = pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    return pairs.select(*[F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in "ab" for c in ranges.columns])


def _merge_asof(visits: DataFrame, logins: DataFrame, group: list[tuple[Column, Column]],
                visit_order: Column, login_order: Column, payload: Column, agg: str,
                bucket: int, checkpoint_input: bool = True) -> DataFrame:
    """Merge visits and logins into one ordered stream and run ``agg`` of the
    login payload up to each visit (logins first at equal order keys)."""
    vstruct = F.struct(*[F.col(c) for c in visits.columns])
    vtype = visits.select(vstruct.alias("v")).schema[0].dataType
    ptype = logins.select(payload.alias("p")).schema[0].dataType
    gnames = [f"_g{i}" for i in range(len(group))]
    left = visits.select(*[g[0].alias(n) for g, n in zip(group, gnames)],
                         visit_order.alias("_o"), F.lit(1).alias("_kind"),
                         vstruct.alias("_visit"), F.lit(None).cast(ptype).alias("_login"))
    right = logins.select(*[g[1].alias(n) for g, n in zip(group, gnames)],
                          login_order.alias("_o"), F.lit(0).alias("_kind"),
                          F.lit(None).cast(vtype).alias("_visit"), payload.alias("_login"))
    merged = left.unionByName(right)
    ran = prefix_aggregate(merged, gnames, "_o", "_login", agg, "_best", bucket,
                           tiebreak=["_kind"], checkpoint_input=checkpoint_input)
    return ran.where(F.col("_kind") == 1)


def attribute_latest(visits: DataFrame, logins: DataFrame, visit_key: str, login_key: str,
                     visit_ts: str, login_ts: str, login_seq: str, login_value: list[str],
                     tolerance_seconds: int = 7200, bucket_seconds: int = 900,
                     checkpoint_input: bool = True, keep_unmatched: bool = False) -> DataFrame:
    """Backward as-of join: each visit gets the latest login with the same key
    and ``0 <= visit - login <= tolerance``, across midnight; equal login
    times go to the larger ``login_seq``.  A login at exactly the visit time
    counts.  Visits without such a login are dropped, or kept with NULL
    login columns when ``keep_unmatched``.

    ``visit_ts`` and ``login_ts`` are epoch seconds (``long``).  Because the
    look-back is bounded, no pairs are formed and nothing is joined back:

    * every login is offered to the next ``ceil(tolerance / bucket)``
      buckets and reduced to the latest one per ``(key, bucket)`` (partial
      aggregation keeps this small before the shuffle): one carrier row per
      key and bucket.  The logins are first dealt to the session's shuffle
      partitions, so a task's share does not depend on the files they lie in;
    * visits, logins and carriers are merged, hash-partitioned by
      ``(key, bucket)`` and ordered by time; a running max gives every
      visit the latest login before it among its own bucket's logins and
      the carriers of the buckets before.

    The visits are read and shuffled once; the largest task holds one
    bucket of one key.  ``checkpoint_input`` is accepted for symmetry with
    :func:`attribute_first` and has no effect.
    """
    k = -(-tolerance_seconds // bucket_seconds)
    vcols = visits.columns
    vstruct = F.struct(*[F.col(c) for c in vcols])
    payload = F.struct(F.col(login_ts).alias("t"), F.col(login_seq).alias("s"),
                       *[F.col(c) for c in login_value])
    ptype = logins.select(payload.alias("p")).schema[0].dataType
    vtype = visits.select(vstruct.alias("v")).schema[0].dataType
    bucket = lambda c: F.floor(F.col(c) / bucket_seconds).cast("long")

    lg = logins.select(F.col(login_key).alias("_k"), F.col(login_ts).alias("_o"),
                       bucket(login_ts).alias("_b"), payload.alias("_p"))
    parts = int(logins.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    carriers = (lg.repartition(parts, "_k", "_b")
                  .select("_k", F.explode(F.sequence(F.col("_b") + 1, F.col("_b") + k)).alias("_b"), "_p")
                  .groupBy("_k", "_b").agg(F.max("_p").alias("_p")))
    rows = [
        visits.select(F.col(visit_key).alias("_k"), bucket(visit_ts).alias("_b"),
                      F.col(visit_ts).alias("_o"), F.lit(2).alias("_kind"), vstruct.alias("_visit"),
                      F.lit(None).cast(ptype).alias("_p")),
        lg.select("_k", "_b", "_o", F.lit(1).alias("_kind"), F.lit(None).cast(vtype).alias("_visit"), "_p"),
        carriers.select("_k", "_b", (F.col("_b") * bucket_seconds).alias("_o"), F.lit(0).alias("_kind"),
                        F.lit(None).cast(vtype).alias("_visit"), "_p"),
    ]
    merged = rows[0].unionByName(rows[1]).unionByName(rows[2])
    w = (Window.partitionBy("_k", "_b").orderBy("_o", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ran = merged.withColumn("_best", F.max("_p").over(w)).where(F.col("_kind") == 2)
    ok = F.col("_best").isNotNull() & (F.col("_o") - F.col("_best.t") <= tolerance_seconds)
    best = lambda c: F.when(ok, F.col("_best." + c))
    out = ran.select("_visit.*", best("s").alias(login_seq), *[best(c).alias(c) for c in login_value])
    return out if keep_unmatched else out.where(F.col(login_seq).isNotNull())


def attribute_first(visits: DataFrame, logins: DataFrame, visit_key: str, login_key: str,
                    visit_ts: str, login_ts: str, login_seq: str, login_value: list[str],
                    tolerance_seconds: int = 7200, bucket_seconds: int = 900,
                    checkpoint_input: bool = True) -> DataFrame:
    """Attribution by file order: among logins with the same key and the same
    calendar day as the visit whose time is at least ``visit - tolerance``
    (later logins qualify too), the one with the smallest ``login_seq``.

    Times are epoch seconds (``long``, zone-free).  Visits without such a
    login are dropped.  Merged in descending time order, the qualifying
    logins of a visit are exactly those before it, so the answer is a
    running min of ``(seq, value)``.
    """
    day = lambda c: F.floor(F.col(c) / 86400)
    payload = F.struct(F.col(login_seq).alias("s"), *[F.col(c) for c in login_value])
    hit = _merge_asof(visits, logins,
                      [(F.col(visit_key), F.col(login_key)), (day(visit_ts), day(login_ts))],
                      -(F.col(visit_ts) - tolerance_seconds), -F.col(login_ts),
                      payload, "min", bucket_seconds, checkpoint_input)
    hit = hit.where(F.col("_best").isNotNull())
    return hit.select("_visit.*", F.col("_best.s").alias(login_seq),
                      *[F.col("_best." + c).alias(c) for c in login_value])


def join_locations(dwell: DataFrame, stations: DataFrame, key: str = "station") -> DataFrame:
    """Inner equi-join of per-station results with station locations.

    Unknown stations vanish and a station listed k times yields k rows.
    """
    return dwell.join(stations, key)

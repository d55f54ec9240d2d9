"""IP-range jobs: province lookup (inner and left), traffic per province and
overlap validation of the range table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.joins import overlapping_pairs, range_lookup
from logweave.plans import layouts as L
from logweave.sources.tables import load_table

COPIES_AT_ONCE = 100_000
OUTPUT = ["seq", "ip", "ip_number", "lo", "hi", "province"]


def regions(access_log: DataFrame, ranges_table: DataFrame, how: str = "inner") -> DataFrame:
    """Each access row joined to every range containing its address.

    ``how="left"`` keeps misses and bad addresses once with NULL range
    columns.
    """
    a = L.accesses(access_log)
    if how == "inner":
        a = a.where(F.col("ip_number").isNotNull())
    return range_lookup(a, "ip_number", L.ip_ranges(ranges_table), how=how).select(*OUTPUT)


def ip_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions(load_table(spark, tables_dir, "access_log"), load_table(spark, tables_dir, "ip_ranges"))


def ip_region_lookup_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions(load_table(spark, tables_dir, "access_log"), load_table(spark, tables_dir, "ip_ranges"),
                   how="left")


def province_traffic(access_log: DataFrame, ranges_table: DataFrame) -> DataFrame:
    """Access rows and distinct addresses per province.

    Rows are first reduced to one row per address with its row count, so
    a hot address (a NAT gateway) is a single join row; the lookup then
    runs on distinct addresses and each address counts once per province
    however many of that province's ranges contain it.
    """
    a = L.accesses(access_log).where(F.col("ip_number").isNotNull())
    per_ip = a.groupBy("ip", "ip_number").agg(F.count(F.lit(1)).alias("rows"))
    hits = range_lookup(per_ip, "ip_number", L.ip_ranges(ranges_table))
    per_pair = hits.select("ip", "rows", "province").distinct()
    return per_pair.groupBy("province").agg(F.sum("rows").alias("accesses"),
                                            F.count(F.lit(1)).alias("distinct_ips"))


def region_access_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return province_traffic(load_table(spark, tables_dir, "access_log"),
                            load_table(spark, tables_dir, "ip_ranges"))


def range_overlaps(ranges_table: DataFrame) -> DataFrame:
    """Every unordered pair of usable range lines that overlap.

    Identical ranges are collapsed to one row with their line count
    first; a pair of distinct ranges then stands for ``count_a * count_b``
    line pairs and a range listed ``c`` times pairs with itself
    ``c * (c - 1) / 2`` times.  Rows are repeated to those counts.
    """
    cols = ["lo", "hi", "province"]
    r = L.ip_ranges(ranges_table).where(F.col("lo") <= F.col("hi"))
    groups = r.groupBy(*cols).agg(F.count(F.lit(1)).alias("lines"))
    pairs = overlapping_pairs(groups, cols).withColumn("_copies", F.col("lines_a") * F.col("lines_b"))
    same = groups.where(F.col("lines") > 1).select(
        *[F.col(c).alias(c + "_a") for c in cols], *[F.col(c).alias(c + "_b") for c in cols],
        (F.col("lines") * (F.col("lines") - 1) / 2).cast("long").alias("_copies"))
    out_cols = [c + s for s in ("_a", "_b") for c in cols]
    both = pairs.select(*out_cols, "_copies").unionByName(same.select(*out_cols, "_copies"))
    # Many copies are made in pieces, which several tasks can share.
    pieces = both.withColumn("_from", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"),
                                                           F.lit(COPIES_AT_ONCE).cast("long"))))
    upto = F.least(F.col("_from") + (COPIES_AT_ONCE - 1), F.col("_copies"))
    return (pieces.repartition(*out_cols, "_from")
            .select(*out_cols, F.explode(F.sequence(F.col("_from"), upto)).alias("_n")).drop("_n"))


def ip_range_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return range_overlaps(load_table(spark, tables_dir, "ip_ranges"))


# DuckDB statements of the expected result, used by the tests.
_ACCESS_SQL = """
select seq, f[2] as ip,
  case when regexp_full_match(f[2], '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
        and list_bool_and(list_transform(string_split(f[2], '.'), lambda x: cast(x as int) <= 255))
       then (cast(string_split(f[2], '.')[1] as bigint) << 24) + (cast(string_split(f[2], '.')[2] as bigint) << 16)
          + (cast(string_split(f[2], '.')[3] as bigint) << 8) + cast(string_split(f[2], '.')[4] as bigint)
  end as ip_number
from (select seq, string_split(line, '|') as f from access_log)
"""
_RANGES_SQL = """
select try_cast(f[3] as bigint) as lo, try_cast(f[4] as bigint) as hi, f[7] as province
from (select string_split(line, '|') as f from ip_ranges)
where try_cast(f[3] as bigint) is not null and try_cast(f[4] as bigint) is not null
"""
IP_REGIONS_SQL = f"""
select a.seq, a.ip, a.ip_number, r.lo, r.hi, r.province
from ({_ACCESS_SQL}) a join ({_RANGES_SQL}) r on a.ip_number between r.lo and r.hi
"""
IP_REGION_LOOKUP_LEFT_SQL = f"""
select a.seq, a.ip, a.ip_number, r.lo, r.hi, r.province
from ({_ACCESS_SQL}) a left join ({_RANGES_SQL}) r on a.ip_number between r.lo and r.hi
"""
REGION_ACCESS_COUNTS_SQL = f"""
select province, count(distinct seq) as accesses, count(distinct ip) as distinct_ips
from ({IP_REGIONS_SQL}) group by province
"""
IP_RANGE_OVERLAPS_SQL = f"""
with r as (select row_number() over () as id, * from ({_RANGES_SQL}) where lo <= hi)
select a.lo as lo_a, a.hi as hi_a, a.province as province_a, b.lo as lo_b, b.hi as hi_b,
       b.province as province_b
from r a join r b on a.lo <= b.hi and b.lo <= a.hi
  and (a.lo, a.hi, a.province, a.id) < (b.lo, b.hi, b.province, b.id)
"""

"""Jobs over the campus network action log: top hosts, URLs and search
keywords, rule-driven export, grep, typed conversion, de-duplication,
lateness report, hourly host traffic and visit sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.config import work_dir
from logweave.functions import rules as R
from logweave.functions import text as T
from logweave.functions import times
from logweave.functions.fields import field, join_fields, width
from logweave.operators import aggregates, ranking
from logweave.plans import layouts as L
from logweave.sources import sinks
from logweave.sources.tables import load_table

SEARCH_MARKER = "www.seekr.example/s?wd="
SEARCH_PARAM = "wd="
SESSION_GAP_SECONDS = 30 * 60


# ---------------------------------------------------------------- hosts

def rank_hosts(action_log: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-empty hosts (field 27), exact text, ties by host."""
    s = L.split_actions(action_log, ())
    hosts = s.select(field("f", L.ACTION_FIELDS["host"]).alias("host")).where(F.col("host") != "")
    counts = aggregates.count_by(hosts, ["host"])
    return ranking.top_k(counts, [F.desc("n"), F.asc("host")], k).select("host", "n", "rank")


def top_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 100 hosts of the action log."""
    return rank_hosts(load_table(spark, tables_dir, "action_log"))


# ------------------------------------------------------------- keywords

def search_keywords(action_log: DataFrame, marker: str = SEARCH_MARKER, decoded: bool = False,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Keywords of search URLs (field 59 of rows with more than 60 fields).

    Without ``decoded`` the keyword is the raw text after the first ``wd=``
    up to the next '&' (a keyword at the end of the URL gives nothing).
    With ``decoded`` it may end the URL and is form-decoded; failed or empty
    decodes give nothing.
    """
    s = L.split_actions(action_log.where(F.col("line").contains(marker)), keep)  # few lines need splitting
    url = field("f", L.ACTION_FIELDS["url"])
    rows = s.where((width("f") >= L.SEARCH_MIN_FIELDS) & url.contains(marker))
    kw = T.keyword_after(url, SEARCH_PARAM, allow_last=decoded)
    if decoded:
        kw = T.decode_form(kw)
        kw = F.when(kw != "", kw)
    return rows.select(*keep, "f", kw.alias("keyword")).where(F.col("keyword").isNotNull())


def rank_keywords(action_log: DataFrame, k: int = 1, decoded: bool = False,
                  marker: str = SEARCH_MARKER) -> DataFrame:
    """The ``k`` most frequent search keywords, ties by keyword."""
    counts = aggregates.count_by(search_keywords(action_log, marker, decoded).select("keyword"),
                                 ["keyword"])
    return ranking.top_k(counts, [F.desc("n"), F.asc("keyword")], k).select("keyword", "n", "rank")


def top_search_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent raw search keyword."""
    return rank_keywords(load_table(spark, tables_dir, "action_log"), k=1)


def top_keywords_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten decoded search keywords."""
    return rank_keywords(load_table(spark, tables_dir, "action_log"), k=10, decoded=True)


def daily_keywords(action_log: DataFrame, marker: str = SEARCH_MARKER) -> DataFrame:
    """Decoded keyword counts per visit date (field 17 as ``yyyyMMdd``)."""
    kws = search_keywords(action_log, marker, decoded=True)
    dated = kws.select(times.date8(field("f", L.ACTION_FIELDS["date"])).alias("visit_date"), "keyword")
    return aggregates.count_by(dated.where(F.col("visit_date").isNotNull()), ["visit_date", "keyword"])


def keyword_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_keywords(load_table(spark, tables_dir, "action_log"))


# ----------------------------------------------------------------- urls

def rank_urls_per_host(action_log: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` most visited URLs of every host (host taken from the URL)."""
    s = L.split_actions(action_log, ())
    url = field("f", L.ACTION_FIELDS["url"])
    rows = s.select(url.alias("url")).where(F.col("url") != "")
    rows = rows.select(T.url_host(F.col("url")).alias("host"), "url").where(F.col("host").isNotNull())
    counts = aggregates.count_by(rows, ["host", "url"], "cnt")
    return ranking.top_n_per_group(counts, ["host"], [F.desc("cnt"), F.asc("url")], n) \
        .select("host", "url", "cnt", "rank")


def top_urls_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_urls_per_host(load_table(spark, tables_dir, "action_log"))


def write_top_urls_per_host(action_log: DataFrame, path: str, n: int = 2) -> None:
    """Write the per-host top URLs, one folder per host."""
    sinks.write_by_key(rank_urls_per_host(action_log, n), path, "host")


# ------------------------------------------------------- hourly traffic

def hourly_host_traffic(action_log: DataFrame) -> DataFrame:
    """Visits and distinct non-empty client addresses per host and hour."""
    v = L.action_visits(action_log, ())
    v = v.where(F.col("host") != "").select(
        "host", times.truncate_hour(F.col("visit_ts")).alias("hour_start"),
        F.when(F.col("client_ip") != "", F.col("client_ip")).alias("client"))
    return v.groupBy("host", "hour_start").agg(F.count(F.lit(1)).alias("visits"),
                                               F.countDistinct("client").alias("clients"))


def host_hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_host_traffic(load_table(spark, tables_dir, "action_log"))


def approx_clients_per_host(action_log: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct client addresses per host (HyperLogLog)."""
    s = L.split_actions(action_log, ())
    rows = s.where(width("f") >= L.ACTION_MIN_FIELDS).select(
        field("f", L.ACTION_FIELDS["host"]).alias("host"),
        field("f", L.ACTION_FIELDS["client_ip"]).alias("client_ip"))
    rows = rows.where((F.col("host") != "") & (F.col("client_ip") != ""))
    return aggregates.approx_distinct(rows, ["host"], "client_ip", "clients", log_size)


def approx_distinct_clients_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_clients_per_host(load_table(spark, tables_dir, "action_log"))


def daily_clients_per_host(action_log: DataFrame) -> DataFrame:
    """Exact distinct client addresses and visits per host and visit date.

    Rows need 65+ fields, a non-empty host and a valid field 17 + 49 time;
    empty client addresses are not counted as clients.
    """
    v = L.action_visits(action_log, ()).where(F.col("host") != "")
    v = v.select("host", F.to_date("visit_ts").alias("visit_date"),
                 F.when(F.col("client_ip") != "", F.col("client_ip")).alias("client"))
    return v.groupBy("host", "visit_date").agg(F.countDistinct("client").alias("clients"),
                                               F.count(F.lit(1)).alias("visits"))


def host_daily_unique_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_clients_per_host(load_table(spark, tables_dir, "action_log"))


# ------------------------------------------------------------------ grep

DEFAULT_GREP_LABELS = [("seekr.example/s?wd=", "search"), ("/cart", "cart")]


def grep_lines(action_log: DataFrame, labels=DEFAULT_GREP_LABELS) -> DataFrame:
    """Lines labelled by the first literal they contain; unlabelled lines dropped."""
    out = action_log.select("seq", "line", T.first_label(F.col("line"), list(labels)).alias("label"))
    return out.where(F.col("label").isNotNull()).withColumn("n", F.lit(1))


def grep_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grep_lines(load_table(spark, tables_dir, "action_log"))


# -------------------------------------------------------------- export

def export_rows(action_log: DataFrame, rules=R.DEFAULT_EXPORT_RULES,
                need=R.DEFAULT_EXPORT_FIELDS, leading_sep: bool = False) -> DataFrame:
    """Rows passing every export rule, with the needed fields joined by ','."""
    s = L.split_actions(action_log, ("seq",))
    cond = R.export_filter("f", rules)
    line = join_fields([field("f", int(p)) for p in need], ",", "", leading_sep=leading_sep)
    return s.where(cond).select("seq", line.alias("export"))


def rule_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_rows(load_table(spark, tables_dir, "action_log"))


def run_rule_export(action_log: DataFrame, export_dir: str, table_name: str, rules_json: str,
                    need_json: str, leading_sep: bool = False) -> None:
    """Append the export lines of one table to ``<export_dir>/<table_name>``."""
    import json

    rules = json.loads(rules_json)
    R.parse_export_rules(rules)  # rejects objects naming several positions
    rows = export_rows(action_log, rules, json.loads(need_json), leading_sep)
    sinks.append_delimited(rows, sinks.task_output_path(export_dir, table_name), ["export"])


# ------------------------------------------------------ typed conversion

def typed_actions(action_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, quarantined rows with ``seq, log_day, line, reason``)."""
    checked = L.action_table_checked(action_log)
    good = checked.where(F.col("reason").isNull()).drop("reason")
    return good, checked.where(F.col("reason").isNotNull())


def action_log_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_actions(load_table(spark, tables_dir, "action_log"))[0]


def convert_action_log(action_log: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write valid rows partitioned by ``log_day`` and invalid lines to a quarantine table.

    Both writes replace every day present in the input and no other, also
    where a day now has no valid or no invalid line.
    """
    checked = L.action_table_checked(action_log, keep=("line",))
    days = sinks.partition_values(action_log, "log_day")
    good = checked.where(F.col("reason").isNull()).drop("reason", "line")
    sinks.replace_partitions(good, table_path, "log_day", days)
    bad = checked.where(F.col("reason").isNotNull()).select("seq", "log_day", "line", "reason")
    sinks.replace_partitions(bad, quarantine_path, "log_day", days)


# -------------------------------------------------------- site export

def site_lines(action_log: DataFrame) -> DataFrame:
    """``site, pos, seq, line``: valid lines with a host, numbered in time order within their site.

    The site is the host in lower case.  All lines are sorted at once, site by site, so a
    busy site is shared by several tasks; a line's number is its place minus
    that of its site's first line.
    """
    checked = L.action_table_checked(action_log, keep=("line",)).where("reason is null and host <> ''")
    rows = checked.select(F.lower("host").alias("site"), "visit_ts", "seq", "line")
    placed = ranking.sort_with_position(rows, ["site", "visit_ts", "seq"], "place", "long")
    starts = placed.groupBy("site").agg(F.min("place").alias("start"))
    return placed.join(starts, "site").select(
        "site", (F.col("place") - F.col("start") + 1).alias("pos"), "seq", "line")


def export_sites(action_log: DataFrame, path: str) -> None:
    """Write each site's lines to a folder of its own; a large site gets several files.

    A folder has the site's name or, if that is long or has unusual characters, its digest.
    """
    plain = F.col("site").rlike(r"^[a-z0-9][a-z0-9.-]{0,99}\z")
    folder = F.when(plain, F.col("site")).otherwise(F.concat(F.lit("_"), F.sha2("site", 256)))
    sinks.write_by_key(site_lines(action_log).withColumn("folder", folder), path, "folder", sort=["site", "pos"])


def site_log_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every site's lines, and read all folders back."""
    path = work_dir(spark, "sites")
    export_sites(load_table(spark, tables_dir, "action_log"), path)
    return spark.read.parquet(path).select("site", "pos", "seq", "line")


# ------------------------------------------------------------ dedupe

def dedupe_lines(action_log: DataFrame) -> DataFrame:
    """First copy (smallest seq) of every repeated ``(log_day, line)``.

    A grouped min merges partial results before the shuffle and needs no
    sort of whole groups.
    """
    return action_log.groupBy("log_day", "line").agg(F.min("seq").alias("seq")) \
        .select("seq", "log_day", "line")


def action_log_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_lines(load_table(spark, tables_dir, "action_log"))


def write_deduped(action_log: DataFrame, path: str) -> None:
    """Write the de-duplicated lines partitioned by ``log_day``."""
    sinks.write_partitioned(dedupe_lines(action_log), path, "log_day")


# ------------------------------------------------------------ lateness

def lateness_report(action_log: DataFrame) -> DataFrame:
    """Per collection day: rows on time, late, early or without a valid date."""
    s = L.split_actions(action_log, ("log_day",))
    d = times.date8(field("f", L.ACTION_FIELDS["date"]))
    day = F.to_date(F.col("log_day"), "yyyy-MM-dd")
    rows = s.select("log_day", d.alias("d"), day.alias("day"))
    cnt = lambda c: F.count(F.when(c, F.lit(1)))
    return rows.groupBy("log_day").agg(
        F.count(F.lit(1)).alias("rows"),
        cnt(F.col("d") == F.col("day")).alias("on_time"),
        cnt(F.col("d") < F.col("day")).alias("late"),
        cnt(F.col("d") > F.col("day")).alias("early"),
        cnt(F.col("d").isNull()).alias("bad_date"))


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness_report(load_table(spark, tables_dir, "action_log"))


# ------------------------------------------------------------ sessions

def _joined(rows: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Rows ``start_s, end_s, visits`` of equal ``keys`` that follow each other within the gap, made one."""
    order = Window.partitionBy(*keys).orderBy("start_s", "end_s")
    apart = F.col("start_s") - F.lag("end_s").over(order) > gap_seconds
    numbered = rows.withColumn("_apart", F.coalesce(apart, F.lit(True)).cast("int")) \
        .withColumn("_nth", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_nth").agg(
        F.min("start_s").alias("start_s"), F.max("end_s").alias("end_s"), F.sum("visits").alias("visits")).drop("_nth")


def visit_sessions_of(action_log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                      bucket_seconds: int = 900) -> DataFrame:
    """Sessions per client address: start, end and number of visits.

    A session ends before a pause of more than ``gap_seconds``.  Sessions are
    first built inside time buckets of an address and then joined across them,
    so an address shared by many clients never fills a task with its visits.
    """
    v = L.action_visits(action_log, ("seq",)).where(F.col("client_ip") != "")
    seconds = v.groupBy("client_ip", F.col("visit_s").alias("start_s")).agg(F.count(F.lit(1)).alias("visits"))
    seconds = seconds.withColumn("end_s", F.col("start_s")) \
        .withColumn("_bucket", F.floor(F.col("start_s") / bucket_seconds))
    pieces = _joined(seconds, ["client_ip", "_bucket"], gap_seconds).drop("_bucket")
    return _joined(pieces, ["client_ip"], gap_seconds).select(
        "client_ip", times.from_epoch_seconds(F.col("start_s")).alias("session_start"),
        times.from_epoch_seconds(F.col("end_s")).alias("session_end"), "visits")


def visit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_sessions_of(load_table(spark, tables_dir, "action_log"))


# DuckDB statements of the expected result, used by the tests.
TOP_HOSTS_SQL = f"""
select host, n, cast(row_number() over (order by n desc, host) as integer) as rank
from (select f[28] as host, count(*) as n from ({L.ACTION_SPLIT_SQL}) where f[28] <> '' group by 1)
qualify rank <= 100
"""

_RAW_KEYWORDS_SQL = f"""
select f, regexp_extract(f[60], 'wd=([^&]*)&', 1) as keyword from ({L.ACTION_SPLIT_SQL})
where len(f) > 60 and contains(f[60], '{SEARCH_MARKER}')
"""
TOP_SEARCH_KEYWORD_SQL = f"""
select keyword, n, cast(row_number() over (order by n desc, keyword) as integer) as rank
from (select keyword, count(*) as n from ({_RAW_KEYWORDS_SQL}) where keyword <> '' group by 1)
qualify rank <= 1
"""
_DECODED_KEYWORDS_SQL = f"""
select f, url_decode(replace(regexp_extract(f[60], 'wd=([^&]*)', 1), '+', ' ')) as keyword
from ({L.ACTION_SPLIT_SQL}) where len(f) > 60 and contains(f[60], '{SEARCH_MARKER}')
"""
TOP_KEYWORDS_DECODED_SQL = f"""
select keyword, n, cast(row_number() over (order by n desc, keyword) as integer) as rank
from (select keyword, count(*) as n from ({_DECODED_KEYWORDS_SQL}) where keyword <> '' group by 1)
qualify rank <= 10
"""
KEYWORD_DAILY_COUNTS_SQL = f"""
select try_strptime(f[18], '%Y%m%d')::date as visit_date, keyword, count(*) as n
from ({_DECODED_KEYWORDS_SQL})
where keyword <> '' and regexp_full_match(f[18], '[0-9]{{8}}') and try_strptime(f[18], '%Y%m%d') is not null
group by 1, 2
"""

TOP_URLS_PER_HOST_SQL = f"""
with u as (select regexp_extract(f[60], '://([^/?#:]*)', 1) as host, f[60] as url
           from ({L.ACTION_SPLIT_SQL}) where f[60] <> '')
select host, url, count(*) as cnt,
  cast(row_number() over (partition by host order by count(*) desc, url) as integer) as rank
from u where host <> '' group by 1, 2 qualify rank <= 2
"""

HOST_HOURLY_TRAFFIC_SQL = f"""
select host, date_trunc('hour', visit_ts) as hour_start, count(*) as visits,
       count(distinct case when client_ip <> '' then client_ip end) as clients
from ({L.ACTION_VISITS_SQL}) where host <> '' group by 1, 2
"""

GREP_LOGS_SQL = """
select seq, line, case when contains(line, 'seekr.example/s?wd=') then 'search' else 'cart' end as label,
       1 as n
from action_log where contains(line, 'seekr.example/s?wd=') or contains(line, '/cart')
"""

RULE_EXPORT_SQL = f"""
select seq, coalesce(f[18], '') || ',' || coalesce(f[28], '') || ',' || coalesce(f[60], '') as export
from ({L.ACTION_SPLIT_SQL})
where len(f) >= 60 and regexp_matches(f[28], '\\.example\\.com$') and contains(f[60], '/en/')
  and not contains(f[60], 'ref=')
"""

ACTION_LOG_TO_TABLE_SQL = f"""
select seq, cast(log_day as date) as log_day, visit_ts, cast(len(f) as integer) as n_fields,
       f[2] as app, f[28] as host, f[29] as src_ip, f[55] as device, f[60] as url, f[65] as client_ip
from ({L.ACTION_VISITS_SQL})
"""

ACTION_LOG_DEDUPE_SQL = "select min(seq) as seq, log_day, line from action_log group by log_day, line"

LATE_ROWS_REPORT_SQL = f"""
with d as (select log_day, case when regexp_full_match(f[18], '[0-9]{{8}}')
                                then try_strptime(f[18], '%Y%m%d')::date end as d
           from ({L.ACTION_SPLIT_SQL}))
select log_day, count(*) as rows,
  count(*) filter (where d = cast(log_day as date)) as on_time,
  count(*) filter (where d < cast(log_day as date)) as late,
  count(*) filter (where d > cast(log_day as date)) as early,
  count(*) filter (where d is null) as bad_date
from d group by log_day
"""

VISIT_SESSIONS_SQL = f"""
with v as (select seq, client_ip, visit_ts from ({L.ACTION_VISITS_SQL}) where client_ip <> ''),
g as (select *, lag(visit_ts) over (partition by client_ip order by visit_ts, seq) as prev from v),
s as (select *, sum(case when prev is null or visit_ts - prev > interval 30 minute then 1 else 0 end)
                  over (partition by client_ip order by visit_ts, seq) as sid from g)
select client_ip, min(visit_ts) as session_start, max(visit_ts) as session_end, count(*) as visits
from s group by client_ip, sid
"""

HOST_DAILY_UNIQUE_CLIENTS_SQL = f"""
select host, cast(visit_ts as date) as visit_date,
       count(distinct case when client_ip <> '' then client_ip end) as clients, count(*) as visits
from ({L.ACTION_VISITS_SQL}) where host <> '' group by 1, 2
"""

SITE_LOG_EXPORT_SQL = f"""
select lower(v.host) as site, row_number() over (partition by lower(v.host) order by v.visit_ts, v.seq) as pos, v.seq, a.line
from ({ACTION_LOG_TO_TABLE_SQL}) v join action_log a on v.seq = a.seq where v.host <> ''
"""

"""Attributing web visits to logged-in students and tagging their interests.

Visits come from the action log (client address in field 64, time from
fields 17 and 49); logins from the portal log (``ip,time,uid``).  Two
attribution rules are offered:

* ``first``: among logins from the same address on the same calendar day
  whose time is at least two hours before the visit or later, the first in
  file order (smallest seq).  It has no lower
  bound and never crosses midnight.
* ``latest``: the latest login from the same address within the two hours
  before the visit, across midnight (ties by larger seq).  This is the
  corrected rule.

Both are as-of joins computed as ordered prefix aggregates, so one busy
address (a NAT gateway) never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.config import checkpoint_root
from logweave.functions import rules as R
from logweave.operators import aggregates
from logweave.operators.joins import attribute_first, attribute_latest
from logweave.plans import layouts as L
from logweave.sources import sinks
from logweave.sources.tables import filter_day_range, load_table, numbered_lines
from logweave.streaming.sinks import UpsertLog

TOLERANCE_SECONDS = 2 * 3600


def visit_rows(action_log: DataFrame, require_url: bool = False) -> DataFrame:
    """Valid visits: ``seq, log_day, f, visit_ts, visit_s, client_ip, url``."""
    v = L.action_visits(action_log, ("seq", "log_day"))
    return v.where(F.col("url") != "") if require_url else v


def attribute(visits: DataFrame, logins: DataFrame, rule: str = "latest",
              extra_keys: tuple[str, ...] = (), checkpoint_input: bool = True,
              keep_unmatched: bool = False, login_cols: tuple[str, ...] = ("uid",)) -> DataFrame:
    """Visits with ``login_seq`` and ``login_cols`` of the attributed login; unmatched dropped.

    ``visits`` needs ``client_ip`` and ``visit_s``; ``logins`` is the output
    of :func:`layouts.logins`.  ``extra_keys`` must match too (for example
    ``log_day`` to attribute each collection day on its own).  With
    ``keep_unmatched`` (latest rule only) unmatched visits stay with NULL
    ``uid``.
    """
    lg = logins.select("ip", "login_s", F.col("seq").alias("login_seq"), *login_cols, *extra_keys)
    if rule == "latest":
        def fn(*args, **kw):
            return attribute_latest(*args, keep_unmatched=keep_unmatched, **kw)
    elif keep_unmatched:
        raise ValueError("keep_unmatched needs the latest rule")
    else:
        fn = attribute_first
    if extra_keys:
        key = F.concat_ws("\u0001", "client_ip", *extra_keys)
        vk = visits.withColumn("_akey", key)
        lk = lg.withColumn("_akey", F.concat_ws("\u0001", "ip", *extra_keys))
        out = fn(vk, lk, "_akey", "_akey", "visit_s", "login_s", "login_seq", [*login_cols],
                 TOLERANCE_SECONDS, checkpoint_input=checkpoint_input)
        return out.drop("_akey")
    return fn(visits, lg, "client_ip", "ip", "visit_s", "login_s", "login_seq", [*login_cols],
              TOLERANCE_SECONDS, checkpoint_input=checkpoint_input)


# ------------------------------------------------------------ attribution

def attributed_visits(action_log: DataFrame, login_log: DataFrame, rule: str) -> DataFrame:
    """``seq, uid, login_seq`` for every valid visit with a matching login."""
    v = visit_rows(action_log).select("seq", "client_ip", "visit_s")
    return attribute(v, L.logins(login_log), rule).select("seq", "uid", "login_seq")


def visit_attribution_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attributed_visits(load_table(spark, tables_dir, "action_log"),
                             load_table(spark, tables_dir, "login_log"), "first")


def visit_attribution_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attributed_visits(load_table(spark, tables_dir, "action_log"),
                             load_table(spark, tables_dir, "login_log"), "latest")


# ------------------------------------------------------------------ tags

def tagged_rows(action_log: DataFrame, rules=R.DEFAULT_TAG_RULES) -> DataFrame:
    """``seq, tags`` of action rows (65+ fields) with at least one tag."""
    s = L.split_actions(action_log, ("seq",))
    s = s.where(F.size("f") >= L.ACTION_MIN_FIELDS)
    return s.select("seq", R.tag_array("f", rules).alias("tags")).where(F.size("tags") > 0)


def tag_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tagged_rows(load_table(spark, tables_dir, "action_log"))


def user_tags(action_log: DataFrame, login_log: DataFrame, rules=R.DEFAULT_TAG_RULES,
              rule: str = "first", per_day: bool = False) -> DataFrame:
    """``stuNum, tags``: each student's distinct interest tags, sorted.

    Visits need a non-empty URL (field 59) and at least one tag; tagging
    happens before attribution so only tagged visits are joined.  With
    ``per_day`` visits and logins are matched within their own collection
    day and the result is per ``(log_day, stuNum)``.
    """
    v = visit_rows(action_log, require_url=True)
    v = v.select("seq", "log_day", "client_ip", "visit_s", R.tag_array("f", rules).alias("tags")) \
        .where(F.size("tags") > 0)
    extra = ("log_day",) if per_day else ()
    hits = attribute(v, L.logins(login_log), rule, extra)
    keys = ["log_day", "uid"] if per_day else ["uid"]
    pairs = hits.select(*keys, F.explode("tags").alias("tag")).distinct()
    out = pairs.groupBy(*keys).agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    return out.withColumnRenamed("uid", "stuNum")


def user_interest_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interest tags per student over every collection day of both logs, first-login rule."""
    return user_tags(load_table(spark, tables_dir, "action_log"), load_table(spark, tables_dir, "login_log"))


def user_interest_tags_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interest tags per student over every collection day of both logs, latest-login rule."""
    return user_tags(load_table(spark, tables_dir, "action_log"), load_table(spark, tables_dir, "login_log"),
                     rule="latest")


def run_user_tags_task(spark: SparkSession, task_id: str, start_day: str, end_day: str,
                       action_base: str, login_base: str, rules_base64: str, result_base: str,
                       rule: str = "first", skip_missing: bool = False) -> str:
    """The tag job as launched with arguments.

    Reads day folders ``<action_base><yyyy-MM-dd>/*`` and
    ``<login_base><yyyy-MM-dd>/*`` (or templates with ``{day}``); a
    reversed range raises and a missing day fails unless ``skip_missing``.
    Rules arrive base64-encoded; entries without tags are rejected.  Only
    ``<result_base>/<task_id>`` is replaced, by one file of JSON lines
    ``{"stuNum": ..., "tags": [...]}``.
    """
    from logweave.sources.tables import read_day_range

    rules = R.decode_base64_rules(rules_base64)
    R.parse_tag_rules(rules)
    out_path = sinks.task_output_path(result_base, task_id)
    lines = read_day_range(spark, action_base, start_day, end_day, skip_missing)
    logs = read_day_range(spark, login_base, start_day, end_day, skip_missing)
    result = user_tags(lines, logs, rules, rule)
    sinks.write_json_lines(result, result_base, task_id)
    return out_path


def day_lines(spark: SparkSession, action_base: str, login_base: str, start_day: str | None = None,
              end_day: str | None = None, skip_missing: bool = False) -> DataFrame:
    """``source, log_day, pos, line``: the text lines that the tag job receives for a
    range of days (by default all), numbered in file order for each source and day."""
    parts = [numbered_lines(spark, base, start_day, end_day, skip_missing).withColumn("source", F.lit(source))
             for source, base in (("action", action_base), ("login", login_base))]
    return parts[0].unionByName(parts[1]).select("source", "log_day", "pos", "line")


# ------------------------------------------------------------ dashboards

def coverage_by_date(action_log: DataFrame, login_log: DataFrame) -> DataFrame:
    """Per visit date: visits with a URL, how many the latest-login rule attributes, and the rest.

    One as-of pass keeps unmatched visits, so the log is read once.
    """
    v = visit_rows(action_log, require_url=True).select(
        "seq", "client_ip", "visit_s", F.to_date("visit_ts").alias("visit_date"))
    all_v = attribute(v, L.logins(login_log), "latest", keep_unmatched=True)
    out = all_v.groupBy("visit_date").agg(F.count(F.lit(1)).alias("visits"),
                                          F.count("uid").alias("attributed"))
    return out.withColumn("unattributed", F.col("visits") - F.col("attributed")) \
        .select("visit_date", "visits", "attributed", "unattributed")


def attribution_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage_by_date(load_table(spark, tables_dir, "action_log"),
                            load_table(spark, tables_dir, "login_log"))


def _dated_hits(action_log: DataFrame, login_log: DataFrame) -> DataFrame:
    v = visit_rows(action_log).select("seq", "client_ip", "visit_s",
                                      F.to_date("visit_ts").alias("visit_date"))
    return attribute(v, L.logins(login_log), "latest")


def active_users_by_date(action_log: DataFrame, login_log: DataFrame) -> DataFrame:
    """Exact distinct students and attributed visits per visit date."""
    return _dated_hits(action_log, login_log).groupBy("visit_date").agg(
        F.countDistinct("uid").alias("users"), F.count(F.lit(1)).alias("visits"))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_users_by_date(load_table(spark, tables_dir, "action_log"),
                                load_table(spark, tables_dir, "login_log"))


def approx_active_users_by_date(action_log: DataFrame, login_log: DataFrame,
                                log_size: int = 14) -> DataFrame:
    """Estimated distinct students per visit date (HyperLogLog)."""
    return aggregates.approx_distinct(_dated_hits(action_log, login_log), ["visit_date"], "uid",
                                      "users", log_size)


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_active_users_by_date(load_table(spark, tables_dir, "action_log"),
                                       load_table(spark, tables_dir, "login_log"))


def users_per_tag(action_log: DataFrame, login_log: DataFrame, rules=R.DEFAULT_TAG_RULES) -> DataFrame:
    """Students carrying each tag, first-login rule over every collection day."""
    tags = user_tags(action_log, login_log, rules, "first")
    return tags.select("stuNum", F.explode("tags").alias("tag")).groupBy("tag") \
        .agg(F.count(F.lit(1)).alias("users"))


def tag_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users_per_tag(load_table(spark, tables_dir, "action_log"),
                         load_table(spark, tables_dir, "login_log"))


# ------------------------------------------------------------- profiles

def daily_tag_results(action_log: DataFrame, login_log: DataFrame,
                      rules=R.DEFAULT_TAG_RULES) -> DataFrame:
    """``log_day, stuNum, tags``: the tag job run for each collection day on its own."""
    return user_tags(action_log, login_log, rules, "first", per_day=True)


def merge_profiles(day_results: DataFrame) -> DataFrame:
    """Profile per student from per-day results: tag union, first and last day.

    Union, min and max ignore order and repeats, so merging a day twice or
    in any order gives the same profile.  Days and tags are reduced in one
    aggregation over distinct ``(student, day, tag)`` rows.
    """
    rows = day_results.select("stuNum", F.to_date("log_day").alias("day"),
                              F.explode("tags").alias("tag")).distinct()
    return rows.groupBy("stuNum").agg(
        F.array_sort(F.collect_set("tag")).alias("tags"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def user_tags_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = load_table(spark, tables_dir, "action_log")
    lg = load_table(spark, tables_dir, "login_log")
    return merge_profiles(daily_tag_results(a, lg))


def upsert_day(spark: SparkSession, action_log: DataFrame, login_log: DataFrame, day: str,
               store: str, rules=R.DEFAULT_TAG_RULES) -> DataFrame:
    """Merge one day's tags into the profile table of ``store`` and return that table.

    Only students with tags on that day, now or in an earlier run, get a new
    profile; it is merged from their stored days.  Rerunning a day replaces its
    part, also when the corrected day has no tags any more.  The day itself is
    stored last, so a run that stopped halfway can be repeated.
    """
    checkpoint_root(spark)
    days_path, profiles = store.rstrip("/") + "/days", UpsertLog(store.rstrip("/") + "/profiles", ["stuNum"])
    result = user_tags(filter_day_range(action_log, day, day), filter_day_range(login_log, day, day), rules, "first") \
        .withColumn("log_day", F.lit(day)).checkpoint()
    nothing = result.limit(0)
    nothing.write.mode("append").partitionBy("log_day").parquet(days_path)  # the first run makes the table
    stored = spark.read.schema("stuNum string, tags array<string>, log_day string").parquet(days_path)

    touched = stored.where(F.col("log_day") == day).select("stuNum").union(result.select("stuNum")).distinct()
    known = stored.where(F.col("log_day") != day).unionByName(result).join(touched, "stuNum", "left_semi")
    changed = touched.join(merge_profiles(known), "stuNum", "left").withColumn("deleted", F.col("tags").isNull())
    profiles.append(changed)
    sinks.replace_partitions(result, days_path, "log_day", [day])
    return UpsertLog.read(spark, profiles.path, ["stuNum"], "deleted", changed.schema)


# ---------------------------------------------------------------- logins

def shared_addresses(login_log: DataFrame) -> DataFrame:
    """Addresses used by two or more students on the same login date."""
    lg = L.logins(login_log).withColumn("login_date", F.to_date("login_ts"))
    out = lg.groupBy("ip", "login_date").agg(F.countDistinct("uid").alias("accounts"),
                                             F.count(F.lit(1)).alias("logins"))
    return out.where(F.col("accounts") >= 2)


def shared_login_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_addresses(load_table(spark, tables_dir, "login_log"))


def longest_login_gaps(login_log: DataFrame) -> DataFrame:
    """Per student: logins and the longest time between two consecutive logins.

    Valid logins of a student (uid as written) are ordered by time, then
    seq.  Students with a single login have ``longest_gap_seconds`` NULL.
    """
    lg = L.logins(login_log).select("uid", "login_s", "seq")
    before = F.lag("login_s").over(Window.partitionBy("uid").orderBy("login_s", "seq"))
    return lg.withColumn("_prev", before).groupBy("uid").agg(
        F.count(F.lit(1)).alias("logins"), F.max(F.col("login_s") - F.col("_prev")).alias("longest_gap_seconds"))


def login_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longest_login_gaps(load_table(spark, tables_dir, "login_log"))


def typed_logins(login_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid logins ``seq, log_day, ip, uid, login_ts``, quarantined rows with reason)."""
    checked = L.login_records_checked(login_log).withColumn("log_day", F.to_date("log_day"))
    good = checked.where(F.col("reason").isNull()).drop("reason")
    return good, checked.where(F.col("reason").isNotNull())


def login_log_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_logins(load_table(spark, tables_dir, "login_log"))[0]


def convert_login_log(login_log: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write valid logins partitioned by ``log_day`` and invalid lines with a reason."""
    checked = L.login_records_checked(login_log, keep=("line",))
    days = sinks.partition_values(login_log, "log_day")
    good = checked.where(F.col("reason").isNull()).drop("reason", "line")
    sinks.replace_partitions(good, table_path, "log_day", days)
    bad = checked.where(F.col("reason").isNotNull()).select("seq", "log_day", "line", "reason")
    sinks.replace_partitions(bad, quarantine_path, "log_day", days)


# DuckDB statements of the expected result, used by the tests.
VISIT_ATTRIBUTION_FIRST_SQL = f"""
with v as ({L.ACTION_VISITS_SQL}), lg as ({L.LOGINS_SQL})
select v.seq, arg_min(lg.uid, lg.seq) as uid, min(lg.seq) as login_seq
from v join lg on v.client_ip = lg.ip and cast(v.visit_ts as date) = cast(lg.login_ts as date)
     and v.visit_ts - lg.login_ts <= interval 2 hour
group by v.seq
"""

LATEST_MATCH_SQL = f"""
with v as ({L.ACTION_VISITS_SQL}), lg as ({L.LOGINS_SQL}),
m as (
  select v.seq, v.visit_ts, v.url, v.f, lg.uid, lg.seq as login_seq
  from v join lg on v.client_ip = lg.ip and lg.login_ts <= v.visit_ts
       and v.visit_ts - lg.login_ts <= interval 2 hour
  qualify row_number() over (partition by v.seq order by lg.login_ts desc, lg.seq desc) = 1
)
"""

VISIT_ATTRIBUTION_LATEST_SQL = LATEST_MATCH_SQL + "select seq, uid, login_seq from m"

DAILY_ACTIVE_USERS_SQL = LATEST_MATCH_SQL + """
select cast(visit_ts as date) as visit_date, count(distinct uid) as users, count(*) as visits
from m group by 1
"""

ATTRIBUTION_COVERAGE_SQL = LATEST_MATCH_SQL + """,
t as (select cast(visit_ts as date) as visit_date, count(*) as visits from v where url <> '' group by 1),
a as (select cast(visit_ts as date) as visit_date, count(*) as attributed from m where url <> '' group by 1)
select t.visit_date, t.visits, coalesce(a.attributed, 0) as attributed,
       t.visits - coalesce(a.attributed, 0) as unattributed
from t left join a using (visit_date)
"""

_TAGS_EXPR = """list_sort(list_distinct(
    (case when regexp_matches(f[60], 'news') then ['reader', 'daily'] else [] end)
    || (case when contains(f[60], '/cart') then ['shopper'] else [] end)))"""

TAG_VISITS_SQL = f"""
select seq, {_TAGS_EXPR} as tags
from ({L.ACTION_SPLIT_SQL}) where len(f) >= 65 and len({_TAGS_EXPR}) > 0
"""

USER_INTEREST_TAGS_SQL = f"""
with v as (select * from ({L.ACTION_VISITS_SQL}) where url <> '' and len({_TAGS_EXPR}) > 0),
lg as ({L.LOGINS_SQL}),
m as (
  select v.seq, arg_min(lg.uid, lg.seq) as uid, any_value({_TAGS_EXPR.replace('f[', 'v.f[')}) as tags
  from v join lg on v.client_ip = lg.ip and cast(v.visit_ts as date) = cast(lg.login_ts as date)
       and v.visit_ts - lg.login_ts <= interval 2 hour
  group by v.seq
)
select uid as stuNum, list_sort(list_distinct(flatten(list(tags)))) as tags from m group by uid
"""

USER_INTEREST_TAGS_ASOF_SQL = f"""
with v as ({L.ACTION_VISITS_SQL}), lg as ({L.LOGINS_SQL}),
m as (
  select v.seq, lg.uid, {_TAGS_EXPR.replace('f[', 'v.f[')} as tags
  from v join lg on v.client_ip = lg.ip and lg.login_ts <= v.visit_ts
       and v.visit_ts - lg.login_ts <= interval 2 hour
  where v.url <> ''
  qualify row_number() over (partition by v.seq order by lg.login_ts desc, lg.seq desc) = 1
)
select uid as stuNum, list_sort(list_distinct(flatten(list(tags)))) as tags
from m where len(tags) > 0 group by uid
"""

TAG_USER_COUNTS_SQL = f"""
with t as ({USER_INTEREST_TAGS_SQL})
select tag, count(*) as users from (select stuNum, unnest(tags) as tag from t) group by tag
"""

SHARED_LOGIN_ADDRESSES_SQL = f"""
select ip, cast(login_ts as date) as login_date, count(distinct uid) as accounts, count(*) as logins
from ({L.LOGINS_SQL}) group by 1, 2 having count(distinct uid) >= 2
"""

LOGIN_LOG_TO_TABLE_SQL = f"""
select seq, cast(log_day as date) as log_day, ip, uid, login_ts from ({L.LOGINS_SQL})
"""

USER_TAGS_UPSERT_SQL = f"""
with v as (select * from ({L.ACTION_VISITS_SQL}) where url <> '' and len({_TAGS_EXPR}) > 0),
lg as ({L.LOGINS_SQL}),
m as (
  select v.seq, v.log_day, arg_min(lg.uid, lg.seq) as uid,
         any_value({_TAGS_EXPR.replace('f[', 'v.f[')}) as tags
  from v join lg on v.client_ip = lg.ip and v.log_day = lg.log_day
       and cast(v.visit_ts as date) = cast(lg.login_ts as date)
       and v.visit_ts - lg.login_ts <= interval 2 hour
  group by v.seq, v.log_day
)
select uid as stuNum, list_sort(list_distinct(flatten(list(tags)))) as tags,
       min(cast(log_day as date)) as first_day, max(cast(log_day as date)) as last_day
from m group by uid
"""

LOGIN_GAPS_SQL = f"""
with l as (select uid, login_ts, lag(login_ts) over (partition by uid order by login_ts, seq) as prev
           from ({L.LOGINS_SQL}))
select uid, count(*) as logins,
       max((epoch_us(login_ts) - epoch_us(prev)) // 1000000) as longest_gap_seconds
from l group by uid
"""

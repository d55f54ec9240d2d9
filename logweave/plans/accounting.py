"""Session accounting log: ``KEY=value,`` lines turned into a table and
summed into online time per account and local login day, and the daily peaks of
sessions online at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import text as T
from logweave.functions import times
from logweave.operators.ordered import prefix_aggregate
from logweave.sources.tables import load_table

LOCAL_UTC_OFFSET_HOURS = 8
HOUR_MS = 3_600_000


def sessions(session_log: DataFrame, utc_offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """``seq, user_ip, login_ms, logout_ms, account, login_day`` per line.

    The last ``KEY=value,`` occurrence wins; absent keys give '' or 0, and
    a time that is not an integer gives 0.  ``login_day`` is the local
    ``yyyyMMdd`` of the login, NULL when there is none.
    """
    line = F.col("line")
    ms = lambda k: F.coalesce(T.last_value(line, k).try_cast("long"), F.lit(0).cast("long"))
    out = session_log.select(
        "seq",
        F.coalesce(T.last_value(line, "USERIP"), F.lit("")).alias("user_ip"),
        ms("LOGINTIME").alias("login_ms"), ms("LOGOUTTIME").alias("logout_ms"),
        F.coalesce(T.last_value(line, "ACCOUNTID"), F.lit("")).alias("account"))
    return out.withColumn("login_day", F.when(F.col("login_ms") != 0,
                                              times.day_number(F.col("login_ms"), utc_offset_hours)))


def session_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions(load_table(spark, tables_dir, "session_log"))


def online_time(session_log: DataFrame) -> DataFrame:
    """Sessions and online milliseconds per account and local login day."""
    s = sessions(session_log).where((F.col("account") != "") & (F.col("login_ms") > 0)
                                    & (F.col("logout_ms") >= F.col("login_ms")))
    return s.groupBy("account", "login_day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.col("logout_ms") - F.col("login_ms")).alias("online_ms"))


def session_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return online_time(load_table(spark, tables_dir, "session_log"))


def online_peaks(session_log: DataFrame, utc_offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Per local day on which a session begins: the most sessions online at once
    and the first local time with that many.

    Repeated lines are one session.  Each session adds one at its login and
    takes one off at its logout; the running sum is cut into hours, so no task
    holds more than the moments of one hour.  A change of zero at midnight lets a
    peak carried over from the day before count.
    """
    s = sessions(session_log.dropDuplicates(["line"]), utc_offset_hours) \
        .where((F.col("login_ms") > 0) & (F.col("logout_ms") > F.col("login_ms")))
    shift = utc_offset_hours * HOUR_MS
    midnight = F.floor((F.floor(F.col("login_ms") / HOUR_MS) + utc_offset_hours) / 24) * (24 * HOUR_MS) - shift

    def moment(at, change, begins):
        return F.struct(at.alias("ms"), F.lit(change).alias("change"), F.lit(begins).alias("begins"))

    changes = s.select(F.inline(F.array(moment(F.col("login_ms"), 1, True), moment(F.col("logout_ms"), -1, False),
                                        moment(midnight, 0, False))))
    moments = changes.groupBy("ms").agg(F.sum("change").alias("change"), F.max("begins").alias("begins"))
    online = prefix_aggregate(moments, [], "ms", "change", "sum", "online", HOUR_MS)
    day = F.floor((F.floor(F.col("ms") / HOUR_MS) + utc_offset_hours) / 24)
    peaks = online.groupBy(day.alias("_day")).agg(
        F.max("begins").alias("begins"), F.max(F.struct("online", (-F.col("ms")).alias("before"))).alias("top"))
    first = -F.col("top.before")
    return peaks.where("begins").select(
        times.day_number(first, utc_offset_hours).alias("day"), F.col("top.online").alias("peak"),
        times.from_epoch_seconds((first + shift) / 1000).alias("peak_ts"))


def peak_online_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return online_peaks(load_table(spark, tables_dir, "session_log"))


# DuckDB statements of the expected result, used by the tests.
_LAST_SQL = "coalesce(regexp_extract_all(line, '{key}=([^,]*),', 1)[-1], {default})"
SESSION_TABLE_SQL = f"""
with s as (
  select seq, {_LAST_SQL.format(key='USERIP', default="''")} as user_ip,
    coalesce(try_cast({_LAST_SQL.format(key='LOGINTIME', default='NULL')} as bigint), 0) as login_ms,
    coalesce(try_cast({_LAST_SQL.format(key='LOGOUTTIME', default='NULL')} as bigint), 0) as logout_ms,
    {_LAST_SQL.format(key='ACCOUNTID', default="''")} as account
  from session_log)
select *, case when login_ms <> 0 then
  cast(strftime(make_timestamp((login_ms // 1000 + 8 * 3600) * 1000000), '%Y%m%d') as integer) end as login_day
from s
"""
SESSION_DURATIONS_SQL = f"""
select account, login_day, count(*) as sessions, cast(sum(logout_ms - login_ms) as bigint) as online_ms
from ({SESSION_TABLE_SQL}) where account <> '' and login_ms > 0 and logout_ms >= login_ms group by 1, 2
"""

_ONE_PER_LINE_SQL = SESSION_TABLE_SQL.replace(
    "from session_log", "from (select line, min(seq) as seq from session_log group by line)")
PEAK_ONLINE_SESSIONS_SQL = f"""
with s as (select login_ms, logout_ms, (login_ms + 28800000) // 86400000 as d
           from ({_ONE_PER_LINE_SQL}) where login_ms > 0 and logout_ms > login_ms),
t as (select d, login_ms as ms from s union select d, d * 86400000 - 28800000 from s),
n as (select t.d, t.ms, count(*) as online from t join s on s.login_ms <= t.ms and s.logout_ms > t.ms
      group by 1, 2)
select cast(strftime(make_timestamp(d * 86400000000), '%Y%m%d') as integer) as day, online as peak,
       make_timestamp((ms + 28800000) * 1000) as peak_ts
from n qualify row_number() over (partition by d order by online desc, ms) = 1
"""

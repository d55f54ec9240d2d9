"""Typed views of the raw log tables.

Every raw table keeps one text line per row (``line``) plus its file-order
``seq`` where the log has one.  These functions split each line once,
validate it and name the fields by position; invalid rows are either
dropped or returned with a reason by the ``*_checked`` variants, which the
table-conversion jobs use for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions import times
from logweave.functions.fields import field, width, with_fields
from logweave.functions.network import ip_number

# Action log: comma-separated, 65 fields (66 for web records).
ACTION_FIELDS = {"app": 1, "date": 17, "host": 27, "src_ip": 28, "time": 49, "device": 54,
                 "url": 59, "client_ip": 64}
ACTION_MIN_FIELDS = 65
# Search rows only need to reach the URL field.
SEARCH_MIN_FIELDS = 61
LOGIN_MIN_FIELDS = 3
STATION_EVENT_MIN_FIELDS = 4
URL_LOG_MIN_FIELDS = 13
COURSE_LOG_MIN_FIELDS = 14


def split_actions(action_log: DataFrame, keep: tuple[str, ...] = ("seq", "log_day")) -> DataFrame:
    """``keep`` columns plus ``f``, the comma-split line."""
    return with_fields(action_log, "line", ",", keep)


def action_visits(action_log: DataFrame, keep: tuple[str, ...] = ("seq", "log_day"),
                  min_fields: int = ACTION_MIN_FIELDS) -> DataFrame:
    """Action rows with at least ``min_fields`` fields and a valid visit time.

    Columns: ``keep``, ``f`` (the fields), ``visit_ts`` (timestamp_ntz from
    fields 17 and 49), ``visit_s`` (epoch seconds of that local time),
    ``client_ip`` (64), ``url`` (59) and ``host`` (27), all as written.
    """
    s = split_actions(action_log, keep)
    ts = times.date_time_ts(field("f", ACTION_FIELDS["date"]), field("f", ACTION_FIELDS["time"]))
    out = (s.where(width("f") >= min_fields)
            .withColumn("visit_ts", ts)
            .where(F.col("visit_ts").isNotNull())
            .withColumn("visit_s", times.epoch_seconds(F.col("visit_ts")))
            .withColumn("client_ip", field("f", ACTION_FIELDS["client_ip"]))
            .withColumn("url", field("f", ACTION_FIELDS["url"]))
            .withColumn("host", field("f", ACTION_FIELDS["host"])))
    return out


def action_table_checked(action_log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All action rows typed, with ``reason`` NULL for valid rows and the columns of ``keep``."""
    s = split_actions(action_log, ("seq", "log_day", *keep))
    n = width("f")
    ts = times.date_time_ts(field("f", ACTION_FIELDS["date"]), field("f", ACTION_FIELDS["time"]))
    reason = (F.when(n < ACTION_MIN_FIELDS, F.lit("too few fields"))
               .when(ts.isNull(), F.lit("invalid date or time")))
    return s.select(
        "seq", F.to_date(F.col("log_day"), "yyyy-MM-dd").alias("log_day"),
        ts.alias("visit_ts"), n.cast("int").alias("n_fields"),
        *[field("f", ACTION_FIELDS[c]).alias(c) for c in ("app", "host", "src_ip", "device", "url",
                                                           "client_ip")],
        *keep, reason.alias("reason"))


def login_records_checked(login_log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Login rows typed (``seq, log_day, ip, uid, login_ts``) with ``keep`` and a ``reason``."""
    s = with_fields(login_log, "line", ",", ("seq", "log_day", *keep))
    ip, uid = field("f", 0), field("f", 2)
    ts = times.dashed_ts(field("f", 1))
    reason = (F.when(width("f") < LOGIN_MIN_FIELDS, F.lit("too few fields"))
               .when(ip == "", F.lit("empty ip"))
               .when(uid == "", F.lit("empty uid"))
               .when(ts.isNull(), F.lit("invalid time")))
    return s.select("seq", "log_day", ip.alias("ip"), uid.alias("uid"), ts.alias("login_ts"),
                    *keep, reason.alias("reason"))


def logins(login_log: DataFrame) -> DataFrame:
    """Valid logins: ``seq, log_day, ip, uid, login_ts, login_s``.

    At least three fields, non-empty ip and uid taken as written, and a
    valid ``yyyy-MM-dd HH:mm:ss`` time.
    """
    s = with_fields(login_log, "line", ",", ("seq", "log_day"))
    ts = times.dashed_ts(field("f", 1))
    return (s.where((width("f") >= LOGIN_MIN_FIELDS) & (field("f", 0) != "") & (field("f", 2) != ""))
             .select("seq", "log_day", field("f", 0).alias("ip"), field("f", 2).alias("uid"),
                     ts.alias("login_ts"))
             .where(F.col("login_ts").isNotNull())
             .withColumn("login_s", times.epoch_seconds(F.col("login_ts"))))


def station_events_checked(events: DataFrame) -> DataFrame:
    """Station events typed with a ``reason`` (NULL when valid)."""
    s = with_fields(events, "line", ",", ("seq", "file_name"))
    ts = times.packed_ts(field("f", 1))
    reason = (F.when(width("f") < STATION_EVENT_MIN_FIELDS, F.lit("too few fields"))
               .when(ts.isNull(), F.lit("invalid time")))
    return s.select("seq", "file_name", field("f", 0).alias("mobile"), field("f", 1).alias("time"),
                    ts.alias("event_ts"), field("f", 2).alias("station"), field("f", 3).alias("flag"),
                    reason.alias("reason"))


def station_events(events: DataFrame) -> DataFrame:
    """Valid station events: at least 4 fields and a valid 14-digit time.

    Columns ``seq, file_name, mobile, time, event_ts, event_s, station,
    flag, is_enter``; text fields as written.
    """
    s = with_fields(events, "line", ",", ("seq", "file_name"))
    out = (s.where(width("f") >= STATION_EVENT_MIN_FIELDS)
            .select("seq", "file_name", field("f", 0).alias("mobile"), field("f", 1).alias("time"),
                    times.packed_ts(field("f", 1)).alias("event_ts"),
                    field("f", 2).alias("station"), field("f", 3).alias("flag"))
            .where(F.col("event_ts").isNotNull()))
    return (out.withColumn("event_s", times.epoch_seconds(F.col("event_ts")))
               .withColumn("is_enter", F.col("flag") == "1"))


def stations(stations_table: DataFrame) -> DataFrame:
    """Station locations ``station, lon, lat`` as written, lines with 3+ fields."""
    s = with_fields(stations_table, "line", ",")
    return s.where(width("f") >= 3).select(field("f", 0).alias("station"), field("f", 1).alias("lon"),
                                          field("f", 2).alias("lat"))


def ip_ranges(ranges_table: DataFrame) -> DataFrame:
    """Ranges ``lo, hi, province`` from pipe-separated lines; non-integer bounds dropped."""
    s = with_fields(ranges_table, "line", "|")
    out = s.select(field("f", 2).try_cast("long").alias("lo"), field("f", 3).try_cast("long").alias("hi"),
                   field("f", 6).alias("province"))
    return out.where(F.col("lo").isNotNull() & F.col("hi").isNotNull())


def accesses(access_log: DataFrame) -> DataFrame:
    """Access rows: ``seq``, ``ip`` (field 1 as written), ``ip_number`` (NULL if bad)."""
    s = with_fields(access_log, "line", "|", ("seq",))
    ip = field("f", 1)
    return s.select("seq", ip.alias("ip"), ip_number(ip).alias("ip_number"))


def url_log_records(url_log: DataFrame) -> DataFrame:
    """URL-log rows with 13+ tab-separated fields: ``seq, raw_time, url, account, ip``."""
    s = with_fields(url_log, "line", "\t", ("seq",))
    return (s.where(width("f") >= URL_LOG_MIN_FIELDS)
             .select("seq", field("f", 2).alias("raw_time"), field("f", 3).alias("url"),
                     field("f", 4).alias("account"), field("f", 9).alias("ip")))


def course_log_records(course_log: DataFrame) -> DataFrame:
    """Course-log rows with 14+ fields: ``seq, ts, ip, url, agent, sno`` by position."""
    s = with_fields(course_log, "line", ",", ("seq",))
    return (s.where(width("f") >= COURSE_LOG_MIN_FIELDS)
             .select("seq", field("f", 2).alias("ts"), field("f", 3).alias("ip"),
                     field("f", 7).alias("url"), field("f", 12).alias("agent"),
                     field("f", 13).alias("sno")))


def text_messages(messages: DataFrame, topic: str = "text-lines") -> DataFrame:
    """Messages of one topic."""
    return messages.where(F.col("topic") == topic)


def is_finite_number(text: Column) -> Column:
    """True for a plain decimal number (optional sign, digits, point, exponent) that a double can hold."""
    plain = text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
    return plain & (F.abs(text.try_cast("double")) < float("inf"))


# DuckDB statements describing the same views, used by the tests as an
# independent statement of each job's result.  DuckDB lists are 1-based.
ACTION_SPLIT_SQL = "select seq, log_day, string_split(line, ',') as f from action_log"
ACTION_VISITS_SQL = f"""
select seq, log_day, f, f[65] as client_ip, f[60] as url, f[28] as host,
       try_strptime(f[18] || ' ' || f[50], '%Y%m%d %H:%M:%S') as visit_ts
from ({ACTION_SPLIT_SQL})
where len(f) >= 65 and regexp_full_match(f[18], '[0-9]{{8}}')
  and regexp_full_match(f[50], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  and try_strptime(f[18] || ' ' || f[50], '%Y%m%d %H:%M:%S') is not null
"""
LOGINS_SQL = """
select seq, log_day, f[1] as ip, f[3] as uid, try_strptime(f[2], '%Y-%m-%d %H:%M:%S') as login_ts
from (select seq, log_day, string_split(line, ',') as f from login_log)
where len(f) >= 3 and f[1] <> '' and f[3] <> ''
  and regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  and try_strptime(f[2], '%Y-%m-%d %H:%M:%S') is not null
"""
STATION_EVENTS_SQL = """
select seq, file_name, f[1] as mobile, f[2] as time, f[3] as station, f[4] as flag,
       strptime(f[2], '%Y%m%d%H%M%S') as event_ts
from (select seq, file_name, string_split(line, ',') as f from station_events)
where len(f) >= 4 and regexp_full_match(f[2], '[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')
  and try_strptime(f[2], '%Y%m%d%H%M%S') is not null
"""

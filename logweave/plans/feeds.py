"""How much of each log feed the jobs can use."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import times
from logweave.functions.fields import field, width, with_fields
from logweave.plans import layouts as L
from logweave.plans.learning import points_checked
from logweave.sources.tables import load_table


def _action(f: str) -> Column:
    return (width(f) >= L.ACTION_MIN_FIELDS) & times.date_time_ts(
        field(f, L.ACTION_FIELDS["date"]), field(f, L.ACTION_FIELDS["time"])).isNotNull()


def _login(f: str) -> Column:
    return ((width(f) >= L.LOGIN_MIN_FIELDS) & (field(f, 0) != "") & (field(f, 2) != "")
            & times.dashed_ts(field(f, 1)).isNotNull())


def _station_event(f: str) -> Column:
    return (width(f) >= L.STATION_EVENT_MIN_FIELDS) & times.packed_ts(field(f, 1)).isNotNull()


def _course(f: str) -> Column:
    return (width(f) >= L.COURSE_LOG_MIN_FIELDS) & times.dashed_ts(field(f, 2)).isNotNull()


def _url(f: str) -> Column:
    return width(f) >= L.URL_LOG_MIN_FIELDS


# Separator and test of the split line for each feed.
DELIMITED = {"action_log": (",", _action), "login_log": (",", _login), "station_events": (",", _station_event),
             "course_log": (",", _course), "url_log": ("\t", _url)}
FEEDS = [*DELIMITED, "points"]


def line_quality(feed: str, lines: DataFrame) -> DataFrame:
    """One row for a feed: all, usable and rejected lines, and how many repeat an earlier one.

    Equal lines are counted first, so each different line is checked once.
    """
    different = lines.groupBy("line").agg(F.count(F.lit(1)).alias("copies"))
    if feed in DELIMITED:
        sep, usable = DELIMITED[feed]
        checked = with_fields(different, "line", sep, ("copies",)).select("copies", usable("f").alias("usable"))
    else:
        checked = points_checked(different, keep=("copies",)).select("copies", F.col("reason").isNull().alias("usable"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0).cast("long"))
    sums = checked.agg(total(F.col("copies")).alias("lines"), total(F.when(F.col("usable"), F.col("copies"))).alias("usable"),
                       F.count(F.lit(1)).alias("different"))
    return sums.select(F.lit(feed).alias("feed"), "lines", "usable", (F.col("lines") - F.col("usable")).alias("rejected"),
                       (F.col("lines") - F.col("different")).alias("repeated"))


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`line_quality` of every feed."""
    return reduce(DataFrame.unionByName, [line_quality(f, load_table(spark, tables_dir, f)) for f in FEEDS])


# DuckDB statement of the expected result, used by the tests.
_NUMBER_SQL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_USABLE_SQL = {
    "action_log": f"select count(*) from ({L.ACTION_VISITS_SQL})",
    "login_log": f"select count(*) from ({L.LOGINS_SQL})",
    "station_events": f"select count(*) from ({L.STATION_EVENTS_SQL})",
    "course_log": """select count(*) from (select string_split(line, ',') as f from course_log)
        where len(f) >= 14 and try_strptime(f[3], '%Y-%m-%d %H:%M:%S') is not null and len(f[3]) = 19""",
    "url_log": "select count(*) from url_log where len(string_split(line, chr(9))) >= 13",
    "points": f"select count(*) from points where regexp_full_match(line, '{_NUMBER_SQL},{_NUMBER_SQL}( {_NUMBER_SQL}){{7}}')",
}
FEED_QUALITY_REPORT_SQL = " union all ".join(f"""
select '{feed}' as feed, count(*) as lines, ({usable}) as usable, count(*) - ({usable}) as rejected,
       count(*) - count(distinct line) as repeated from {feed}""" for feed, usable in _USABLE_SQL.items())

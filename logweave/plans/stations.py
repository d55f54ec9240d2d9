"""Cell-station jobs: dwell time, top stations per subscriber, stays,
hourly occupancy, dwell medians and daily mobility.

Events are ``mobile,yyyyMMddHHmmss,station,flag`` lines; flag ``1`` is an
enter and any other flag a leave.  Dwell is the sum of leave times minus
enter times per subscriber and station, either on the packed
``yyyyMMddHHmmss`` integers (the packed unit, where 07:50 to 08:10 is
6000) or on true seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions import times
from logweave.operators import ranking
from logweave.operators.joins import join_locations
from logweave.plans import layouts as L
from logweave.sources import sinks
from logweave.sources.tables import load_table



def _signed(value, is_enter):
    return F.sum(F.when(is_enter, -value).otherwise(value))


def dwell(events: DataFrame) -> DataFrame:
    """Per ``(mobile, station)``: packed and second dwell, enter and leave counts, balance."""
    e = L.station_events(events)
    out = e.groupBy("mobile", "station").agg(
        _signed(F.col("time").cast("long"), F.col("is_enter")).alias("dwell_packed"),
        _signed(F.col("event_s"), F.col("is_enter")).alias("dwell_seconds"),
        F.count(F.when(F.col("is_enter"), F.lit(1))).alias("enters"),
        F.count(F.when(~F.col("is_enter"), F.lit(1))).alias("leaves"))
    return out.withColumn("balanced", F.col("enters") == F.col("leaves"))


def dwell_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dwell(load_table(spark, tables_dir, "station_events"))


def top_stations(events: DataFrame, unit: str = "packed", n: int = 2) -> DataFrame:
    """The ``n`` stations with the longest dwell per subscriber, ties by station."""
    if unit not in ("packed", "seconds"):
        raise ValueError("unit must be 'packed' or 'seconds'")
    d = dwell(events).select("mobile", "station", F.col(f"dwell_{unit}").alias("dwell"))
    return ranking.top_n_per_group(d, ["mobile"], [F.desc("dwell"), F.asc("station")], n) \
        .select("mobile", "station", "dwell", "rank")


def top_dwell_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_stations(load_table(spark, tables_dir, "station_events"), "packed")


def top_dwell_stations_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_stations(load_table(spark, tables_dir, "station_events"), "seconds")


def top_locations(events: DataFrame, stations_table: DataFrame, unit: str = "packed",
                  n: int = 2) -> DataFrame:
    """Top ``n`` located stations per subscriber, with coordinates.

    Dwell is joined to the station list before ranking: unlisted stations
    vanish and a station listed k times gives k rows.  The station list is
    broadcast only after its size is checked.
    """
    d = dwell(events).select("mobile", "station", F.col(f"dwell_{unit}").alias("dwell"))
    located = join_locations(d, L.stations(stations_table), "station")
    order = [F.desc("dwell"), F.asc("station"), F.asc("lon"), F.asc("lat")]
    return ranking.top_n_per_group(located, ["mobile"], order, n) \
        .select("mobile", "station", "dwell", "lon", "lat", "rank")


def top_dwell_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_locations(load_table(spark, tables_dir, "station_events"),
                         load_table(spark, tables_dir, "stations"))


def write_top_locations(events: DataFrame, stations_table: DataFrame, path: str,
                        unit: str = "packed", n: int = 2) -> None:
    """Write the top located stations as comma-separated text part files."""
    sinks.write_text(top_locations(events, stations_table, unit, n), path)


# --------------------------------------------------------------- stays

def stays(events: DataFrame) -> DataFrame:
    """Enter/leave pairs per ``(mobile, station)``.

    Events with flag 1 or 0 are ordered by time, enters before leaves at
    equal times, then seq.  A stay is an enter immediately followed by a
    leave.
    """
    e = L.station_events(events).where(F.col("flag").isin("1", "0"))
    e = e.withColumn("_kind", F.when(F.col("is_enter"), F.lit(0)).otherwise(F.lit(1)))
    order = Window.partitionBy("mobile", "station").orderBy("event_s", "_kind", "seq")
    before = F.lag(F.struct("_kind", "event_s", "event_ts")).over(order)
    st = e.withColumn("_prev", before).where((F.col("_kind") == 1) & (F.col("_prev._kind") == 0))
    return st.select("mobile", "station", F.col("_prev.event_ts").alias("enter_ts"),
                     F.col("event_ts").alias("leave_ts"),
                     (F.col("event_s") - F.col("_prev.event_s")).alias("seconds"))


def station_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stays(load_table(spark, tables_dir, "station_events"))


def flows(events: DataFrame) -> DataFrame:
    """Trips and distinct subscribers per pair of different stations.

    A subscriber's stays are ordered by enter time, leave time and station; a
    trip leads from a stay to the next one when that is at another station.
    """
    order = Window.partitionBy("mobile").orderBy("enter_ts", "leave_ts", "station")
    steps = stays(events).select("mobile", F.lag("station").over(order).alias("from_station"),
                                 F.col("station").alias("to_station"))
    per_mobile = steps.where(F.col("from_station") != F.col("to_station")) \
        .groupBy("from_station", "to_station", "mobile").agg(F.count(F.lit(1)).alias("trips"))
    return per_mobile.groupBy("from_station", "to_station").agg(
        F.sum("trips").alias("trips"), F.count(F.lit(1)).alias("subscribers"))


def station_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows(load_table(spark, tables_dir, "station_events"))


def hourly_occupancy(events: DataFrame, stations_table: DataFrame) -> DataFrame:
    """Distinct subscribers and stays present per listed station and hour.

    A stay is present in ``[h, h+1h)`` when it enters before ``h+1h`` and
    leaves at or after ``h``; each stay expands to the hours it touches.
    """
    listed = L.stations(stations_table).select("station").distinct()
    s = stays(events).join(listed, "station", "left_semi")
    first = times.truncate_hour(F.col("enter_ts"))
    last = times.truncate_hour(F.col("leave_ts"))
    hours = s.select("station", "mobile",
                     F.explode(F.sequence(first, last, F.expr("interval 1 hour"))).alias("hour_start"))
    return hours.groupBy("station", "hour_start").agg(F.countDistinct("mobile").alias("subscribers"),
                                                      F.count(F.lit(1)).alias("stays"))


def station_occupancy_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_occupancy(load_table(spark, tables_dir, "station_events"),
                            load_table(spark, tables_dir, "stations"))


def dwell_by_hour_of_day(events: DataFrame) -> DataFrame:
    """Dwell seconds per station and clock hour (0-23), from paired stays.

    Each stay is cut at hour boundaries and every piece adds its seconds to
    the hour of day it falls in, so a stay from 07:50 to 08:10 gives 600 s to
    hour 7 and 600 s to hour 8.  ``stays`` counts the stays touching the
    hour (a stay spanning days counts once per day it touches that hour).
    """
    s = stays(events).select("station", "enter_ts", "leave_ts")
    first = times.truncate_hour(F.col("enter_ts"))
    last = times.truncate_hour(F.col("leave_ts"))
    hours = s.select("station", "enter_ts", "leave_ts",
                     F.explode(F.sequence(first, last, F.expr("interval 1 hour"))).alias("h"))
    start = F.greatest(F.col("enter_ts"), F.col("h"))
    end = F.least(F.col("leave_ts"), F.col("h") + F.expr("interval 1 hour"))
    piece = times.epoch_seconds(end) - times.epoch_seconds(start)
    return (hours.select("station", F.hour("h").alias("hour_of_day"), piece.alias("seconds"))
                 .groupBy("station", "hour_of_day")
                 .agg(F.sum("seconds").alias("dwell_seconds"), F.count(F.lit(1)).alias("stays")))


def station_dwell_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dwell_by_hour_of_day(load_table(spark, tables_dir, "station_events"))


def approx_median_dwell(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per station: balanced subscribers and an approximate median dwell in seconds.

    ``percentile_approx`` keeps a bounded sketch per station and returns
    one of the observed values with rank error at most ``m / accuracy``.
    """
    d = dwell(events).where(F.col("balanced"))
    return d.groupBy("station").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.percentile_approx("dwell_seconds", 0.5, accuracy).cast("long").alias("median_dwell"))


def approx_dwell_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_median_dwell(load_table(spark, tables_dir, "station_events"))


def daily_stations(events: DataFrame) -> DataFrame:
    """Per subscriber and day: distinct stations entered and number of enters."""
    e = L.station_events(events).where(F.col("flag") == "1")
    return e.groupBy("mobile", F.to_date("event_ts").alias("day")).agg(
        F.countDistinct("station").alias("stations"), F.count(F.lit(1)).alias("enters"))


def subscriber_daily_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_stations(load_table(spark, tables_dir, "station_events"))


def typed_station_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed events, quarantined rows with ``seq, reason``)."""
    checked = L.station_events_checked(events)
    good = checked.where(F.col("reason").isNull()).select(
        "seq", "file_name", "mobile", "event_ts", "station", "flag",
        (F.col("flag") == "1").alias("is_enter"))
    return good, checked.where(F.col("reason").isNotNull()).select("seq", "reason")


def station_events_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_station_events(load_table(spark, tables_dir, "station_events"))[0]


def convert_station_events(events: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the typed event table and the malformed lines with a reason."""
    good, bad = typed_station_events(events)
    good.write.mode("overwrite").parquet(table_path)
    events.join(bad, "seq").select("seq", "file_name", "line", "reason") \
        .write.mode("overwrite").parquet(quarantine_path)


def unpaired_events(events: DataFrame) -> DataFrame:
    """Per ``(mobile, station)``: enters and leaves that form no stay.

    Counts flag-1 and flag-0 events and the stays they form (see
    :func:`stays`); a subscriber-station pair appears when either count of
    unpaired events is positive, which points at gaps in the event feed.
    """
    e = L.station_events(events).where(F.col("flag").isin("1", "0"))
    counts = e.groupBy("mobile", "station").agg(
        F.count(F.when(F.col("is_enter"), F.lit(1))).alias("enters"),
        F.count(F.when(~F.col("is_enter"), F.lit(1))).alias("leaves"))
    paired = stays(events).groupBy("mobile", "station").agg(F.count(F.lit(1)).alias("stays"))
    out = counts.join(paired, ["mobile", "station"], "left").fillna(0, ["stays"])
    out = out.select("mobile", "station", "stays",
                     (F.col("enters") - F.col("stays")).alias("unpaired_enters"),
                     (F.col("leaves") - F.col("stays")).alias("unpaired_leaves"))
    return out.where((F.col("unpaired_enters") > 0) | (F.col("unpaired_leaves") > 0))


def unpaired_station_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unpaired_events(load_table(spark, tables_dir, "station_events"))


# DuckDB statements of the expected result, used by the tests.
_DWELL_SQL = f"""
select mobile, station,
  cast(sum(case when flag = '1' then -cast(time as bigint) else cast(time as bigint) end) as bigint)
    as dwell_packed,
  cast(sum(case when flag = '1' then -(epoch_us(event_ts) // 1000000) else epoch_us(event_ts) // 1000000 end)
    as bigint) as dwell_seconds,
  count(*) filter (where flag = '1') as enters, count(*) filter (where flag <> '1') as leaves
from ({L.STATION_EVENTS_SQL}) group by 1, 2
"""
DWELL_TIME_SQL = f"select *, enters = leaves as balanced from ({_DWELL_SQL})"

_TOP_DWELL_SQL = """
select mobile, station, {unit} as dwell,
  cast(row_number() over (partition by mobile order by {unit} desc, station) as integer) as rank
from ({dwell}) qualify rank <= 2
"""
TOP_DWELL_STATIONS_SQL = _TOP_DWELL_SQL.format(unit="dwell_packed", dwell=_DWELL_SQL)
TOP_DWELL_STATIONS_SECONDS_SQL = _TOP_DWELL_SQL.format(unit="dwell_seconds", dwell=_DWELL_SQL)

TOP_DWELL_LOCATIONS_SQL = f"""
with st as (select f[1] as station, f[2] as lon, f[3] as lat
            from (select string_split(line, ',') as f from stations) where len(f) >= 3)
select d.mobile, d.station, d.dwell_packed as dwell, st.lon, st.lat,
  cast(row_number() over (partition by d.mobile order by d.dwell_packed desc, d.station, st.lon, st.lat)
       as integer) as rank
from ({_DWELL_SQL}) d join st using (station) qualify rank <= 2
"""

STATION_STAYS_SQL = f"""
with e as (select *, case when flag = '1' then 0 else 1 end as kind from ({L.STATION_EVENTS_SQL})
           where flag in ('1', '0')),
o as (select *, lag(kind) over w as pkind, lag(event_ts) over w as pts from e
      window w as (partition by mobile, station order by event_ts, kind, seq))
select mobile, station, pts as enter_ts, event_ts as leave_ts,
       (epoch_us(event_ts) - epoch_us(pts)) // 1000000 as seconds
from o where kind = 1 and pkind = 0
"""

STATION_FLOWS_SQL = f"""
with s as (select mobile, station as to_station,
             lag(station) over (partition by mobile order by enter_ts, leave_ts, station) as from_station
           from ({STATION_STAYS_SQL}))
select from_station, to_station, count(*) as trips, count(distinct mobile) as subscribers
from s where from_station <> to_station group by 1, 2
"""

STATION_OCCUPANCY_HOURLY_SQL = f"""
with s as ({STATION_STAYS_SQL}),
st as (select distinct f[1] as station from (select string_split(line, ',') as f from stations)
       where len(f) >= 3),
h as (select s.station, s.mobile,
        unnest(generate_series(date_trunc('hour', enter_ts), date_trunc('hour', leave_ts),
                               interval 1 hour)) as hour_start
      from s where s.station in (select station from st))
select station, hour_start, count(distinct mobile) as subscribers, count(*) as stays from h group by 1, 2
"""

SUBSCRIBER_DAILY_STATIONS_SQL = f"""
select mobile, cast(event_ts as date) as day, count(distinct station) as stations, count(*) as enters
from ({L.STATION_EVENTS_SQL}) where flag = '1' group by 1, 2
"""

STATION_EVENTS_TO_TABLE_SQL = f"""
select seq, file_name, mobile, event_ts, station, flag, flag = '1' as is_enter from ({L.STATION_EVENTS_SQL})
"""

UNPAIRED_STATION_EVENTS_SQL = f"""
with e as (select mobile, station, count(*) filter (where flag = '1') as enters,
                  count(*) filter (where flag = '0') as leaves
           from ({L.STATION_EVENTS_SQL}) where flag in ('1', '0') group by 1, 2),
s as (select mobile, station, count(*) as stays from ({STATION_STAYS_SQL}) group by 1, 2)
select e.mobile, e.station, coalesce(s.stays, 0) as stays, enters - coalesce(s.stays, 0) as unpaired_enters,
       leaves - coalesce(s.stays, 0) as unpaired_leaves
from e left join s using (mobile, station)
where enters - coalesce(s.stays, 0) > 0 or leaves - coalesce(s.stays, 0) > 0
"""

STATION_DWELL_BY_HOUR_OF_DAY_SQL = f"""
with s as ({STATION_STAYS_SQL}),
h as (select station, enter_ts, leave_ts,
        unnest(generate_series(date_trunc('hour', enter_ts), date_trunc('hour', leave_ts),
                               interval 1 hour)) as h
      from s)
select station, cast(hour(h) as integer) as hour_of_day,
       cast(sum((epoch_us(least(leave_ts, h + interval 1 hour)) - epoch_us(greatest(enter_ts, h))) // 1000000)
            as bigint) as dwell_seconds,
       count(*) as stays
from h group by 1, 2
"""

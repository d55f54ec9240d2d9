"""Active students per day, week and four weeks, kept up to date as log days arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.config import work_dir
from logweave.plans import layouts as L
from logweave.sources import sinks
from logweave.sources.tables import filter_day_range, load_table

SPANS = (1, 7, 28)
STORED = "day date, uid string, log_day string"


def take_in_logins(login_log: DataFrame, store: str) -> None:
    """Keep which students logged in on which day, for the log days in ``login_log``.

    Each log day has a partition of its own, which a second run replaces.  Late logins
    count on the day of their time.
    """
    student = F.trim("uid")
    days = L.logins(login_log).select(F.to_date("login_ts").alias("day"), student.alias("uid"), "log_day") \
        .where("uid <> ''").distinct()
    sinks.replace_partitions(days, store, "log_day", sinks.partition_values(login_log, "log_day"))


def rolling_active(spark: SparkSession, store: str) -> DataFrame:
    """``day, active_1, active_7, active_28`` for every day with a login, from the stored days alone.

    A login makes a student active until the span has passed or the next login day
    takes over, so each student counts once a day and nothing is compared again.
    """
    days = spark.read.schema(STORED).parquet(store).select("day", "uid").distinct()
    following = F.lead("day").over(Window.partitionBy("uid").orderBy("day"))
    last = F.least(F.date_add("day", max(SPANS) - 1), F.date_sub("following", 1))
    active = days.withColumn("following", following).select("day", F.explode(F.sequence("day", last)).alias("on"))
    age = F.datediff("on", "day")
    counts = active.groupBy("on").agg(*(F.count(F.when(age < n, 1)).alias(f"active_{n}") for n in SPANS))
    return counts.where("active_1 > 0").withColumnRenamed("on", "day")


def rolling_active_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in one log day after the other, and count from what was kept of them."""
    login_log, store = load_table(spark, tables_dir, "login_log"), work_dir(spark, "login_days")
    for day in sorted(sinks.partition_values(login_log, "log_day")):
        take_in_logins(filter_day_range(login_log, day, day), store)
    return rolling_active(spark, store)


ROLLING_ACTIVE_STUDENTS_SQL = "with d as (select distinct cast(login_ts as date) as day, trim(uid, ' ') as uid " \
    f"from ({L.LOGINS_SQL}) where trim(uid, ' ') <> '')" + """
select a.day, count(distinct case when b.day = a.day then b.uid end) as active_1,
       count(distinct case when b.day > a.day - 7 then b.uid end) as active_7, count(distinct b.uid) as active_28
from (select distinct day from d) a join d b on b.day <= a.day and b.day > a.day - 28 group by a.day
"""

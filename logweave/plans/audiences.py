"""Students as an audience: their activity over all logs, the hosts they share
and the hours at which they browse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.config import checkpoint_root
from logweave.functions.fields import split_line
from logweave.operators import ranking
from logweave.plans import accounting, attribution, layouts as L, sites
from logweave.sources.tables import load_table

COUNTS = ["logins", "sessions", "online_ms", "visits", "course_requests", "site_visits"]


def activity(action_log: DataFrame, login_log: DataFrame, session_log: DataFrame, course_log: DataFrame,
             url_log: DataFrame, roster: DataFrame) -> DataFrame:
    """One row for each student number in any log or in the roster: how often each
    log names it, its online time, and whether the roster has it.

    Spaces around a number are ignored, and so are blank numbers.
    """
    def counted(df: DataFrame, student: str, **values) -> DataFrame:
        return df.select(F.trim(F.col(student)).alias("student"), *[v.alias(k) for k, v in values.items()])

    one = F.lit(1).cast("long")
    listed = roster.select(F.get(split_line("line", ","), 0).alias("student"))
    courses = sites.course_log_checked(course_log).where(F.col("reason").isNull())
    parts = [
        counted(L.logins(login_log), "uid", logins=one),
        counted(accounting.online_time(session_log), "account", sessions=F.col("sessions"),
                online_ms=F.col("online_ms")),
        counted(attribution.attributed_visits(action_log, login_log, "latest"), "uid", visits=one),
        counted(courses, "sno", course_requests=one),
        counted(sites.site_visits(url_log), "account", site_visits=one),
        counted(listed, "student", in_roster=F.lit(True)),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.where(F.col("student") != "").groupBy("student").agg(
        *[F.coalesce(F.sum(c), F.lit(0).cast("long")).alias(c) for c in COUNTS],
        F.coalesce(F.max("in_roster"), F.lit(False)).alias("in_roster"))


def student_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity(*[load_table(spark, tables_dir, name) for name in
                      ("action_log", "login_log", "session_log", "course_log", "url_log", "roster")])


def hosts_by_shared_students(action_log: DataFrame, login_log: DataFrame, n: int = 5) -> DataFrame:
    """For each host the ``n`` hosts whose students are most alike (Jaccard similarity).

    Each pair of hosts is formed once for a student and summed before the
    shuffle; only the pairs' totals are mirrored.
    """
    visits = attribution.visit_rows(action_log).where(F.col("host") != "") \
        .select("seq", "client_ip", "visit_s", F.lower("host").alias("host"))
    seen = attribution.attribute(visits, L.logins(login_log), "latest").select("uid", "host").distinct()
    checkpoint_root(seen.sparkSession)
    seen = seen.checkpoint()
    sizes = seen.groupBy("host").agg(F.count(F.lit(1)).alias("students"))
    a, b = seen.select("uid", F.col("host").alias("a")), seen.select("uid", F.col("host").alias("b"))
    shared = a.join(b, "uid").where(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    sized = shared.join(sizes.select(F.col("host").alias("a"), F.col("students").alias("n_a")), "a") \
        .join(sizes.select(F.col("host").alias("b"), F.col("students").alias("n_b")), "b") \
        .withColumn("similarity", F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared")))

    def side(host, other):
        return F.struct(F.col(host).alias("host"), F.col(other).alias("related_host"))

    both = sized.select(F.inline(F.array(side("a", "b"), side("b", "a"))), "shared", "similarity")
    return ranking.top_n_per_group(both, ["host"], [F.desc("similarity"), F.asc("related_host")], n) \
        .select("host", "rank", "related_host", "shared", "similarity")


def related_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hosts_by_shared_students(load_table(spark, tables_dir, "action_log"),
                                    load_table(spark, tables_dir, "login_log"))


def browsing_hours(action_log: DataFrame, login_log: DataFrame) -> DataFrame:
    """``uid, visits, shares``: the part of a student's attributed visits in each clock hour."""
    visits = attribution.visit_rows(action_log).select("seq", "client_ip", "visit_s", F.hour("visit_ts").alias("hour"))
    hits = attribution.attribute(visits, L.logins(login_log), "latest")
    counts = hits.groupBy("uid").agg(F.count(F.lit(1)).alias("visits"),
                                     F.array(*[F.count_if(F.col("hour") == h) for h in range(24)]).alias("hours"))
    return counts.select("uid", "visits", F.transform("hours", lambda n: n / F.col("visits")).alias("shares"))


def segments(action_log: DataFrame, login_log: DataFrame, k: int = 5, tries: int = 20) -> DataFrame:
    """Students grouped into ``k`` segments of similar browsing hours (k-means).

    With fewer than ``k`` different descriptions there are fewer segments.  A start
    that leaves a segment empty is replaced by another one, at most ``tries`` times.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    students = browsing_hours(action_log, login_log)
    checkpoint_root(students.sparkSession)
    students = students.checkpoint()
    wanted = students.select("shares").distinct().limit(k).count()
    if wanted < 2:
        return students.select("uid", "visits", F.lit(0).alias("segment"))
    data = students.select("uid", "visits", array_to_vector("shares").alias("features"))
    for seed in range(1, tries + 1):
        model = KMeans(k=wanted, seed=seed, maxIter=300, tol=1e-6, predictionCol="segment").fit(data)
        found = model.transform(data).select("uid", "visits", "segment")
        if found.select("segment").distinct().count() == wanted:
            return found
    raise RuntimeError(f"no start among {tries} filled all {wanted} segments")


def student_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments(load_table(spark, tables_dir, "action_log"), load_table(spark, tables_dir, "login_log"))


# DuckDB statements of the expected result, used by the tests.
STUDENT_ACTIVITY_PROFILE_SQL = f"""
with r as (
  select uid as student, 1 as logins, 0 as sessions, 0 as online_ms, 0 as visits, 0 as course_requests,
         0 as site_visits, false as in_roster from ({L.LOGINS_SQL})
  union all select account, 0, sessions, online_ms, 0, 0, 0, false from ({accounting.SESSION_DURATIONS_SQL})
  union all select uid, 0, 0, 0, 1, 0, 0, false from ({attribution.VISIT_ATTRIBUTION_LATEST_SQL})
  union all select sno, 0, 0, 0, 0, 1, 0, false from ({sites.COURSE_LOG_TO_TABLE_SQL})
  union all select account, 0, 0, 0, 0, 0, 1, false from ({sites.SITE_VISIT_DOCUMENTS_SQL})
  union all select string_split(line, ',')[1], 0, 0, 0, 0, 0, 0, true from roster)
select trim(student, ' ') as student, {', '.join(f'cast(sum({c}) as bigint) as {c}' for c in COUNTS)},
       bool_or(in_roster) as in_roster
from r where trim(student, ' ') <> '' group by 1
"""

RELATED_HOSTS_SQL = attribution.LATEST_MATCH_SQL + """,
s as (select distinct uid, lower(f[28]) as host from m where f[28] <> ''),
n as (select host, count(*) as students from s group by host),
p as (select a.host, b.host as related_host, count(*) as shared
      from s a join s b on a.uid = b.uid and a.host <> b.host group by 1, 2),
j as (select p.host, p.related_host, p.shared, p.shared / (x.students + y.students - p.shared) as similarity
      from p join n x on x.host = p.host join n y on y.host = p.related_host)
select host, cast(row_number() over (partition by host order by similarity desc, related_host) as integer) as rank,
       related_host, shared, similarity
from j qualify rank <= 5
"""

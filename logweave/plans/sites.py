"""URL-log and course-log jobs: cleaned site visits routed per host, visit
counts per site and account, course resource access and per-student counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.config import work_dir
from logweave.functions import text as T
from logweave.plans import layouts as L
from logweave.sources import sinks
from logweave.sources.lists import FileListStore
from logweave.sources.tables import load_table, table_path

DEFAULT_SUFFIXES = ["example.com", "campus.example"]
COURSE_PAGE = "course_locate.jsp?course_id"
DOWNLOAD_PAGE = "downloadFile_student.jsp"
DOCUMENT_KEYS = ["create_time", "url", "account", "ip", "match_host"]
COURSE_KEYS = ["ts", "ip", "url", "agent", "sno"]


def site_visits(url_log: DataFrame, suffixes=DEFAULT_SUFFIXES) -> DataFrame:
    """Cleaned URL-log visits to allowed sites.

    Noise URLs are dropped (empty, assets, all digits, starting with '/',
    without '/'); ``match_host`` is the text before the first '/', kept when
    it ends with an allowed suffix (plain text end).
    """
    r = L.url_log_records(url_log).where(~T.is_noise_url(F.col("url")))
    r = r.withColumn("match_host", T.bare_host(F.col("url")))
    r = r.where(T.ends_with_any(F.col("match_host"), list(suffixes)))
    return r.select("match_host", T.drop_middle_token(F.col("raw_time")).alias("create_time"),
                    "url", "account", "ip")


def site_visit_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return site_visits(load_table(spark, tables_dir, "url_log"))


def publish_site_visits(url_log: DataFrame, store_factory, suffixes=DEFAULT_SUFFIXES) -> None:
    """Push one JSON document per visit onto the list named by its host."""
    docs = sinks.with_document(site_visits(url_log, suffixes), DOCUMENT_KEYS)
    sinks.push_list_by_key(docs, "match_host", "document", store_factory)


def visits_per_site(url_log: DataFrame, suffixes=DEFAULT_SUFFIXES) -> DataFrame:
    """Visits and distinct URLs per allowed host and account."""
    return site_visits(url_log, suffixes).groupBy("match_host", "account").agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("url").alias("distinct_urls"))


def site_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits_per_site(load_table(spark, tables_dir, "url_log"))


def course_resources(course_log: DataFrame, texts: list[str] | None = None) -> DataFrame:
    """Requests whose URL contains one of ``texts`` (default: course pages and
    downloads): ``ts, ip, url, agent, sno`` by position."""
    r = L.course_log_records(course_log)
    r = r.where(T.contains_any(F.col("url"), list(texts or [DOWNLOAD_PAGE, COURSE_PAGE])))
    return r.select(*COURSE_KEYS)


def course_resource_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_resources(load_table(spark, tables_dir, "course_log"))


def publish_course_resources(course_log: DataFrame, key: str, store_factory) -> None:
    """Push one JSON document per request onto the list ``key``."""
    docs = sinks.with_document(course_resources(course_log), COURSE_KEYS)
    sinks.push_list(docs, key, "document", store_factory)


def published_documents(spark: SparkSession, list_root: str) -> DataFrame:
    """``list, ts, ip, url, student, agent``: every document held by the lists of both publishing jobs."""
    held = FileListStore.read_all(spark, list_root)
    names = dict.fromkeys([*DOCUMENT_KEYS, *COURSE_KEYS])
    d = held.select(F.col("key").alias("list"), F.from_json("value", ", ".join(f"{n} string" for n in names)).alias("d"))
    return d.select("list", F.coalesce("d.create_time", "d.ts").alias("ts"), "d.ip", "d.url",
                    F.coalesce("d.account", "d.sno").alias("student"), "d.agent")


def publish_log_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run both publishing commands into new lists, and read the lists back."""
    from logweave.cli import main

    root = work_dir(spark, "lists").removeprefix("file:")
    main(["publish-site-visits", table_path(tables_dir, "url_log"), root], spark)
    main(["publish-course-resources", table_path(tables_dir, "course_log"), root], spark)
    return published_documents(spark, root)


def course_counts(course_log: DataFrame) -> DataFrame:
    """Course-page views and downloads per student number."""
    r = L.course_log_records(course_log).where(F.col("sno") != "")
    out = r.groupBy("sno").agg(
        F.count(F.when(F.col("url").contains(COURSE_PAGE), F.lit(1))).alias("course_views"),
        F.count(F.when(F.col("url").contains(DOWNLOAD_PAGE), F.lit(1))).alias("downloads"))
    return out.where((F.col("course_views") > 0) | (F.col("downloads") > 0))


def course_access_by_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_counts(load_table(spark, tables_dir, "course_log"))


def daily_site_errors(url_log: DataFrame, suffixes=DEFAULT_SUFFIXES) -> DataFrame:
    """Per allowed site and day: requests and error responses (status 400+).

    Rows are the cleaned site visits of :func:`site_visits`; the day is the
    first token of the time field read as ``yyyy-MM-dd`` (rows without a
    valid day are skipped) and the status is field 6 as an integer.
    """
    from logweave.functions import times
    from logweave.functions.fields import field, with_fields

    s = with_fields(url_log, "line", "\t", ("seq",)).where(F.size("f") >= 13)
    url = field("f", 3)
    s = s.where(~T.is_noise_url(url)).select(
        T.bare_host(url).alias("match_host"),
        F.to_date(times.dashed_ts(F.concat(F.substring_index(field("f", 2), " ", 1), F.lit(" 00:00:00"))))
        .alias("day"),
        field("f", 6).try_cast("int").alias("status"))
    s = s.where(T.ends_with_any(F.col("match_host"), list(suffixes)) & F.col("day").isNotNull())
    return s.groupBy("match_host", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status") >= 400, F.lit(1))).alias("errors"))


def site_daily_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_site_errors(load_table(spark, tables_dir, "url_log"))


def url_log_checked(url_log: DataFrame) -> DataFrame:
    """URL-log rows typed: ``seq, request_id, kind, create_time, url, account,
    method, status, bytes, referrer, ip, agent`` plus ``reason`` (NULL when valid).

    A row is valid with at least 13 tab-separated fields.  ``create_time``
    drops the middle token of the time field; ``status`` and ``bytes``
    become integers (NULL when not numeric); texts stay as written.
    """
    from logweave.functions.fields import field, with_fields

    s = with_fields(url_log, "line", "\t", ("seq",))
    reason = F.when(F.size("f") < 13, F.lit("too few fields"))
    return s.select(
        "seq", field("f", 0).alias("request_id"), field("f", 1).alias("kind"),
        T.drop_middle_token(field("f", 2)).alias("create_time"), field("f", 3).alias("url"),
        field("f", 4).alias("account"), field("f", 5).alias("method"),
        field("f", 6).try_cast("int").alias("status"), field("f", 7).try_cast("long").alias("bytes"),
        field("f", 8).alias("referrer"), field("f", 9).alias("ip"), field("f", 11).alias("agent"),
        reason.alias("reason"))


def typed_url_log(url_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed URL-log rows, quarantined ``seq, reason``)."""
    checked = url_log_checked(url_log)
    return (checked.where(F.col("reason").isNull()).drop("reason"),
            checked.where(F.col("reason").isNotNull()).select("seq", "reason"))


def course_log_checked(course_log: DataFrame) -> DataFrame:
    """Course-log lines typed, with ``line`` and a ``reason`` for those that fail.

    Only the agent may hold commas: the fields before it count from the left, the
    student number is the last one, and what lies between is the agent.
    """
    from logweave.functions.fields import field, with_fields
    from logweave.functions.times import dashed_ts

    s = with_fields(course_log, "line", ",", ("seq", "line"))
    n = F.size("f")
    ts = dashed_ts(field("f", 2))
    number = lambda i, kind: F.when(field("f", i).rlike(r"^[0-9]+\z"), field("f", i).try_cast(kind))
    reason = F.when(n < 14, F.lit("too few fields")).when(ts.isNull(), F.lit("invalid time"))
    agent = F.when(n >= 14, F.array_join(F.slice("f", 13, F.greatest(n - 13, F.lit(0))), ","))
    return s.select(
        "seq", field("f", 0).alias("request_id"), field("f", 1).alias("channel"), ts.alias("access_ts"),
        field("f", 3).alias("ip"), field("f", 4).alias("method"), number(5, "int").alias("status"),
        number(6, "long").alias("bytes"), field("f", 7).alias("url"), field("f", 10).alias("language"),
        field("f", 11).alias("protocol"), agent.alias("agent"), F.get("f", n - 1).alias("sno"), "line",
        reason.alias("reason"))


def course_log_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed course-log rows; lines whose agent holds commas are repaired."""
    checked = course_log_checked(load_table(spark, tables_dir, "course_log"))
    return checked.where(F.col("reason").isNull()).drop("reason", "line")


def convert_course_log(course_log: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the typed course log and the invalid lines with a reason."""
    checked = course_log_checked(course_log)
    checked.where(F.col("reason").isNull()).drop("reason", "line").write.mode("overwrite").parquet(table_path)
    (checked.where(F.col("reason").isNotNull()).select("seq", "line", "reason")
     .write.mode("overwrite").parquet(quarantine_path))


def url_log_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_url_log(load_table(spark, tables_dir, "url_log"))[0]


def convert_url_log(url_log: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the typed URL log and the short lines with a reason."""
    good, bad = typed_url_log(url_log)
    good.write.mode("overwrite").parquet(table_path)
    url_log.join(bad, "seq").select("seq", "line", "reason").write.mode("overwrite").parquet(quarantine_path)


def downloads_per_file(course_log: DataFrame) -> DataFrame:
    """Downloads per file id and day from the course log.

    Rows as in :func:`course_resources`; a download URL carries
    ``downloadFile_student.jsp?fid=<digits>``; the day comes from the
    ``yyyy-MM-dd HH:mm:ss`` time (rows with an invalid time are skipped).
    ``students`` counts distinct non-empty student numbers.
    """
    from logweave.functions import times

    r = L.course_log_records(course_log).where(F.col("url").contains(DOWNLOAD_PAGE))
    fid = F.regexp_extract(F.col("url"), r"downloadFile_student\.jsp\?fid=([0-9]+)", 1)
    r = r.select(fid.alias("fid"), F.to_date(times.dashed_ts(F.col("ts"))).alias("day"),
                 F.when(F.col("sno") != "", F.col("sno")).alias("sno"))
    r = r.where((F.col("fid") != "") & F.col("day").isNotNull())
    return r.groupBy("fid", "day").agg(F.count(F.lit(1)).alias("downloads"),
                                       F.countDistinct("sno").alias("students"))


def course_daily_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return downloads_per_file(load_table(spark, tables_dir, "course_log"))


# DuckDB statements of the expected result, used by the tests.
_URL_ROWS_SQL = """
select f[3] as raw_time, f[4] as url, f[5] as account, f[10] as ip
from (select string_split(line, chr(9)) as f from url_log) where len(f) >= 13
"""
SITE_VISIT_DOCUMENTS_SQL = f"""
select split_part(url, '/', 1) as match_host,
       string_split(raw_time, ' ')[1] || ' ' || coalesce(string_split(raw_time, ' ')[3], '') as create_time,
       url, account, ip
from ({_URL_ROWS_SQL})
where url <> '' and not contains(url, '.js') and not contains(url, '.css')
  and not regexp_full_match(url, '[0-9]+') and not starts_with(url, '/') and contains(url, '/')
  and (ends_with(split_part(url, '/', 1), 'example.com') or ends_with(split_part(url, '/', 1), 'campus.example'))
"""
SITE_VISIT_COUNTS_SQL = f"""
select match_host, account, count(*) as visits, count(distinct url) as distinct_urls
from ({SITE_VISIT_DOCUMENTS_SQL}) group by 1, 2
"""
_COURSE_ROWS_SQL = """
select f[3] as ts, f[4] as ip, f[8] as url, f[13] as agent, f[14] as sno
from (select string_split(line, ',') as f from course_log) where len(f) >= 14
"""
COURSE_RESOURCE_ACCESS_SQL = f"""
select * from ({_COURSE_ROWS_SQL})
where contains(url, 'downloadFile_student.jsp') or contains(url, 'course_locate.jsp?course_id')
"""
COURSE_ACCESS_BY_STUDENT_SQL = f"""
select sno, count(*) filter (where contains(url, 'course_locate.jsp?course_id')) as course_views,
       count(*) filter (where contains(url, 'downloadFile_student.jsp')) as downloads
from ({_COURSE_ROWS_SQL}) where sno <> '' group by sno having course_views > 0 or downloads > 0
"""
URL_LOG_TO_TABLE_SQL = """
select seq, f[1] as request_id, f[2] as kind,
       string_split(f[3], ' ')[1] || ' ' || coalesce(string_split(f[3], ' ')[3], '') as create_time,
       f[4] as url, f[5] as account, f[6] as method, try_cast(f[7] as integer) as status,
       try_cast(f[8] as bigint) as bytes, f[9] as referrer, f[10] as ip, f[12] as agent
from (select seq, string_split(line, chr(9)) as f from url_log) where len(f) >= 13
"""
COURSE_DAILY_DOWNLOADS_SQL = f"""
with r as (select regexp_extract(url, 'downloadFile_student\\.jsp\\?fid=([0-9]+)', 1) as fid,
                  cast(try_strptime(ts, '%Y-%m-%d %H:%M:%S') as date) as day,
                  case when sno <> '' then sno end as sno
           from ({_COURSE_ROWS_SQL}) where contains(url, 'downloadFile_student.jsp')
             and regexp_full_match(ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
select fid, day, count(*) as downloads, count(distinct sno) as students
from r where fid <> '' and day is not null group by 1, 2
"""
SITE_DAILY_ERRORS_SQL = """
with r as (select f[3] as raw_time, f[4] as url, try_cast(f[7] as integer) as status
           from (select string_split(line, chr(9)) as f from url_log) where len(f) >= 13),
c as (select split_part(url, '/', 1) as match_host, split_part(raw_time, ' ', 1) as d, status from r
      where url <> '' and not contains(url, '.js') and not contains(url, '.css')
        and not regexp_full_match(url, '[0-9]+') and not starts_with(url, '/') and contains(url, '/')
        and (ends_with(split_part(url, '/', 1), 'example.com') or ends_with(split_part(url, '/', 1), 'campus.example')))
select match_host, cast(try_strptime(d, '%Y-%m-%d') as date) as day, count(*) as requests,
       count(*) filter (where status >= 400) as errors
from c where regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') and try_strptime(d, '%Y-%m-%d') is not null
group by 1, 2
"""
COURSE_LOG_TO_TABLE_SQL = r"""
select seq, f[1] as request_id, f[2] as channel, try_strptime(f[3], '%Y-%m-%d %H:%M:%S') as access_ts,
  f[4] as ip, f[5] as method,
  case when regexp_full_match(f[6], '[0-9]+') then try_cast(f[6] as integer) end as status,
  case when regexp_full_match(f[7], '[0-9]+') then try_cast(f[7] as bigint) end as bytes,
  f[8] as url, f[11] as language, f[12] as protocol,
  array_to_string(f[13:len(f) - 1], ',') as agent, f[len(f)] as sno
from (select seq, string_split(line, ',') as f from course_log)
where len(f) >= 14 and try_strptime(f[3], '%Y-%m-%d %H:%M:%S') is not null
  and regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
"""

PUBLISH_LOG_DOCUMENTS_SQL = f"""
select match_host as list, create_time as ts, ip, url, account as student, null as agent from ({SITE_VISIT_DOCUMENTS_SQL})
union all
select 'spark_dump_results', ts, ip, url, sno, agent from ({COURSE_RESOURCE_ACCESS_SQL})
"""

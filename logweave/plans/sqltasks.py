"""Run-time SQL over delimited text: a table named by a task, all columns
strings, queried with the caller's SQL in an isolated session.

SQL tasks are trusted input: ``spark.sql`` runs commands as well as
queries.  The task's statement runs with lenient (non-ANSI) casts, where a
text that is not a number casts to NULL instead of failing; compare text
columns with explicit casts when a numeric order is meant.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.fields import field, join_fields, split_line, with_fields
from logweave.operators import ranking
from logweave.sources import sinks
from logweave.sources.tables import load_table

ROSTER_FIELDS = "sno,name,age,city,score"


@dataclass(frozen=True)
class SqlTask:
    """A stored SQL job: input files, run-time schema, table name, SQL, output list."""

    files: tuple[str, ...] | None
    fields: str
    table_name: str
    query_sql: str
    dump_redis_key: str = ""

    @classmethod
    def from_json(cls, text: str | dict) -> "SqlTask":
        d = json.loads(text) if isinstance(text, (str, bytes)) else dict(text)
        files = d.get("files")
        return cls(tuple(files) if files is not None else None, d["fields"], d["table_name"],
                   d["query_sql"], d.get("dump_redis_key", ""))


def named_table(lines: DataFrame, fields: str, sep: str = ",") -> DataFrame:
    """All-string table from delimited lines, one column per name in ``fields``.

    Short rows get NULL for absent fields and extra fields are ignored;
    values stay exactly as written.
    """
    names = [n.strip() for n in fields.split(",")]
    s = lines.select(split_line("line", sep).alias("f"))
    return s.select(*[field("f", i).alias(n) for i, n in enumerate(names)])


def rows_of_files(lines: DataFrame, files=None) -> DataFrame:
    """Task input lines restricted to the given file names (all when None)."""
    return lines if files is None else lines.where(F.col("file_name").isin(list(files)))


def isolated_session(spark: SparkSession) -> SparkSession:
    """A session sharing the cluster but with its own views and lenient casts."""
    s = spark.newSession()
    s.conf.set("spark.sql.ansi.enabled", "false")
    return s


def run_sql(session: SparkSession, table: DataFrame, table_name: str, sql: str) -> DataFrame:
    """Register ``table`` under ``table_name`` in ``session`` and run ``sql``."""
    table.createOrReplaceTempView(table_name)
    return session.sql(sql)


def task_result(spark: SparkSession, read_lines, task: SqlTask) -> DataFrame:
    """Result of a SQL task.

    ``read_lines(session)`` loads the input lines (with ``file_name``) in
    the isolated session the task runs in, so its views and settings never
    reach the caller's session.
    """
    session = isolated_session(spark)
    rows = rows_of_files(read_lines(session), task.files)
    table = named_table(rows, task.fields)
    return run_sql(session, table, task.table_name, task.query_sql)


def text_files_reader(paths: list[str]):
    """Reader of delimited text files for :func:`task_result` (one row per line)."""
    def read(session: SparkSession) -> DataFrame:
        return (session.read.text(list(paths))
                .select(F.col("value").alias("line"),
                        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name")))
    return read


def task_lines(result: DataFrame) -> DataFrame:
    """Result rows as comma-joined lines, NULL written as ``null``."""
    return result.select(join_fields(result.columns, ",", "null").alias("line"))


def run_task(spark: SparkSession, read_lines, task_json: str, store_factory,
             keep_order: bool = False) -> DataFrame:
    """Read the task, run it, and push each result line onto ``dump_redis_key``.

    Partitions push in parallel, so list order holds only within a
    partition.  With ``keep_order`` (for an ``ORDER BY`` task whose result
    is known to be small) the lines pass through one partition so their
    order reaches the list intact.  Returns the lines.
    """
    task = SqlTask.from_json(task_json)
    out = task_lines(task_result(spark, read_lines, task))
    if task.dump_redis_key:
        sinks.push_list(out.coalesce(1) if keep_order else out, task.dump_redis_key, "line",
                        store_factory)
    return out


DEFAULT_TASK = SqlTask(None, ROSTER_FIELDS, "roster",
                       "select city, count(1) as n from roster group by city", "roster_by_city")


def roster_reader(tables_dir: str):
    """Reader of the roster table for :func:`task_result`."""
    return lambda session: load_table(session, tables_dir, "roster")


def _roster_query(spark: SparkSession, tables_dir: str, sql: str) -> DataFrame:
    task = SqlTask(None, ROSTER_FIELDS, "roster", sql)
    return task_result(spark, roster_reader(tables_dir), task)


def sql_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    return task_lines(task_result(spark, roster_reader(tables_dir), DEFAULT_TASK))


def roster_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return named_table(load_table(spark, tables_dir, "roster"), ROSTER_FIELDS)


COUNT_ALL = "select count(1) as n from roster"
FILTER_CAST = "select sno, name, age from roster where cast(age as int) >= 25"
HAVING = "select city, count(1) as n from roster group by city having count(1) > 1"
DISTINCT_CITIES = "select distinct city from roster"
ORDER_LIMIT = "select sno, score from roster order by cast(score as int) desc, sno asc limit 10"
SELF_JOIN = ("select a.sno as sno_a, b.sno as sno_b, a.name as name from roster a join roster b "
             "on a.name = b.name and a.sno < b.sno")
SET_OPERATIONS = ("(select sno from roster where cast(age as int) < 20 union select sno from roster "
                  "where cast(score as int) >= 95) except (select sno from roster where city like \"% \" "
                  "intersect select sno from roster where cast(score as int) >= 90)")
STRING_MAX = "select city, max(age) as max_age from roster group by city"


def sql_count_all(spark, tables_dir):
    return _roster_query(spark, tables_dir, COUNT_ALL)


def sql_filter_cast(spark, tables_dir):
    return _roster_query(spark, tables_dir, FILTER_CAST)


def sql_having(spark, tables_dir):
    return _roster_query(spark, tables_dir, HAVING)


def sql_distinct_cities(spark, tables_dir):
    return _roster_query(spark, tables_dir, DISTINCT_CITIES)


def sql_order_limit(spark, tables_dir):
    return _roster_query(spark, tables_dir, ORDER_LIMIT)


def sql_self_join(spark, tables_dir):
    return _roster_query(spark, tables_dir, SELF_JOIN)


def sql_set_operations(spark, tables_dir):
    return _roster_query(spark, tables_dir, SET_OPERATIONS)


def sql_string_max(spark, tables_dir):
    return _roster_query(spark, tables_dir, STRING_MAX)


def sorted_students(roster: DataFrame) -> DataFrame:
    """Students with whole-number age and score in total order, with ``pos``.

    Order: score descending, age ascending, then sno and name.
    """
    s = with_fields(roster, "line", ",").where(F.size("f") >= 5)
    digits = lambda c: c.rlike(r"^[0-9]+\z")
    s = s.where(digits(field("f", 2)) & digits(field("f", 4))).select(
        field("f", 0).alias("sno"), field("f", 1).alias("name"),
        field("f", 4).try_cast("int").alias("score"), field("f", 2).try_cast("int").alias("age"))
    s = s.where(F.col("score").isNotNull() & F.col("age").isNotNull())
    out = ranking.sort_with_position(s, [F.desc("score"), F.asc("age"), F.asc("sno"), F.asc("name")])
    return out.select("pos", "sno", "name", "score", "age")


def roster_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sorted_students(load_table(spark, tables_dir, "roster"))


# DuckDB statements of the expected result, used by the tests.
_ROSTER_SQL = """
select f[1] as sno, f[2] as name, f[3] as age, f[4] as city, f[5] as score
from (select string_split(line, ',') as f from roster)
"""
ROSTER_TABLE_SQL = _ROSTER_SQL
SQL_COUNT_ALL_SQL = "select count(*) as n from roster"
SQL_HAVING_SQL = f"select city, count(*) as n from ({_ROSTER_SQL}) group by city having count(*) > 1"
SQL_DISTINCT_CITIES_SQL = f"select distinct city from ({_ROSTER_SQL})"
SQL_FILTER_CAST_SQL = f"select sno, name, age from ({_ROSTER_SQL}) where try_cast(trim(age) as int) >= 25"
SQL_SELF_JOIN_SQL = f"""
with r as ({_ROSTER_SQL})
select a.sno as sno_a, b.sno as sno_b, a.name as name from r a join r b on a.name = b.name and a.sno < b.sno
"""
SQL_STRING_MAX_SQL = f"select city, max(age) as max_age from ({_ROSTER_SQL}) group by city"
SQL_SET_OPERATIONS_SQL = f"""
with r as ({_ROSTER_SQL})
(select sno from r where try_cast(trim(age) as int) < 20 union
 select sno from r where try_cast(trim(score) as int) >= 95)
except
(select sno from r where city like '% ' intersect select sno from r where try_cast(trim(score) as int) >= 90)
"""
SQL_TASK_SQL = f"""
select coalesce(city, 'null') || ',' || cast(count(*) as varchar) as line from ({_ROSTER_SQL}) group by city
"""
ROSTER_SORT_SQL = f"""
with r as (select f[1] as sno, f[2] as name, cast(f[5] as int) as score, cast(f[3] as int) as age
           from (select string_split(line, ',') as f from roster)
           where len(f) >= 5 and regexp_full_match(f[3], '[0-9]+') and regexp_full_match(f[5], '[0-9]+'))
select cast(row_number() over (order by score desc, age, sno, name) as integer) as pos, sno, name, score, age
from r
"""
SQL_ORDER_LIMIT_SQL = f"""
select sno, score from ({_ROSTER_SQL}) order by try_cast(trim(score) as int) desc nulls last, sno limit 10
"""

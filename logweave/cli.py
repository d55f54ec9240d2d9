"""Command-line entry for scheduled jobs (``spark-submit -m``-style use).

Examples::

    python -m logweave user-tags 7 2025-03-03 2025-03-04 /logs/actions/ /logs/logins/ <base64 rules> /results
    python -m logweave rule-export /tables /exports action_log '[{"27": {"001": "x"}}]' '["17", "59"]'
    python -m logweave top-urls-per-host /tables /out/top_urls
    python -m logweave convert-action-log /tables /warehouse/action_log /warehouse/action_log_bad
    python -m logweave sql-task /roster/files.txt '<task json>' /lists
    python -m logweave publish-site-visits /logs/url_log.txt /lists
    python -m logweave publish-course-resources /logs/course_log.txt /lists
    python -m logweave word-count-stream broker:9092 news,chat /out/counts /state/counts
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    from logweave.config import apply_recommended

    spark = SparkSession.builder.appName("logweave").getOrCreate()
    apply_recommended(spark)
    return spark


def _list_stores(p: argparse.ArgumentParser, list_root: str | None, redis: str | None):
    """A factory of clients for the list store that the arguments name."""
    from logweave.sources.lists import FileListStore, RedisListStore

    if redis:
        host, _, port = redis.partition(":")
        return lambda: RedisListStore(host, int(port or 6379))
    if not list_root:
        p.error("name a list folder or --redis")
    return lambda: FileListStore(list_root)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    p = argparse.ArgumentParser(prog="logweave")
    sub = p.add_subparsers(dest="job", required=True)

    t = sub.add_parser("user-tags", help="interest tags per student for a day range")
    for name in ("task_id", "start_day", "end_day", "action_base", "login_base", "rules_base64",
                 "result_base"):
        t.add_argument(name)
    t.add_argument("--rule", choices=["first", "latest"], default="first")
    t.add_argument("--skip-missing", action="store_true")

    e = sub.add_parser("rule-export", help="append rule-filtered fields of the action log")
    for name in ("tables_dir", "export_dir", "table_name", "rules_json", "need_json"):
        e.add_argument(name)

    u = sub.add_parser("top-urls-per-host", help="top URLs of every host, one folder per host")
    u.add_argument("tables_dir")
    u.add_argument("output")
    u.add_argument("--n", type=int, default=2)

    c = sub.add_parser("convert-action-log", help="typed action log by day, with quarantine")
    for name in ("tables_dir", "table_path", "quarantine_path"):
        c.add_argument(name)

    q = sub.add_parser("sql-task", help="run a SQL task over text files and push its lines")
    q.add_argument("files_list", help="text file listing the input paths, one per line")
    q.add_argument("task_json")
    q.add_argument("list_root", nargs="?", default=None, help="shared folder of the list store")
    q.add_argument("--redis", default=None, help="host:port of a Redis server to push to instead")

    for job, text in (("publish-site-visits", "push visits to allowed sites as JSON, onto one list per host"),
                      ("publish-course-resources", "push course-page and download requests as JSON onto one list")):
        d = sub.add_parser(job, help=text)
        d.add_argument("log", help="text files or a Parquet table with the log's lines")
        d.add_argument("list_root", nargs="?", default=None, help="shared folder of the list store")
        d.add_argument("--redis", default=None, help="host:port of a Redis server to push to instead")
        if job == "publish-site-visits":
            d.add_argument("--suffixes", default=None, help="endings of the allowed hosts, joined by commas")
        else:
            d.add_argument("--key", default="spark_dump_results", help="name of the list")

    w = sub.add_parser("word-count-stream", help="count the words of Kafka topics until stopped")
    for name in ("brokers", "topics", "output", "checkpoint"):
        w.add_argument(name)
    w.add_argument("--per-batch", action="store_true", help="counts of each 5-second batch, not running totals")
    w.add_argument("--available-now", action="store_true", help="stop once the waiting messages are counted")

    args = p.parse_args(argv)
    spark = spark or _session()

    from logweave.sources.tables import load_table

    if args.job == "user-tags":
        from logweave.plans.attribution import run_user_tags_task

        out = run_user_tags_task(spark, args.task_id, args.start_day, args.end_day, args.action_base,
                                 args.login_base, args.rules_base64, args.result_base, args.rule,
                                 args.skip_missing)
        print(out)
    elif args.job == "rule-export":
        from logweave.plans.weblog import run_rule_export

        run_rule_export(load_table(spark, args.tables_dir, "action_log"), args.export_dir, args.table_name,
                        args.rules_json, args.need_json)
    elif args.job == "top-urls-per-host":
        from logweave.plans.weblog import write_top_urls_per_host

        write_top_urls_per_host(load_table(spark, args.tables_dir, "action_log"), args.output, args.n)
    elif args.job == "convert-action-log":
        from logweave.plans.weblog import convert_action_log

        convert_action_log(load_table(spark, args.tables_dir, "action_log"), args.table_path,
                           args.quarantine_path)
    elif args.job == "sql-task":
        from logweave.plans.sqltasks import run_task, text_files_reader

        with open(args.files_list, encoding="utf-8") as fh:
            paths = [x.strip() for x in fh if x.strip()]
        run_task(spark, text_files_reader(paths), args.task_json, _list_stores(p, args.list_root, args.redis))
    elif args.job == "publish-site-visits":
        from logweave.plans import sites
        from logweave.sources.tables import read_log

        suffixes = args.suffixes.split(",") if args.suffixes else sites.DEFAULT_SUFFIXES
        sites.publish_site_visits(read_log(spark, args.log), _list_stores(p, args.list_root, args.redis), suffixes)
    elif args.job == "publish-course-resources":
        from logweave.plans import sites
        from logweave.sources.tables import read_log

        sites.publish_course_resources(read_log(spark, args.log), args.key, _list_stores(p, args.list_root, args.redis))
    elif args.job == "word-count-stream":
        from pyspark.sql import functions as F

        from logweave.plans.messages import TEXT_TOPIC
        from logweave.streaming import jobs, sources

        messages = sources.kafka_messages(spark, args.brokers, args.topics.split(","))
        start = jobs.start_batch_word_count if args.per_batch else jobs.start_running_word_count
        start(messages.withColumn("topic", F.lit(TEXT_TOPIC)), args.output, args.checkpoint, console_rows=20,
              trigger={"availableNow": True} if args.available_now else None).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())

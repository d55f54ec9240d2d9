"""Tag rules by the thousand: tagging visits with them, and finding those that do nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.fields import field, width
from logweave.operators.literals import literal_matches
from logweave.plans import layouts as L


def visited_urls(action_log: DataFrame) -> DataFrame:
    """``url, visits``: the different URLs of complete lines and how many lines have them."""
    s = L.split_actions(action_log, ()).where(width("f") >= L.ACTION_MIN_FIELDS)
    urls = s.select(field("f", L.ACTION_FIELDS["url"]).alias("url")).where("url <> ''")
    return urls.groupBy("url").agg(F.count(F.lit(1)).alias("visits"))


def audit_rules(action_log: DataFrame, rules: DataFrame) -> DataFrame:
    """Per ``literal``: the ``visits`` whose URL holds it, and ``sole``, those that no other rule matches.

    A rule with ``sole`` 0 can go without leaving a visit unmatched.
    """
    urls, literals = literal_matches(visited_urls(action_log), "url", rules, "literal")
    hits = urls.select("visits", F.size("found").alias("rules"), F.explode("found").alias("literal_no"))
    counts = hits.groupBy("literal_no").agg(
        F.sum("visits").alias("visits"), F.sum(F.when(F.col("rules") == 1, F.col("visits")).otherwise(0)).alias("sole"))
    return literals.join(counts, "literal_no", "left").select(
        "literal", F.coalesce("visits", F.lit(0)).alias("visits"), F.coalesce("sole", F.lit(0)).alias("sole"))


def tag_by_table(action_log: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, visits, tags``: distinct, sorted tags of the URLs that hold a literal of the table ``literal, tag``."""
    urls, literals = literal_matches(visited_urls(action_log), "url", rules, "literal")
    hits = urls.select("url", "visits", F.explode("found").alias("literal_no"))
    tags = literals.join(rules.select("literal", "tag"), "literal").select("literal_no", "tag")
    return hits.join(tags, "literal_no").groupBy("url", "visits").agg(F.array_sort(F.collect_set("tag")).alias("tags"))


TAG_RULE_AUDIT_SQL = f"""
with r as (select distinct f[4] as literal from (select string_split(line, '\t') as f from url_log)
           where len(f) >= 13 and f[4] <> ''),
v as (select f[60] as url, count(*) as n from ({L.ACTION_SPLIT_SQL}) where len(f) >= 65 and f[60] <> '' group by 1),
m as (select literal, n, count(*) over (partition by url) as rules from v join r on contains(url, literal))
select literal, cast(coalesce(sum(n), 0) as bigint) as visits,
       cast(coalesce(sum(n) filter (where rules = 1), 0) as bigint) as sole
from r left join m using (literal) group by 1
"""

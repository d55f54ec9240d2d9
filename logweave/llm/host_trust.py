"""URL filtering by rules and by trust that flows over the link graph of hosts.

Personalised PageRank carries trust from hosts with an allow rule along links,
and distrust from wholly blocked hosts against them: who links to blocked
hosts loses standing.  A host is blocked when its distrust exceeds its trust.
A written rule always overrides the graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.frames import ascii_lower, load, written

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
DAMPING = 0.85
CHANGE = 0.01  # spreading ends when no host's score changes by a larger part of itself


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host after the first ``://`` and the path up to ``?`` or ``#``; empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def fitting_rules(hosts: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``host`` with ``fits``, the rules for it or a domain above it, longest first."""
    table = hosts.sparkSession.createDataFrame(
        [(r.partition("/")[0].lower(), "/" + r.partition("/")[2], r, v) for r, v in rules],
        "domain string, start string, rule string, verdict string")
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return (hosts.select("host", F.explode(domains).alias("domain")).join(table, "domain")
            .groupBy("host").agg(F.reverse(F.array_sort(F.collect_list(
                F.struct(F.length("rule").alias("n"), "rule", "start", "verdict")))).alias("fits")))


def page_links(pages: DataFrame) -> DataFrame:
    """``src``, ``dst``, ``n``: the absolute links of ``pages`` (host, html), also to hosts without a page."""
    return (pages.select(F.col("host").alias("src"), F.explode(F.regexp_extract_all(
        "html", F.lit(LINK), 1)).alias("dst")).select("src", ascii_lower(F.col("dst")).alias("dst"))
        .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")))


def host_links(found: DataFrame, hosts: DataFrame) -> DataFrame:
    """``src``, ``dst``, ``n``: links between different hosts.

    Besides the links ``found`` on pages, a host and the one directly above it
    (``m.news.example`` and ``news.example``) count as linked both ways.
    """
    known = hosts.select(F.col("host").alias("dst"))
    up = hosts.select(F.col("host").alias("src"), F.regexp_replace("host", r"^[^.]*\.", "").alias("dst"),
                      F.lit(1).cast("long").alias("n")).join(known, "dst").select("src", "dst", "n")
    return (found.union(up).union(up.select("dst", "src", "n"))
            .where("src <> dst").groupBy("src", "dst").agg(F.sum("n").alias("n")))


def spread_trust(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host``, ``trust``, ``distrust`` after personalised PageRank from ``seeds`` (host, kind, seed).

    Kind 1 is trust and follows links; kind -1 is distrust and runs against them.
    A host without links hands its score back to the seeds, so each of the two sums to 1.
    Every round is written to the work folder.
    """
    ways = links.select("src", "dst", "n", F.lit(1).alias("kind")).union(
        links.select("dst", "src", "n", F.lit(-1)))
    total = ways.groupBy("src", "kind").agg(F.sum("n").alias("total"))
    ways = written(ways.join(total, ["src", "kind"]).select(
        F.col("src").alias("host"), "kind", "dst", (F.col("n") / F.col("total")).alias("share")), "host-links")
    mass = seeds.groupBy("kind").agg(F.sum("seed").alias("mass"))
    seeds = written(seeds.join(mass, "kind").select("host", "kind", (F.col("seed") / F.col("mass")).alias("seed")),
                    "seeds")
    now = seeds.withColumnRenamed("seed", "score")
    while True:
        moved = now.join(ways, ["host", "kind"]).select(
            F.col("dst").alias("host"), "kind", (DAMPING * F.col("share") * F.col("score")).alias("score"),
            F.lit(0.0).alias("old"))
        old = now.select("host", "kind", F.lit(0.0), "score")
        after = written(moved.union(old).groupBy("host", "kind").agg(
            F.sum("score").alias("score"), F.sum("old").alias("old")), "trust")
        kept = {r[0]: r[1] for r in after.groupBy("kind").agg(F.sum("score")).collect()}
        # What did not move on starts anew at the seeds.
        anew = F.when(F.col("kind") == 1, 1 - kept.get(1, 0.0)).otherwise(1 - kept.get(-1, 0.0))
        now = written(after.union(seeds.select("host", "kind", F.col("seed") * anew, F.lit(0.0)))
                      .groupBy("host", "kind").agg(F.sum("score").alias("score"), F.sum("old").alias("old")), "trust")
        change = now.agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score"))).first()[0]
        now = now.drop("old")
        if (change or 0) < CHANGE:
            break
    return now.groupBy("host").agg(F.sum(F.when(F.col("kind") == 1, F.col("score")).otherwise(0.0)).alias("trust"),
                                   F.sum(F.when(F.col("kind") == -1, F.col("score")).otherwise(0.0)).alias("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, url_col: str = "url",
               html_col: str = "html", margin: float = 0.0) -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    The longest rule that fits host and path decides; without one, a host is
    blocked when its distrust exceeds its trust by more than ``margin``.  A NULL
    URL or one without ``://`` has an empty host and is allowed.  Input columns
    with the added names are replaced; an empty table stays empty.
    """
    added = ["host", "path", "rule", "verdict", "trust", "distrust"]
    pages = pages.drop(*added)
    host, path = host_and_path(F.coalesce(F.col(url_col), F.lit("")))
    placed = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    found = written(page_links(placed.select("host", F.col("page").getField(html_col).alias("html"))), "page-links")
    crawled = placed.select("host").distinct()
    # Blocked and trusted hosts count even if they are only linked.
    hosts = written(crawled.union(found.select("dst")).distinct(), "hosts")
    fits = written(fitting_rules(hosts, rules), "host-rules")

    # Any allowed part makes a host trusted; only a block of the whole host makes it distrusted.
    allowed = F.exists("fits", lambda r: r["verdict"] == "allow")
    blocked = F.exists("fits", lambda r: (r["verdict"] == "block") & (r["start"] == "/"))
    seeds = fits.where(allowed | blocked).select("host", F.when(allowed, 1).otherwise(-1).alias("kind"),
                                                 F.lit(1.0).alias("seed"))
    links = host_links(found, hosts)
    known = written(hosts.join(fits, "host", "left").join(spread_trust(links, seeds), "host", "left"), "host-trust")

    chosen = F.get(F.filter("fits", lambda r: F.startswith(F.col("path"), r["start"])), F.lit(0))
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    return (placed.join(known, "host").withColumn("fit", chosen)
            .withColumns({"trust": trust, "distrust": distrust, "rule": F.col("fit")["rule"]})
            .withColumn("verdict", F.coalesce(F.col("fit")["verdict"], F.when(
                F.col("distrust") - F.col("trust") > margin, "block").otherwise("allow")))
            .select("page.*", *added))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(load(spark, tables_dir, "pages")).drop("url", "html")

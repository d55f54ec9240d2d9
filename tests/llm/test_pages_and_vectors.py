"""Page and vector operators on small rows made up for the tests."""

import base64
import hashlib

import numpy as np
import pytest

from logweave.llm import archives, host_trust, neighbours, wrappers
from logweave.llm.components import components
from logweave.llm.frames import work_folder

SCHEMA = "page_id long, url string, html string, host string, text string, rule int"


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def page(i, body):
    return (f"<html><head><title>t{i}</title><script>var a='</p>';</script></head><body class='no-sidebar'>"
            f"<header><h1>Daily News</h1></header><nav><ul><li><a href='/a{i}'>Menu {i}</a><li>More</ul></nav>"
            f"<div class=ad-box>Buy {i}</div><div class='content'>{body}<aside>Related {i}</aside>"
            f"<form>Mail <input name=x></form></div><section id=comments><p>First! {i}</p></section>"
            f"<div>All rights kept</div><footer>Foot {i}</footer>")


def test_main_text_without_article_tag(spark, none):
    rows = [(i, f"https://news.example/{i}", page(i, f"<h2>Title {i}</h2><p>Fish &amp;\n  chips <b>{i}</b><p>End<br>of {i}."),
             "h", "t", 0) for i in range(12)]
    rows += [(90, None, None, "h", "t", 0), (91, "x", "plain", "h", "t", 0), (91, "x", "plain", "h", "t", 0)]
    got = {r.page_id: r.text for r in wrappers.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i in range(12):
        assert got[i] == f"Title {i}\nFish & chips {i}\nEnd of {i}."
    assert got[90] == "" and got[91] == "plain"
    assert wrappers.extract_main_text(none).count() == 0


def main_texts(spark, bodies):
    """The main text of made-up pages, ``bodies`` by host."""
    rows = [(i, f"http://{host}/{i}", f"<html><body>{body}</body></html>", host, "t", 0)
            for host, pages in bodies.items() for i, body in enumerate(pages)]
    found = wrappers.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    return {(r.host, r.page_id): r.text.split("\n") for r in found}


def test_unchanged_text_of_articles(spark):
    """Copies of one article beside a counter, and equal headings in different articles."""
    story = "<h2>Title</h2><p>" + "The same story. " * 20
    got = main_texts(spark, {
        "copies": [f"<div class=text>{story}</div><div>Visits {i}</div>" for i in range(8)],
        "marked": [f"<article>{story}</article><div>Visits {i}</div>" for i in range(8)],
        "heads": [f"<div class=text><p>{f'Story {i}. ' * 20}</p><h3>Sources</h3><ul><li>Book {i}</ul></div><div>Rights</div>"
                  for i in range(8)]})
    for i in range(8):
        for host in ("copies", "marked"):
            assert got[host, i][:2] == ["Title", ("The same story. " * 20).strip()]
        assert got["heads", i] == [(f"Story {i}. " * 20).strip(), "Sources", f"Book {i}"]


def test_all_parts_and_layouts(spark):
    """A lead and an end in parts of their own, and a layout that few pages have."""
    story = [f"<div class=lead>Lead {i}</div><div class=story><p>{f'Story {i}. ' * 20}</div><div class=end>End {i}</div>"
             "<div class=legal>Rights</div>" for i in range(18)]
    brief = [f"<div class=brief><p>Brief {i}</div><div class=legal>Rights</div>" for i in range(18, 20)]
    got = main_texts(spark, {"news": story + brief})
    for i in range(18):
        assert got["news", i] == [f"Lead {i}", (f"Story {i}. " * 20).strip(), f"End {i}"]
    assert got["news", 18] == ["Brief 18"] and got["news", 19] == ["Brief 19"]


def test_broken_pages(spark):
    """Very deep nesting, tags and comments without an end, and signs that begin no tag."""
    pages = {1: "<div>" * 3000 + "deep", 2: "<p>a<b " * 20_000, 3: "x < y <!-- hidden", 4: "<p>1 < 2 & 3", 5: "<" * 50_000}
    rows = [(i, f"http://h{i}.example/", html, "h", "t", 0) for i, html in pages.items()]
    got = {r.page_id: r.text for r in wrappers.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1] == "deep" and got[3] == "x < y" and got[4] == "1 < 2 & 3" and got[5] == pages[5]


def test_tree_matching_keeps_order():
    a, la = [[1, 2, 3], [], [], []], ["", "nav", "p", "div"]
    b, lb = [[1, 2], [], []], ["", "p", "div"]
    assert wrappers.matching(a, b, la, lb) == {0: 0, 2: 1, 3: 2}


def test_rules_and_trust(spark, none):
    link = '<a href="https://{}/x">l</a>'
    rows = [(1, "http://A.Example.NET/en/x?q", "", "", "", 1), (2, "http://b.net/z#f", "", "", "", 1),
            (3, "http://friend.com/", link.format("b.net") * 3, "", "", 1), (4, "http://calm.com/", "", "", "", 1),
            (5, None, None, "", "", 1), (6, "no scheme", "", "", "", 1), (7, "http://x.example.com/de/1", "", "", "", 1),
            (8, "http://b.org/fr/", "", "", "", 1), (8, "http://b.org/fr/", "", "", "", 1), (9, "http://b.net", "", "", "", 1)]
    out = host_trust.judge_urls(spark.createDataFrame(rows, SCHEMA)).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in out}
    assert len(out) == len(rows)
    assert got[1] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[2] == ("b.net", "/z", "net/", "block")
    assert got[3] == ("friend.com", "/", None, "block")  # links to a blocked host
    assert got[4][2:] == (None, "allow") and got[5] == ("", "", None, "allow") == got[6]
    assert got[7][2:] == ("example.com/de/", "block") and got[8][2:] == ("org/fr/", "allow")
    assert got[9][1:3] == ("", None)
    assert host_trust.judge_urls(none).count() == 0


def test_links_to_hosts_without_pages(spark):
    """Made-up hosts that link to a blocked host, or are linked by nobody, without its pages in the table."""
    rows = [(1, "http://friend.com/", '<a href="https://uncrawled.net/x">l</a>', "", "", 1), (2, "http://calm.com/", "", "", "", 1)]
    got = {r.host: r for r in host_trust.judge_urls(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {"friend.com", "calm.com"}
    assert got["friend.com"].verdict == "block" and got["friend.com"].distrust > 0
    assert got["calm.com"].verdict == "allow"


def test_archive_round_trip(spark, none, monkeypatch):
    monkeypatch.setattr(archives, "BLOCK_ENTRIES", 3)
    texts = ["<p>é</p>", "", None, "same", "same", "same", "x" * 200_000, "a\r\n\r\nb"]
    rows = [(i, f"http://h{i % 2}.example/p?{i % 3}", t, "", "", 0) for i, t in enumerate(texts)]
    rows += [(50, None, "same", "", "", 0), (None, "http://h0.example/", "no id", "", "", 0)]
    pages = spark.createDataFrame(rows, SCHEMA)
    folder = work_folder(spark, "test-archives")
    captures = archives.write_archives(pages, folder, "2025-01-01T00:00:00Z")
    archives.write_index(captures, folder)
    found = archives.read_records(archives.find_captures(captures, folder), folder).collect()
    assert len(found) == len(rows)
    got = {r.page_id: r for r in found}
    for i, _, t, *_ in rows:
        data = (t or "").encode()
        last = max((r[0] for r in rows if (r[2] or "") == (t or "") and r[0] is not None), default=None)
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if i == last else ("revisit", last))
        assert r.payload == (data if i == last else None)
    unknown = spark.createDataFrame([("zz)", 1)], "key string, id long")
    assert archives.find_captures(unknown, folder).count() == 0
    empty = work_folder(spark, "test-archives")
    archives.write_index(archives.write_archives(none, empty, "2025-01-01T00:00:00Z"), empty)
    assert archives.find_captures(unknown, empty).count() == 0


def test_vector_search(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 100)
    rng = np.random.default_rng(2)
    v = rng.normal(size=(1500, 12)) * rng.uniform(0.5, 2, (1500, 1))
    v[:400] = v[0]  # one vector held by many rows
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    odd = [(5000, None), (5020, [0.0] * 12), (5040, [float("nan")] * 12), (5060, [None] * 12), (None, v[1].tolist()),
           (5080, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.search_neighbours(frame, "vec_id % 20 = 0", k=10).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(v[r.query_id] @ v[r.vec_id], rel=1e-12)
    assert set(found) == set(range(0, 1500, 20)) and all(len(f) == 10 for f in found.values())
    hits = 0
    for q, f in found.items():
        s = v @ v[q]
        s[:400] = s[0]
        s[q] = -np.inf
        hits += len(set(f) & set(np.lexsort((np.arange(len(s)), -s))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)
    few = neighbours.search_neighbours(frame.where("vec_id < 3"), "vec_id = 0")
    assert [r.vec_id for r in few.collect()] == [1, 2]
    assert neighbours.search_neighbours(frame.where("vec_id > 6000"), "true").count() == 0


@pytest.mark.parametrize("longest", [1, 3])
def test_vector_search_with_many_functions(spark, monkeypatch, longest):
    """Neighbours several slots away are found, also if one vector is much longer than the others."""
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 8)
    rng = np.random.default_rng(4)
    v = rng.normal(size=(2000, 16))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    v[7] *= longest
    frame = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in neighbours.search_neighbours(frame, "vec_id % 20 = 0", k=10).collect()}
    scores = v[::20] @ v.T
    scores[np.arange(100), np.arange(0, 2000, 20)] = -np.inf
    wanted = {(20 * q, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:10]}
    assert len(got & wanted) >= 0.94 * len(wanted)


def test_vector_search_visits_near_buckets_only(spark, monkeypatch):
    """Vectors in tight groups need a small radius."""
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 8)
    rng = np.random.default_rng(5)
    v = np.repeat(rng.normal(size=(100, 16)), 20, axis=0) + rng.normal(0, 0.01, (2000, 16))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    assert neighbours.fit_hashing(frame.toDF("id", "v"), 2000, 1.0, 10).radius < np.inf
    got = neighbours.search_neighbours(frame, "vec_id % 20 = 0", k=10).collect()
    assert sum(r.query_id // 20 == r.vec_id // 20 for r in got) >= 0.94 * 1000


def test_components_of_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (100, 102), (7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {101: 100, 102: 100}


def test_names_of_inline_elements_and_heads(spark):
    """Names that sound like adverts inside sentences, and an article's own header."""
    bodies = [f"<div class='entry-header'><h1>Title {i}</h1></div><div class='text'><p>It costs <span class='share-price'>12.{i}</span>"
              f" now, see <a class='related-work'>this</a>.</p><p>{f'More {i}. ' * 20}</p></div>" for i in range(6)]
    got = main_texts(spark, {"shop": bodies})
    for i in range(6):
        assert got["shop", i] == [f"Title {i}", f"It costs 12.{i} now, see this.", (f"More {i}. " * 20).strip()]


@pytest.mark.parametrize("pages", [2, 4, 5, 9])
def test_template_text_goes_at_any_number_of_pages(spark, pages):
    """A banner and a legal line, beside articles whose class names differ on every page."""
    bodies = [f"<div class=top>Welcome</div><div class='post tag-{'x' * i}'><p>{f'Story {i}. ' * 20}</p></div><div class=legal>Rights</div>"
              for i in range(pages)]
    got = main_texts(spark, {"site": bodies})
    assert all(got["site", i] == [(f"Story {i}. " * 20).strip()] for i in range(pages))


def test_trust_equals_plain_page_rank(spark):
    """Made-up links with a host that links nowhere; trust and distrust each sum to 1."""
    links = [("a", "b", 1), ("a", "c", 3), ("b", "c", 1), ("c", "d", 2), ("e", "d", 1), ("f", "a", 1)]
    seeds = [("a", 1, 1.0), ("b", 1, 1.0), ("d", -1, 1.0)]
    got = host_trust.spread_trust(spark.createDataFrame(links, "src string, dst string, n long"),
                                  spark.createDataFrame(seeds, "host string, kind int, seed double")).collect()
    for kind, column in ((1, "trust"), (-1, "distrust")):
        ways = [(s, d, n) if kind == 1 else (d, s, n) for s, d, n in links]
        start = {h: 1 / sum(k == kind for _, k, _ in seeds) for h, k, _ in seeds if k == kind}
        score = dict(start)
        for _ in range(200):
            new = {}
            for h, v in score.items():
                total = sum(n for s, _, n in ways if s == h)
                for s, d, n in ways:
                    if s == h:
                        new[d] = new.get(d, 0) + 0.85 * v * n / total
            lost = 1 - sum(new.values())
            score = {h: new.get(h, 0) + lost * start.get(h, 0) for h in {*new, *start}}
        found = {r.host: r[column] for r in got}
        assert sum(found.values()) == pytest.approx(1)
        assert all(found.get(h, 0) == pytest.approx(v, rel=0.05) for h, v in score.items())


def test_pages_may_have_any_other_columns(spark):
    rows = [(1, "http://a.net/x", "", 5, "t")]
    got = host_trust.judge_urls(spark.createDataFrame(rows, "page_id int, url string, html string, fits int, fit string")).first()
    assert (got.fits, got.fit, got.verdict, got.rule) == (5, "t", "block", "net/")

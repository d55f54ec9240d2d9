"""Main text of web pages by wrapper induction.

The pages of a host share a template.  Their trees are aligned by simple tree
matching and folded into one tree that remembers which nodes keep the same text
on every page and which vary.  Every varying part is a slot of the main text, in
whichever layout it occurs.  Text that stays the same beside different articles,
and menus, adverts, comments and the like, belong to the template.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.dom import HEADS, NOISE_NAMES, NOISE_TAGS, is_noise, read_page
from logweave.llm.frames import load, written
from logweave.llm.host_trust import host_and_path

MERGE_GROUPS = 16
OPEN_HOSTS = 2000  # templates that a task holds before it hands them on
CONTAINERS = frozenset("html body div section center table tbody tr td article main".split())


@lru_cache(100_000)
def alike(a: str, b: str) -> bool:
    """Whether two labels have the same tag, share a name if both have any, and are both noise or both not."""
    (tag, *names), (other, *others) = (x.split() or [""] for x in (a, b))
    return a == b or (tag == other and not set(names).isdisjoint(others)
                      and all(is_noise(names, w) == is_noise(others, w) for w in (NOISE_NAMES, HEADS)))


def matching(a: Sequence[Sequence], b: Sequence[Sequence], labels_a: Sequence[str],
             labels_b: Sequence[str]) -> dict[int, int]:
    """Simple tree matching: the largest order-preserving match of labels that are alike, from the root down.

    ``a`` and ``b`` hold the children of each node.  Returns node of ``a`` -> node of ``b``.
    """
    known: dict[tuple[int, int], tuple[int, list]] = {}

    def match(x: int, y: int) -> tuple[int, list]:
        if (x, y) not in known:
            m, n = a[x], b[y]
            best = [[0] * (len(n) + 1) for _ in range(len(m) + 1)]
            for i, c in enumerate(m):
                for j, d in enumerate(n):
                    pair = best[i][j] + match(c, d)[0] if alike(labels_a[c], labels_b[d]) else 0
                    best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], pair)
            pairs, i, j = [], len(m), len(n)
            while i and j:
                if best[i][j] == best[i - 1][j]:
                    i -= 1
                elif best[i][j] == best[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    pairs.append((m[i], n[j]))
            known[x, y] = (best[-1][-1] + 1, pairs)
        return known[x, y]

    out, todo = {}, [(0, 0)]
    while todo:
        x, y = todo.pop()
        out[x] = y
        todo += match(x, y)[1]
    return out


def _children(parents: Sequence[int]) -> list[list[int]]:
    out: list[list[int]] = [[] for _ in parents]
    for i, p in enumerate(parents[1:], 1):
        out[p].append(i)
    return out


@lru_cache(1000)
def parts(nodes: tuple[tuple[str, int], ...]) -> tuple[list[bool], list[bool]]:
    """Which nodes are menus, adverts and the like, and which lie in an article or main element."""
    noise, inside = [False] * len(nodes), [False] * len(nodes)
    for x, (label, p) in enumerate(nodes[1:], 1):
        tag, *names = label.split()
        inside[x] = inside[p] or tag in ("article", "main")
        own = tag in NOISE_TAGS or is_noise(names) or (
            not inside[x] and (tag in HEADS or is_noise(names, HEADS)))
        noise[x] = noise[p] or own and tag not in ("html", "body", "article", "main")
    return noise, inside


class Template:
    """The merged tree of a host's pages.

    ``facts`` holds for each node its pages, the checksum of its text, whether
    that text varies, its characters, the checksum of the longest text on its
    pages, and whether that varies.  Copies of one article share the longest text,
    so what stays the same on them is not taken for template.
    """

    def __init__(self) -> None:
        self.labels, self.parents, self.children = [""], [-1], [[]]
        self.facts: list[list] = [[0, 0, False, 0, 0, False]]
        self._seen: dict[tuple, list[int]] = {}

    def align(self, nodes: tuple[tuple[str, int], ...], grow: bool = True) -> list[int]:
        """The template's node for each node of a page (-1: none), which are added if ``grow``."""
        if nodes not in self._seen:
            labels, parents = zip(*nodes)
            found = matching(_children(parents), self.children, labels, self.labels)
            places = [found.get(i, -1) for i in range(len(nodes))]
            after: dict[int, int] = {}
            for i in range(1, len(nodes)):
                parent = places[parents[i]]
                if places[i] < 0 and grow:
                    places[i] = len(self.labels)
                    self.labels.append(labels[i])
                    self.parents.append(parent)
                    self.children.append([])
                    self.facts.append([0, 0, False, 0, 0, False])
                    self.children[parent].insert(after.get(parent, 0), places[i])
                if places[i] >= 0:
                    after[parent] = self.children[parent].index(places[i]) + 1
            if len(self._seen) > 1000:
                self._seen.clear()
            self._seen[nodes] = places
        return self._seen[nodes]

    def add(self, nodes: tuple[tuple[str, int], ...], facts: Sequence[Sequence]) -> None:
        """Fold in a page or another template."""
        for place, (pages, print_, varies, chars, longest, others) in zip(self.align(nodes), facts):
            own = self.facts[place]
            own[2] = own[2] or varies or (own[0] > 0 and own[1] != print_)
            own[5] = own[5] or others or (own[0] > 0 and own[4] != longest)
            own[0], own[1], own[3], own[4] = own[0] + pages, print_, own[3] + chars, longest

    def dump(self) -> str:
        """The tree in page order as JSON."""
        order, todo = [], [0]
        while todo:
            order.append(x := todo.pop())
            todo += reversed(self.children[x])
        new = {x: i for i, x in enumerate(order)}
        return json.dumps([[self.labels[x], new.get(self.parents[x], -1), *self.facts[x]] for x in order])

    @classmethod
    def load(cls, data: str) -> Template:
        out = cls()
        rows = json.loads(data)
        out.labels, out.parents = [r[0] for r in rows], [r[1] for r in rows]
        out.children, out.facts = _children(out.parents), [r[2:] for r in rows]
        return out

    def slots(self) -> list[bool]:
        """Which nodes hold main text."""
        n = len(self.labels)
        tags = [(label.split() or [""])[0] for label in self.labels]
        noise, inside = parts(tuple(zip(self.labels, self.parents)))
        # An element is content if text of its own, paragraphs and lists included, is most of what varies in it.
        near = [f[3] if f[2] and not noise[x] else 0 for x, f in enumerate(self.facts)]
        below = near[:]
        for x in range(n - 1, 0, -1):
            below[self.parents[x]] += below[x]
            if tags[x] not in CONTAINERS:
                near[self.parents[x]] += near[x]
        prose = [2 * a > b for a, b in zip(near, below)]
        content = inside[:]
        for x in range(1, n):
            p = self.parents[x]
            content[x] |= content[p] or prose[x] and tags[x] not in ("html", "body") or (
                prose[p] and tags[x] not in CONTAINERS)
        fixed = [f[0] > 1 and not f[2] and f[5] and not c for f, c in zip(self.facts, content)]
        return [not a and not b for a, b in zip(noise, fixed)]


def _page_facts(nodes: tuple, blocks: list[tuple[int, str]]) -> list[list]:
    texts: dict[int, list[str]] = defaultdict(list)
    for node, text in blocks:
        texts[node].append(text)
    own = {i: (zlib.crc32("\n".join(t).encode("utf-8", "replace")), sum(map(len, t))) for i, t in texts.items()}
    noise, _ = parts(nodes)
    longest = max((own[i] for i in own if not noise[i]), key=lambda o: o[1], default=(0, 0))[0]
    return [[1, own[i][0], False, own[i][1], longest, False] if i in own else [1, 0, False, 0, longest, False]
            for i in range(len(nodes))]


def _dumped(found: dict[str, Template]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()),
                                       pa.array([t.dump() for t in found.values()], pa.string())], ["host", "tree"])


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One template for each host among the pages of a task."""
    found: dict[str, Template] = defaultdict(Template)
    for b in batches:
        for host, page in zip(b.column(0).to_pylist(), b.column(1)):
            nodes, blocks = read_page(page.as_py() or "")
            found[host].add(nodes, _page_facts(nodes, blocks))
            if len(found) > OPEN_HOSTS:
                yield _dumped(found)
                found.clear()
    if found:
        yield _dumped(found)


def _merge(key: tuple, trees: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    whole = Template()
    for b in trees:
        for data in b.column("tree").to_pylist():
            t = Template.load(data)
            whole.add(tuple(zip(t.labels, t.parents)), t.facts)
    yield _dumped({key[0].as_py(): whole})


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's blocks in the slots of its host's template."""
    known: dict[str, tuple[Template, list[bool]]] = {}
    for b in batches:
        out = []
        for page, tree in zip(b.column("page"), b.column("tree").to_pylist()):
            if tree not in known:
                if len(known) > OPEN_HOSTS:
                    known.clear()
                t = Template.load(tree)
                known[tree] = t, t.slots()
            template, slots = known[tree]
            nodes, blocks = read_page(page.as_py() or "")
            places = template.align(nodes, grow=False)
            out.append("\n".join(text for node, text in blocks if places[node] >= 0 and slots[places[node]]))
        yield pa.RecordBatch.from_arrays([b.column("row"), pa.array(out, pa.string())], ["row", "text"])


def learn_templates(pages: DataFrame) -> DataFrame:
    """``host``, ``tree``: the template of each host from all of its ``pages`` (host, page).

    Tasks fold their own pages first, so only small trees are shuffled, and a
    busy host's trees are merged in groups before they meet.
    """
    trees = pages.select("host", "page").mapInArrow(_learn, "host string, tree string")
    grouped = trees.withColumn("part", F.pmod(F.xxhash64("tree"), F.lit(MERGE_GROUPS)))
    merged = grouped.groupBy("host", "part").applyInArrow(_merge, "host string, tree string")
    return merged.groupBy("host").applyInArrow(_merge, "host string, tree string")


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Every row of ``pages`` with ``text``, the article's blocks one to a line.

    A NULL page is empty and gives an empty text.  Pages without a host share one
    template.  An input column named ``text`` is replaced; an empty table stays empty.
    """
    pages = pages.drop("text")
    host, _ = host_and_path(F.coalesce(F.col(url_col), F.lit("")))
    source = pages.select(F.struct(*(F.col(c) for c in pages.columns if c != html_col)).alias("row"),
                          host.alias("host"), F.col(html_col).alias("page"))
    trees = written(learn_templates(source), "templates")
    kind = source.schema["row"].dataType.simpleString()
    return (source.join(trees, "host").select("row", "page", "tree")
            .mapInArrow(_extract, f"row {kind}, text string").select("row.*", "text"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = load(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))

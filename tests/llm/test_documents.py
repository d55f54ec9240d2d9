"""Document operators against plain Python on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from logweave.llm import exact_copies, mixing, near_copies, packing, quality, sharding
from tests.helpers import plan_text

SCHEMA = "doc_id long, text string, source string, lang string, n_chars int, size string, kept int, score string, node int"


def _words(rng, n):
    return " ".join(rng.choice(["alpha", "beta", "gamma", "delta", "eta", "theta", "iota", "mu"]) + str(rng.randrange(40))
                    for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts with NULLs, repeats, case changes, a long text and one hot text."""
    rng = random.Random(5)
    base = [_words(rng, 120) for _ in range(30)]
    texts = base + [b.upper() for b in base[:5]] + [base[0]] * 60 + [None, "", "É", "é", _words(rng, 30_000), "one", "One"]
    for b in base[5:15]:
        w = b.split()
        w[rng.randrange(len(w))] = "changed"
        texts.append(" ".join(w))
    out = [(i, t, f"s{i % 3}" if i % 7 else None, "en", len(t or ""), "x", 9, "y", 1) for i, t in enumerate(texts)]
    return out + [out[3], (None, "no id", "s1", None, None, "x", 9, "y", 1), (None, "no id", "s1", None, None, "x", 9, "y", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _plain_lower(t):
    return re.sub("[A-Z]", lambda m: m[0].lower(), t or "")


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_exact_groups(docs, rows, none, keep):
    groups = defaultdict(list)
    for r in rows:
        groups[_plain_lower(r[1])].append(r[0])
    pick = max if keep == "largest" else min
    got = exact_copies.exact_groups(docs, keep=keep, ranges=8).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = groups[_plain_lower(r.text)]
        assert r.group_size == len(ids)
        assert r.keep_id == pick((i for i in ids if i is not None), default=None)
        assert r.text_sha256 == hashlib.sha256(_plain_lower(r.text).encode()).hexdigest()
    assert Counter(_plain_lower(r.text) for r in got if r.kept) == Counter(groups.keys())
    assert exact_copies.exact_groups(none).count() == 0
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def _grams(t):
    w = re.findall(r"\w+", (t or "").lower())
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def test_near_groups(docs, rows, none):
    sets = [_grams(r[1]) for r in rows]
    links = [0] * len(rows)
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = near_copies.near_groups(docs).collect()
    assert Counter((r.doc_id, r.links) for r in got) == Counter((r[0], n) for r, n in zip(rows, links))
    classes = defaultdict(set)
    for r in got:
        classes[r.class_id].add(r.doc_id)
    wanted = defaultdict(set)
    for r, g in zip(rows, group):
        wanted[g].add(r[0])
    assert {frozenset(c) for c in classes.values()} == {frozenset(c) for c in wanted.values()}
    assert near_copies.near_groups(none).count() == 0
    assert near_copies.drop_near_copies(docs).columns == docs.columns


def test_near_groups_of_rows_without_id(spark):
    """Copies without an id are linked like others, and a class is named after its smallest id."""
    words = _words(random.Random(8), 120)
    other = _words(random.Random(9), 120)
    rows = [(None, words), (4, words), (3, words + " more"), (None, words + " again"), (None, other), (None, other + " end")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r.doc_id, r.class_id, r.links, r.kept) for r in near_copies.near_groups(frame).collect())
    assert got == Counter([(None, 3, 3, False), (4, 3, 3, False), (3, 3, 3, True), (None, 3, 3, False),
                           (None, None, 1, True), (None, None, 1, False)])
    assert near_copies.drop_near_copies(frame).count() == 2


def test_large_groups_meet_part_by_part(docs, monkeypatch):
    whole = sorted(near_copies.near_groups(docs).collect(), key=str)
    monkeypatch.setattr(near_copies, "GROUP", 3)
    assert sorted(near_copies.near_groups(docs).collect(), key=str) == whole


def test_mix_meets_targets(docs, rows, none):
    got = mixing.mix_sources(docs).collect()
    size = Counter()
    for r in rows:
        size[r[2]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    order = sorted(s for s in size if s is not None) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), sum(size.values())
    while free:  # fill up and give the excess to the others
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 3 * size[s]}
        if not over:
            target |= share
            break
        target |= {s: 3 * size[s] for s in over}
        left, free = left - sum(3 * size[s] for s in over), free - over
    taken = Counter()
    for r in got:
        assert r.source_size == size[r.source] and r.taken == r.copies * r.size <= 3 * r.size
        assert r.target == pytest.approx(target[r.source])
        taken[r.source] += r.taken
    largest = max(r.size for r in got)
    assert all(abs(taken[s] - target[s]) <= largest / 2 + 1 for s in order)
    assert sorted(got, key=str) == sorted(mixing.mix_sources(docs).collect(), key=str)
    assert mixing.mix_sources(none).count() == 0
    assert mixing.mixed(docs).count() == sum(r.copies for r in got)


def test_shards_are_even(spark, docs, none):
    texts = spark.range(5000).selectExpr("id as doc_id", "repeat('ab', int(id % 50)) as text",
                                         "if(id % 3 = 0, 'hot', string(id % 40)) as source", "'en' as lang",
                                         "int(2 * (id % 50)) as n_chars")
    placed = sharding.kd_shards(texts, 6)
    sizes = [r[0] for r in placed.groupBy("shard").sum("size").select("sum(size)").collect()]
    assert len(sizes) == 6 and max(sizes) - min(sizes) < 0.02 * max(sizes)
    numbered = sharding.number_rows(placed, "shard", [placed["doc_id"]], "slot", 6).collect()
    slots = defaultdict(list)
    for r in numbered:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.kd_shards(docs, 4).count() == docs.count()
    assert sharding.kd_shards(none, 4).count() == 0


def test_shards_are_numbered_without_their_texts(spark, docs, tmp_dir):
    docs.write.parquet(tmp_dir + "/documents.parquet")
    placed = sharding.document_shards(spark, tmp_dir, 4)
    plan = plan_text(placed)
    assert "text_crc32#" in plan and "text#" not in plan
    slots = defaultdict(list)
    for r in placed.collect():
        slots[r.shard].append(r.slot)
    assert len(slots) == 4 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(map(len, slots.values())) == docs.count()  # repeated rows and rows without id or text too


def test_bytes_are_binned_without_a_filter(spark):
    rows = spark.createDataFrame([(i, [i / 100, 0.5]) for i in range(100)], "size long, place array<double>")
    halves = sharding._descend(rows, "node", "place", [sharding.Level([0], [0.5])])
    binned = sharding._binned(halves, [0, 0], [0.0, 0.6], [0.25, 0.8])
    assert "Filter" not in plan_text(binned)
    found = defaultdict(int)
    for r in binned.collect():
        found[r.node, r.bin is not None] += r.bytes
        assert r.bin is None or 0 <= r.bin < sharding.BINS
    assert found == {(0, True): sum(range(25)), (0, False): sum(range(25, 50)),
                     (1, True): sum(range(60, 80)), (1, False): sum([*range(50, 60), *range(80, 100)])}


def test_packing_round_trip(docs, rows, none):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    got = packing.pack_documents(docs, folder).collect()
    places = defaultdict(list)
    texts = defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
        if r.doc_id not in (None, 3):
            texts[r.doc_id].append((r.piece, np.frombuffer(r.ids, "<u4").tolist()))
    for p in places.values():
        assert [o for o, _ in sorted(p)] == [sum(n for _, n in sorted(p)[:i]) for i in range(len(p))]
        assert sum(n for _, n in p) <= 1024
    for r in rows:
        if r[0] in texts:
            ids = sum((x for _, x in sorted(texts[r[0]])), [])
            assert ids == exact.encode(r[1] or "", add_special_tokens=False).ids + [2]
    assert len(places) <= 1.05 * sum(r.length for r in got) / 1024  # most repeats of the hot text leave a small gap
    assert packing.pack_documents(none, folder).count() == 0


@pytest.mark.parametrize("text", ["", " a", "a  b", "a\n b", "a \nb", "it 's\t ok ", "é ü  ", "a b c", "\n \n x",
                                  "a <|endoftext|> b", "<|endoftext|>", "<|endoftext|", "a" + " " * 2_000_000 + "b"],
                         ids=range(13))
def test_ids_equal_those_of_the_tokenizer_file(text):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    got = np.frombuffer(packing.text_encoder(folder)(text), "<u4").tolist()
    assert got == exact.encode(text, add_special_tokens=False).ids


def test_best_fit_is_tight():
    rng = random.Random(1)
    counts = Counter(rng.randrange(1, 1025) for _ in range(20_000))
    runs, sequences = packing.best_fit(counts, 1024)
    total = sum(n * c for n, c in counts.items())
    halves = sum(c for n, c in counts.items() if n > 512)
    assert max(halves, total / 1024) <= sequences <= 1.02 * max(halves, total / 1024)


def test_quality_network_learns(spark, docs, none):
    """Made-up good texts are words, bad ones are symbols."""
    rng = random.Random(3)
    texts = spark.createDataFrame([(i, _words(rng, 60) if i % 2 else "*#!? " * rng.randrange(3, 90)) for i in range(400)],
                                  "doc_id long, text string")
    labels = texts.selectExpr("doc_id", "int(doc_id % 2) as quality")
    model = quality.fit_quality(texts, labels)
    scored = quality.score_quality(texts, model).where(quality.held_out(texts["doc_id"])).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scored]) > 0.95
    odd = quality.score_quality(docs, model).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert quality.keep_good(docs, labels).columns == docs.columns
    assert quality.score_quality(none, model).count() == 0
    assert quality.fit_quality(none, labels) is None


def test_chunks_cover_every_byte():
    for n in (0, 1, 3, 4, 255, 256, 257, 1000):
        data = bytes(range(1, 251)) * 4
        c = quality.chunks(data[:n])
        seen = {bytes(w) for row in c for w in np.lib.stride_tricks.sliding_window_view(row, quality.WIDTH)}
        assert all(data[i:i + 4] in seen for i in range(n - 3))


def test_input_columns_pass_unchanged(spark):
    """Made-up documents with columns named like those that the operators add."""
    schema = "doc_id long, text string, source string, kept string, size string, copies string, label string, score string, `a.b` int"
    rows = [(i, f"text {i // 2} " + "good words " * 30, "s", "k", "z", "c", "l", "p", i) for i in range(40)]
    docs = spark.createDataFrame(rows, schema)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    for out in (exact_copies.drop_exact_copies(docs), mixing.mixed(docs), quality.keep_good(docs, labels)):
        assert out.schema.names == docs.schema.names
        assert {tuple(r) for r in out.collect()} <= set(rows)
    assert exact_copies.drop_exact_copies(docs).count() == 20 and mixing.mixed(docs).count() >= 20

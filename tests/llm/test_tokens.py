"""Token operators and importance resampling against plain Python, on small rows made up for the tests."""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from logweave.llm import byte_pairs, frames, importance, token_alignment

SCHEMA = "doc_id long, text string, id int, score string, rank int, word string, row int"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def rows():
    """Invented texts: NULL, empty, odd signs, white space of all kinds, long words, repeats and a long text."""
    rng = random.Random(3)
    syllables = ["tion", "ing", "ver", "ö", "é", "th", "qu", "a", "ee", "12", "ß", "ñ"]
    words = ["".join(rng.choice(syllables) for _ in range(rng.randrange(1, 6))) for _ in range(400)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 90))) for _ in range(60)]
    texts += [None, "", " ", "  two  spaces ", "tab\tand\nline\r\n\n end\n", "▁ block", "it's I'LL we'd", "<|endoftext|> </s> <0x41>",
              "你好，世界。这是一个很长的句子没有空格", "\u0001\u0000x\u007f", "\U0001F469‍\U0001F680 \U0002EBF1ࡰa", "a b c　 d",
              "x" * 3000, "=" * 700 + " 1234567", "THE THE the. The", texts[0], texts[0], " ".join(rng.choice(words) for _ in range(30_000))]
    out = [(i, t, 7, "s", 5, "w", 3) for i, t in enumerate(texts)]
    return out + [out[4], (None, "no id here", 7, "s", 5, "w", 3)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _tiktoken(folder):
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("known_words", [1 << 19, 0])
def test_texts_encode_and_decode(docs, rows, none, folder, monkeypatch, known_words):
    monkeypatch.setattr(byte_pairs, "KNOWN_WORDS", known_words)
    bpe = _tiktoken(folder)
    got = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, folder), folder).collect()
    expected = Counter((r[0], tuple(bpe.encode_ordinary(r[1] or "")), (r[1] or "").encode()) for r in rows)
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in got) == expected
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(none, folder), folder).count() == 0


def test_words_of_many_texts_are_cut_at_once(rows):
    texts = [r[1] for r in rows] + ["end ", "a_b, 'c' d.", " x", None, "“é” — ü…", "１,２ 。你"]
    signs = byte_pairs.SIGNS
    cut = re.compile(rf"(?<=\S)(?= \S)|(?<=[^\W_])(?=['{signs}])|(?<=[{signs}])(?=[^\W_])")
    for some in (texts, texts[3:5], texts[:0], [None, ""]):
        pieces, ends = byte_pairs._pieces(pa.array(some, pa.string()))
        pieces = pieces.to_pylist()
        assert [pieces[i:j] for i, j in zip(ends, ends[1:])] == [cut.split(t) if t else [] for t in some]


def _plain_alignment(folder, text):
    """Groups and links by comparing the byte ranges of all tokens."""
    import sentencepiece
    from tokenizers import Tokenizer

    byte_level = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    spell = {i: t for t, i in byte_pairs.read_ranks(folder).items()}

    def piece(i):
        p = pieces.id_to_piece(i)
        return bytes.fromhex(p[3:5]) if pieces.is_byte(i) else p.replace("▁", " ").encode()

    if not text:
        return [], []
    tokens = []
    for ids, of in ((byte_level.encode(" " + text, add_special_tokens=False).ids, spell.get), (pieces.encode(text), piece)):
        if b"".join(map(of, ids)) != (" " + text).encode():
            return [], []
        at, side = 0, []
        for i in ids:
            side.append((i, at, at + len(of(i))))
            at = side[-1][2]
        tokens.append(side)
    a, b = tokens
    cuts = sorted({t[2] for t in a} & {t[2] for t in b})
    groups, start = [], 0
    for cut in cuts:
        groups.append([[i for i, s, e in side if start <= s and e <= cut] for side in tokens])
        start = cut
    return groups, [(i, j) for i, s, e in a for j, s2, e2 in b if s < e2 and s2 < e]


@pytest.mark.parametrize("hot_pairs", [1 << 19, 40, 0])
def test_alignment(docs, rows, none, folder, monkeypatch, hot_pairs):
    monkeypatch.setattr(token_alignment, "HOT_PAIRS", hot_pairs)
    monkeypatch.setattr(token_alignment, "SLICE_PAIRS", 500)
    short = [r for r in rows if len(r[1] or "") < 5000]
    found = {r[1]: _plain_alignment(folder, r[1]) for r in short}
    counts = Counter(pair for r in short for pair in set(found[r[1]][1]))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    expected = []
    for r in short:
        groups, links = found[r[1]]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        expected.append((r[0], sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                         sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links),
                         hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    aligned = token_alignment.aligned_tokens(docs.where("text is null or length(text) < 5000"), folder)
    got = token_alignment.alignment_summary(aligned, token_alignment.pair_counts(aligned), folder)
    assert Counter(map(tuple, got.collect())) == Counter(expected)
    nothing = token_alignment.aligned_tokens(none, folder)
    assert token_alignment.alignment_summary(nothing, token_alignment.pair_counts(nothing), folder).count() == 0


def test_alignment_of_pieces_equals_that_of_the_whole(docs, rows, folder):
    both = token_alignment.Tokenizers(folder)
    text = max((r[1] or "" for r in rows), key=len)
    whole, = token_alignment.links(both, [" " + text])
    found = token_alignment.aligned_tokens(docs.where("length(text) > 5000"), folder).select("links").first()
    assert bytes(found.links) == whole


def _runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("slice_bytes", [1 << 20, 50])
def test_importance(spark, docs, rows, none, monkeypatch, slice_bytes):
    monkeypatch.setattr(importance, "SLICE_BYTES", slice_bytes)
    target = [(rows[1][1],), (None,), ("Ing ing quee",)]
    bucket = lambda run: zlib.crc32(run.encode()) % 10000
    source, wanted = (Counter(bucket(x) for r in texts for x in _runs(r)[1])
                      for texts in ([r[1] for r in rows], [t[0] for t in target]))
    s_all, t_all = sum(source.values()), sum(wanted.values())
    expected = []
    for r in rows:
        n, runs = _runs(r[1])
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((source[b] + 1) * (t_all + 10000))))
                     for b in map(bucket, runs))
        h = int(hashlib.sha256(f"42:{'' if r[0] is None else r[0]}".encode()).hexdigest()[:8], 16)
        expected.append([r[0], n, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    order = sorted((e for e in expected if e[1] >= 20), key=lambda e: (-e[4], e[0] is not None, e[0] or 0))
    drawn = len(order) // 4
    ranks = {tuple(e): [] for e in order}
    for i, e in enumerate(order):
        ranks[tuple(e)].append(i + 1 if i < drawn else None)
    target = spark.createDataFrame(target, "text string")
    got = importance.importance_ranks(docs, target, share=0.25)
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == Counter(
        (*e, ranks[tuple(e)].pop() if e[1] >= 20 else None) for e in expected)
    like = importance.draw_like(docs, target, share=0.25)
    assert like.columns == docs.columns and drawn <= like.count() <= drawn + 2
    assert importance.importance_ranks(none, target).count() == 0
    assert importance.importance_ranks(docs, none).where("rank is not null").count() == sum(e[1] >= 20 for e in expected) // 20


def test_most_frequent(spark):
    counts = spark.createDataFrame([(i, n) for i, n in enumerate([1] * 50 + [3] * 9 + [400, 500])], "k int, n long")
    sizes = [frames.most_frequent(counts, "n", limit).count() for limit in (0, 1, 2, 10, 11, 60, 61)]
    assert sizes == [0, 1, 2, 2, 11, 11, 61]


def test_texts_are_encoded_some_megabytes_at_a_time(monkeypatch, folder):
    """However many texts a batch holds, only a few of them are in work at once."""
    monkeypatch.setattr(byte_pairs, "SLICE_BYTES", 100)
    texts = ["word%d, " % i * 5 for i in range(50)] + [None, "x" * 500, ""]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
    few = list(byte_pairs._few([batch]))
    assert [(i, t) for ids, part in few for i, t in zip(ids.to_pylist(), part.to_pylist())] == list(enumerate(texts))
    assert max(len(part) for _, part in few) <= 4
    ranks = byte_pairs.read_ranks(folder)
    words = ["straightforward", "", "é", "x" * 300, "ab"]
    expected = [sorted({ranks[w[i:j]] for i in range(len(w)) for j in range(i + 2, len(w) + 1) if w[i:j] in ranks})
                for w in map(str.encode, words)]
    assert byte_pairs.Parts(ranks)(pa.array(words)).to_pylist() == expected


def test_words_stay_with_their_texts_in_batches_of_any_size(spark, folder, monkeypatch):
    monkeypatch.setattr(byte_pairs, "KNOWN_WORDS", 0)
    texts = [f"made up {'abcdefghij'[i % 10] * (i % 7)}q{i} text" for i in range(40)]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
        got = {r.doc_id: r.ids for r in byte_pairs.encode_texts(docs, folder).collect()}
    finally:
        spark.conf.set(size, before)
    bpe = _tiktoken(folder)
    assert got == {i: bpe.encode_ordinary(t) for i, t in enumerate(texts)}

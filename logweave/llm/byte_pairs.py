"""Byte-level BPE with Spark expressions.

The same words come back all the time, so only distinct words are encoded.  The parts of
a word that are tokens are looked up for many words at once; Spark then folds the merges
of these tokens over the word's bytes in the order of their ranks.  While that happens,
every token is one character, so a merge is a plain text replacement.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.frames import joined, load, most_frequent, written

BYTE_RANKS = "byte_bpe_50k.tiktoken"
# Letters and numbers of Unicode 14 to 16, which older Java versions do not know, as ranges of code points.
NEW_LETTERS = """
870-887 889-88E 8B5 8C8-8C9 C5D CDD 170D 171F 1B4C 1C89-1C8A 2C2F 2C5F 9FFD-9FFF A7C0-A7C1 A7CB-A7CD A7D0-A7D1 A7D3
A7D5-A7DC A7F2-A7F4 10570-1057A 1057C-1058A 1058C-10592 10594-10595 10597-105A1 105A3-105B1 105B3-105B9 105BB-105BC
105C0-105F3 10780-10785 10787-107B0 107B2-107BA 10D4A-10D65 10D6F-10D85 10EC2-10EC4 10F70-10F81 11071-11072 11075
1123F-11240 11380-11389 1138B 1138E 11390-113B5 113B7 113D1 113D3 11740-11746 11AB0-11ABF 11BC0-11BE0 11F02 11F04-11F10
11F12-11F33 12F90-12FF0 1342F 13441-13446 13460-143FA 16100-1611D 16A70-16ABE 16D40-16D6C 18CFF 1AFF0-1AFF3 1AFF5-1AFFB
1AFFD-1AFFE 1B11F-1B122 1B132 1B155 1DF00-1DF1E 1DF25-1DF2A 1E030-1E06D 1E290-1E2AD 1E4D0-1E4EB 1E5D0-1E5ED 1E5F0
1E7E0-1E7E6 1E7E8-1E7EB 1E7ED-1E7EE 1E7F0-1E7FE 2A6DE-2A6DF 2B735-2B739 2EBF0-2EE5D 31350-323AF
"""
NEW_NUMBERS = """
10D40-10D49 116D0-116E3 11BF0-11BF9 11F50-11F59 16130-16139 16AC0-16AC9 16D70-16D79 1CCF0-1CCF9 1D2C0-1D2D3 1E4F0-1E4F9
1E5F1-1E5FA
"""


def _class(name: str, ranges: str) -> str:
    return rf"\p{{{name}}}" + "".join("-".join(rf"\x{{{x}}}" for x in r.split("-")) for r in ranges.split())


LETTER, NUMBER = _class("L", NEW_LETTERS), _class("N", NEW_NUMBERS)
# The split rule that belongs to this vocabulary: (?U) makes \s all white space of Unicode.
PRETOKENS = (rf"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^\s{LETTER}{NUMBER}]+"
             r"|\s+(?!\S)|\s+")
# Common words that the split rule leaves whole, told apart without its long lists of characters.
WHOLE = r"^ ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+\z"
# The split rule always cuts between letters or numbers and these signs; an apostrophe may belong to what follows.
SIGNS = r"!-&(-/:-@\[-`{-~\u2010-\u2027\u3001-\u3003\uFF01-\uFF0F"
SIGN = re.compile(f"[{SIGNS}]")
SPACE, WHITE, WORD, BEFORE_WORD, AFTER_WORD = (1 << i for i in range(5))
CLASSED = 0x32400  # no letters, numbers, signs or white space from here on
TOKEN_CHAR = 0x10000  # the character of token 0
KNOWN_WORDS, KNOWN_BYTES = 1 << 19, 32
SLICE_WORDS = 1 << 20
SLICE_BYTES = 1 << 22


def read_ranks(tokenizer_dir: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also the token ids."""
    with open(os.path.join(tokenizer_dir, BYTE_RANKS), "rb") as f:
        return {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}


def _halves(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The two tokens whose merge makes ``token``."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        at = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks)))
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


def _slices(values: pa.Array) -> Iterator[pa.Array]:
    """Parts of a text or binary array with about ``SLICE_BYTES`` bytes each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(sizes // SLICE_BYTES)) + 1).tolist(), len(values)]
    return (values[i:j] for i, j in zip(cuts, cuts[1:]))


class Parts:
    """Finds the tokens of two or more bytes inside words, with a tree of the tokens' beginnings."""

    def __init__(self, ranks: dict[bytes, int]):
        nodes = {bytes([i]): i for i in range(256)}
        edges: dict[int, int] = {}
        for token in ranks:
            for n in range(2, len(token) + 1):
                node = nodes.setdefault(token[:n], len(nodes))
                edges[nodes[token[:n - 1]] << 8 | token[n - 1]] = node
        self.edges = np.array(sorted(edges), np.int64)
        self.ends = np.array([edges[e] for e in self.edges.tolist()], np.int64)
        self.ranks = np.array([ranks.get(beginning, -1) for beginning in nodes], np.int64)

    def _slice(self, words: pa.Array) -> pa.ListArray:
        sizes = pc.binary_length(words).to_numpy()
        data = np.frombuffer(joined(words, np.arange(len(words))), np.uint8)
        owner, stop = np.repeat(np.arange(len(words)), sizes), np.repeat(np.cumsum(sizes), sizes)
        at, node, size = np.arange(len(data)), data.astype(np.int64), 1
        edges, found = pa.array(self.edges), [np.empty(0, np.int64)]
        while len(at):  # every place where a token may begin, one byte longer each time
            longer = at + size < stop[at]
            at, node = at[longer], node[longer]
            place = pc.fill_null(pc.index_in(pa.array(node << 8 | data[at + size]), edges), -1).to_numpy()
            known = place >= 0
            at, node, size = at[known], self.ends[place[known]], size + 1
            rank = self.ranks[node]
            found.append((owner[at] << 32 | rank)[rank >= 0])
        both = np.sort(np.concatenate(found))
        both = both[np.diff(both, prepend=-1) > 0]
        ends = np.searchsorted(both, np.arange(len(words) + 1) << 32)
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(both.astype(np.int32)))

    def __call__(self, words: pa.Array) -> pa.Array:
        """The ranks of each word's parts, in order and each once."""
        return pa.concat_arrays([self._slice(x) for x in _slices(words.cast(pa.large_binary()))])


def encode_words(text: Column, parts: Column, ranks: dict[bytes, int]) -> Column:
    """The tokens of a short text, each as the character ``TOKEN_CHAR`` plus its id.

    ``parts`` are the ranks of all tokens of two or more bytes in the text, in order.
    """
    def char(token: bytes) -> str:
        return chr(TOKEN_CHAR + ranks[token])

    def by_rank(values: list[str]) -> Column:
        return F.from_json(F.lit(json.dumps(values, ensure_ascii=False)), "array<string>")

    tokens = sorted(ranks, key=ranks.__getitem__)
    pairs, merged = by_rank(["".join(map(char, _halves(t, ranks))) for t in tokens]), by_rank(list(map(char, tokens)))
    every = bytes(range(256))
    singles = "".join(char(every[i:i + 1]) for i in every)

    def spell(word: Column) -> Column:  # one character for each byte
        return F.translate(F.decode(word.cast("binary"), "ISO-8859-1"), every.decode("latin-1"), singles)

    # A space, which is no token's character, keeps words apart.
    words = F.when(text.rlike(WHOLE), spell(text)).otherwise(
        F.array_join(F.transform(F.regexp_extract_all(text, F.lit(PRETOKENS), F.lit(0)), spell), " "))
    return F.replace(F.aggregate(parts, words, lambda done, rank: F.replace(
        done, F.get(pairs, rank), F.get(merged, rank))), F.lit(" "), F.lit(""))


def _token_lists(tokens: pa.Array) -> pa.LargeListArray:
    """Token ids of encoded words."""
    tokens = tokens.cast(pa.large_binary())
    ends = np.cumsum(np.concatenate([[0], pc.binary_length(tokens).to_numpy()])) // 4  # such characters take four bytes
    text = bytes(joined(tokens, np.arange(len(tokens)))).decode()
    ids = np.frombuffer(text.encode("utf-32-le"), np.int32) - TOKEN_CHAR
    return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(ids))


@cache
def _char_classes() -> np.ndarray:
    """What each code point is when texts are cut into words."""
    def classes(c: str) -> int:
        sign = bool(SIGN.match(c))
        return (SPACE * (c == " ") | WHITE * c.isspace() | WORD * c.isalnum()
                | BEFORE_WORD * sign | AFTER_WORD * (sign or c == "'"))

    return np.array([*map(classes, map(chr, range(CLASSED))), 0], np.uint8)


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of some texts, one after the other, and where each text's words end.

    Texts are cut at a single space between other characters, which begins a word, and between words and signs.
    """
    data = joined(texts.cast(pa.large_binary()), np.arange(len(texts)))
    chars = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    kind = _char_classes()[np.minimum(chars, CLASSED)]
    starts = np.zeros(len(chars) + 1, bool)
    before, after = kind[:-1], kind[1:]
    starts[1:-1] = ((before & WORD != 0) & (after & AFTER_WORD != 0)) | ((before & BEFORE_WORD != 0) & (after & WORD != 0))
    ends = np.cumsum(np.concatenate([[0], pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)]))
    starts[ends] = True
    spaces = np.flatnonzero(kind[1:-1] & SPACE) + 1
    single = ((kind[spaces - 1] | kind[spaces + 1]) & WHITE == 0) & ~starts[spaces + 1]  # after a space only texts start
    starts[spaces[single]] = True
    at = np.flatnonzero(starts)
    ends = np.searchsorted(at, ends)
    if len(chars) < len(data):  # from characters to bytes
        first = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        at = np.append(first[at[:-1]], len(data))
    return pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)), ends


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words of some texts, the word numbers of all texts, and where each text's numbers end."""
    pieces, ends = _pieces(texts)
    numbered = pieces.dictionary_encode()
    return numbered.dictionary.cast(pa.string()), numbered.indices.to_numpy(), ends


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pa.chunked_array([_pieces(x)[0] for x in _slices(batch.column(0))], pa.large_string()).value_counts()
        yield pa.RecordBatch.from_arrays([counts.field("values").cast(pa.string()), counts.field("counts")], ["word", "n"])


def _with_parts(find: object):
    def with_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), find.value(batch.column(0))], ["word", "parts"])

    return with_parts


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Ids and texts, some megabytes at a time."""
    for batch in batches:
        at = 0
        for texts in _slices(batch.column(1)):
            yield batch.column(0)[at:at + len(texts)], texts
            at += len(texts)


def _split(known: object, find: object):
    """Words without known tokens, one a row, before the documents that refer to them by number."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "word", "parts", "places"]
        words_known = known.value[0]
        for ids, texts in _few(batches):
            words, numbers, ends = _words(texts)
            place = pc.index_in(words, words_known)
            unknown = place.is_null().to_numpy(zero_copy_only=False)
            places = place.fill_null(0).to_numpy().copy()
            places[unknown] = len(words_known) + np.arange(unknown.sum())
            fresh = words.filter(pa.array(unknown))
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(fresh), ids.type), fresh, find.value(fresh), pa.nulls(len(fresh), pa.list_(pa.int32()))], names)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.nulls(len(ids), pa.string()), pa.nulls(len(ids), pa.list_(pa.int32())),
                 pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(places[numbers].astype(np.int32)))], names)

    return split


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Runs of rows that are all words or all documents: one batch can hold documents and the words of the next ones."""
    for batch in batches:
        words = batch.column("places").is_null().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(words, prepend=~words[:1], append=~words[-1:])).tolist()
        for i, j in zip(cuts, cuts[1:]):
            yield bool(words[i]), batch.slice(i, j - i)


def _assemble(known: object):
    """Token ids of the documents, from the words' tokens before them."""
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_known = _token_lists(known.value[1])
        fresh: list[pa.Array] = []
        tokens, complete = tokens_known, True
        for words, rows in _runs(batches):
            if words:
                fresh = [*([] if complete else fresh), _token_lists(rows.column("tokens"))]
                complete = False
                continue
            if not complete:
                tokens, complete, fresh = pa.concat_arrays([tokens_known, *fresh]), True, []
            places = rows.column("places")
            ends = places.offsets.to_numpy()
            at = 0
            while at < len(rows):
                upto = max(int(np.searchsorted(ends, ends[at] + SLICE_WORDS, "right")) - 1, at + 1)
                lists = tokens.take(places.values[ends[at]:ends[upto]])
                offsets = lists.offsets.to_numpy()[ends[at:upto + 1] - ends[at]]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id")[at:upto], pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), lists.values)],
                    ["id", "ids"])
                at = upto

    return assemble


def encode_texts(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the token ids (``ids``) of every text.

    Texts are encoded as they are: nothing in them stands for a special token.  The most
    frequent words are encoded once for all texts, in a table of bounded size, and every
    other word once for some megabytes of documents.  A NULL text counts as empty and has no
    tokens.  Repeated rows stay; other columns are not carried.
    """
    spark, ranks = docs.sparkSession, read_ranks(tokenizer_dir)
    find = spark.sparkContext.broadcast(Parts(ranks))
    counts = written(docs.select(text_col).mapInArrow(_count_words, "word string, n long")
                     .groupBy("word").agg(F.sum("n").alias("n")), "words")
    frequent = most_frequent(counts.where(F.octet_length("word") <= KNOWN_BYTES), "n", KNOWN_WORDS)
    frequent = frequent.select("word").mapInArrow(_with_parts(find), "word string, parts array<int>")
    tokens = encode_words(F.col("word"), F.col("parts"), ranks).alias("tokens")
    frequent = frequent.select("word", tokens).toArrow().combine_chunks()
    known = spark.sparkContext.broadcast(tuple(
        pa.concat_arrays(frequent.column(c).chunks or [pa.array([], pa.string())]) for c in ("word", "tokens")))

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(
        _split(known, find), f"id {kind}, word string, parts array<int>, places array<int>")
    rows = rows.select("id", tokens, "places")
    return rows.mapInArrow(_assemble(known), f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, tokenizer_dir: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes of its tokens, one after the other.

    No tokens, or NULL, give no bytes.
    """
    ranks = read_ranks(tokenizer_dir)
    spelled = [token.decode("latin-1") for token in sorted(ranks, key=ranks.__getitem__)]  # one character for each byte
    pieces = F.from_json(F.lit(json.dumps(spelled)), "array<string>")
    text = F.array_join(F.transform(F.col(f"`{ids_col}`"), lambda token: F.get(pieces, token)), "")
    return encoded.select("*", F.coalesce(F.encode(text, "ISO-8859-1"), F.lit(b"")).alias("decoded"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text they decode to."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    encoded = decode_ids(encode_texts(load(spark, tables_dir, "documents"), tokenizer_dir), tokenizer_dir)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

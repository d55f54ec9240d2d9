"""WARC archives of pages with a two-level capture index.

Each task writes its pages as separately compressed records.  Captures are then
sorted by reversed host and path and stored in compressed blocks; a sparse
directory keeps the first key of each block.  A lookup searches the directory,
then one block, and reads just the record's bytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.frames import load, partitions, work_folder, written
from logweave.llm.host_trust import host_and_path

BLOCK_ENTRIES = 3000
MAX_FILE_BYTES = 1 << 30
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_ID = -(1 << 63)


def url_key(url: Column) -> Column:
    """Sort key of a URL: the host's labels in reverse, then path and query (``org,example,m)/a?b``)."""
    url = F.coalesce(url, F.lit(""))
    host, _ = host_and_path(url)
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(url)
    tail = F.when(at > 0, F.regexp_extract(rest, r"^[^/?#]*([^#]*)", 1)).otherwise(rest)
    return F.regexp_replace(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), tail),
                            r"[\r\n\t]", " ")


def record(page_id: int | None, url: str, date: str, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed WARC record: the response with its payload, or a revisit without it."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = refers_to is not None
    body = http if revisit else http + payload
    head = [f"WARC/1.1\r\nWARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Target-URI: {re.sub(r'\s', '%20', url)}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}\r\n\r\n"]
    return gzip.compress("\r\n".join(head).encode("utf-8", "replace") + body + b"\r\n\r\n", 4, mtime=0)


def parse(data: bytes) -> dict:
    """A record's id, type, reference, payload (None for a revisit), and the payload's size and digest."""
    head, _, body = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = {k: fields[k][len("<urn:page:"):-1] for k in ("WARC-Record-ID", "WARC-Refers-To") if k in fields}
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload of record {fields['WARC-Record-ID']}")
    return {"page_id": int(number["WARC-Record-ID"]) if number["WARC-Record-ID"] else None,
            "payload": None if revisit else payload,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": int(number["WARC-Refers-To"]) if revisit else None}


def _writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        out, name, at = None, "", 0
        try:
            for b in batches:
                rows = []
                for key, ident, url, html, refers_to in zip(*(c for c in b.columns)):
                    if out is None or at > MAX_FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = system.open_output_stream(f"{root}/{name}", compression=None)
                    ident = ident.as_py()
                    data = record(ident, url.as_py() or "", date, (html.as_py() or "").encode("utf-8", "replace"),
                                  refers_to.as_py())
                    out.write(data)
                    rows.append((key.as_py(), NO_ID if ident is None else ident, name, at, len(data)))
                    at += len(data)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                     ["key", "id", "file", "at", "length"])
        finally:
            if out is not None:
                out.close()

    return write


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_bytes: int = 0) -> DataFrame:
    """Write one record for each page to WARC files in ``folder`` and return the captures.

    Among pages with equal payloads of at least ``min_bytes`` the one with the
    largest id is the response and the others revisit it.  NULL pages have empty
    payloads.  Files of failed tasks may remain; no capture names them.
    """
    ident = F.col(id_col).cast("long")
    source = pages.select(url_key(F.col(url_col)).alias("key"), ident.alias("id"), F.col(url_col).alias("url"),
                          F.col(html_col).alias("html"))
    payload = F.coalesce("html", F.lit(""))
    digest = F.sha2(payload, 256)
    first = written(source.where(F.octet_length(payload) >= min_bytes).groupBy(digest.alias("digest")).agg(
        F.max("id").alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "payloads")
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("response")), F.col("response"))
    return written(source.join(first, digest == F.col("digest"), "left")
                   .select("key", "id", "url", "html", refers_to.alias("refers_to"))
                   .mapInArrow(_writer(folder, date), "key string, id long, file string, at long, length long"),
                   "captures")


def write_index(captures: DataFrame, folder: str) -> None:
    """Sort ``captures`` into compressed blocks in ``folder`` and write the directory of their first keys."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        name, at, rest = f"index-{uuid.uuid4().hex}.gz", 0, []
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for b in chain(batches, [None]):
                rest += [] if b is None else list(zip(*(c.to_pylist() for c in b.columns)))
                found = []
                while len(rest) >= BLOCK_ENTRIES or b is None and rest:
                    some, rest = rest[:BLOCK_ENTRIES], rest[BLOCK_ENTRIES:]
                    data = gzip.compress("\n".join(map(json.dumps, some)).encode(), mtime=0)
                    out.write(data)
                    found.append((some[0][0], some[0][1], name, at, len(data)))
                    at += len(data)
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)],
                                                     ["key", "id", "file", "at", "length"])

    (captures.repartitionByRange(partitions(captures.sparkSession), "key", "id").sortWithinPartitions("key", "id")
     .mapInArrow(blocks, captures.schema).write.parquet(f"{folder}/directory"))


def find_captures(wanted: DataFrame, folder: str) -> DataFrame:
    """Where the captures of ``wanted`` (``key``, ``id``) lie: ``file``, ``at``, ``length``.

    Unknown keys give no row; a key captured several times under one id gives each capture once.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        directory = pq.read_table(f"{root}/directory", filesystem=system).sort_by([("key", "ascending"),
                                                                                   ("id", "ascending")])
        names, starts, lengths = (directory[c].to_pylist() for c in ("file", "at", "length"))
        firsts = list(zip(directory["key"].to_pylist(), directory["id"].to_pylist()))
        open_block, entries, keys = -1, [], []
        for b in batches:
            out = []
            for key in zip(b.column("key").to_pylist(), b.column("id").to_pylist()):
                # Equal keys may begin in the block before the first block that starts with them.
                block = max(0, bisect_left(firsts, key) - 1)
                while block < len(firsts) and firsts[block] <= key:
                    if block != open_block:
                        with system.open_input_file(f"{root}/{names[block]}") as f:
                            data = gzip.decompress(f.read_at(lengths[block], starts[block]))
                        open_block, entries = block, [json.loads(x) for x in data.decode().split("\n")]
                        keys = [(e[0], e[1]) for e in entries]
                    out += [entries[i][2:] for i in range(bisect_left(keys, key), bisect_right(keys, key))]
                    block += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["file", "at", "length"])

    return (wanted.select("key", "id").distinct()
            .repartitionByRange(partitions(wanted.sparkSession), "key", "id").sortWithinPartitions("key", "id")
            .mapInArrow(search, "file string, at long, length long"))


def read_records(places: DataFrame, folder: str) -> DataFrame:
    """The records at ``places``, read by their byte ranges in file order.

    Columns ``page_id``, ``payload`` (NULL for revisits), ``payload_bytes``,
    ``payload_digest``, ``record_type`` and ``refers_to``.
    """
    schema = pa.schema([("page_id", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for b in batches:
            for i in range(0, b.num_rows, 500):
                out = []
                for file, at, length in zip(*(c.to_pylist() for c in b.slice(i, 500).columns)):
                    if file != name:
                        if source is not None:
                            source.close()
                        name, source = file, system.open_input_file(f"{root}/{file}")
                    out.append(parse(source.read_at(length, at)))
                yield pa.RecordBatch.from_pylist(out, schema)
        if source is not None:
            source.close()

    return (places.repartitionByRange(partitions(places.sparkSession), "file", "at")
            .sortWithinPartitions("file", "at").mapInArrow(
            read, "page_id long, payload binary, payload_bytes long, payload_digest string, record_type string, "
                  "refers_to long"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, look each one up in the capture index and read its record back."""
    pages = load(spark, tables_dir, "pages")
    folder = work_folder(spark, "archives")
    write_index(write_archives(pages, folder, "2025-01-01T00:00:00Z"), folder)
    wanted = pages.select(url_key(F.col("url")).alias("key"),
                          F.coalesce(F.col("page_id").cast("long"), F.lit(NO_ID)).alias("id"))
    return read_records(find_captures(wanted, folder), folder).drop("payload")

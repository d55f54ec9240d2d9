"""List stores that jobs push result lines onto.

A list store takes batches of strings for a named list.  Tasks hand their batches
to a store client that they build from a picklable factory.  A store that can hold
batches back (``stage``) shows them only once all tasks have ended, so a task that
fails and runs again adds nothing twice.  Order is kept only within one batch.
Like ``LPUSH``, a Redis list reads newest first.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from logweave.config import register_source

BATCH = 500


class FileListStore:
    """List store backed by a shared folder: one file per pushed batch.

    Suited to tests and to clusters without a key-value store; the folder
    must be visible to every executor.
    """

    def __init__(self, root: str):
        self.root = root

    def _dir(self, key: str) -> str:
        safe = quote(key, safe="")
        return os.path.join(self.root, safe if safe.strip(".") else safe.replace(".", "%2E") or "%")

    def stage(self, key: str, values: list[str]) -> str:
        """Write a batch that readers do not see yet; returns what :meth:`publish` needs."""
        d = self._dir(key)
        os.makedirs(d, exist_ok=True)
        staged = os.path.join(d, f".{uuid.uuid4().hex}.tmp")
        with open(staged, "w", encoding="utf-8", newline="") as fh:
            for v in values:
                fh.write(v.replace("\\", "\\\\").replace("\n", "\\n").replace("\r", "\\r") + "\n")
        return staged

    def publish(self, staged: str) -> None:
        """Show a staged batch."""
        os.replace(staged, os.path.join(os.path.dirname(staged), os.path.basename(staged)[1:-len("tmp")] + "list"))

    def discard(self, staged: str) -> None:
        """Remove a staged batch."""
        os.remove(staged)

    def push(self, key: str, values: list[str]) -> None:
        if values:
            self.publish(self.stage(key, values))

    def read(self, key: str) -> list[str]:
        """All values of a list (batches in no particular order)."""
        d = self._dir(key)
        if not os.path.isdir(d):
            return []
        out = []
        for name in sorted(os.listdir(d)):
            if name.endswith(".list"):
                with open(os.path.join(d, name), encoding="utf-8", newline="") as fh:
                    out += [_unescaped(line) for line in fh.read().split("\n")[:-1]]
        return out

    @staticmethod
    def read_all(spark: SparkSession, root: str) -> DataFrame:
        """``key, value`` of all lists in a folder, read by all tasks."""
        lines = spark.read.option("lineSep", "\n").text(f"{root.rstrip('/')}/*/*.list")
        folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
        # The path of the file is itself encoded once more.
        name = F.url_decode(folder)
        key = F.when(name == "%", "").otherwise(F.url_decode(F.when(name != "%", name)))
        parts = F.split(F.col("value"), r"\\\\", -1)
        plain = F.transform(parts, lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
        return lines.select(key.alias("key"), F.array_join(plain, "\\").alias("value"))

    def close(self) -> None:
        pass


class RedisListStore:
    """List store on Redis; values are pushed with pipelined ``LPUSH``."""

    def __init__(self, host: str = "localhost", port: int = 6379, db: int = 0, **kw):
        try:
            import redis  # optional dependency
        except ImportError as exc:  # pragma: no cover - depends on the install
            raise RuntimeError("the redis package is required for RedisListStore") from exc
        self._client = redis.Redis(host=host, port=port, db=db, **kw)

    def push(self, key: str, values: list[str]) -> None:
        if values:
            pipe = self._client.pipeline(transaction=False)
            for v in values:
                pipe.lpush(key, v)
            pipe.execute()

    def close(self) -> None:
        self._client.close()


StoreFactory = Callable[[], object]


def _unescaped(line: str) -> str:
    return "\\".join(p.replace("\\n", "\n").replace("\\r", "\r") for p in line.split("\\\\"))


@dataclass
class Delivered(WriterCommitMessage):
    """The staged batches of one task."""

    staged: list


class ListWriter(DataSourceArrowWriter):
    """Tasks stage their batches; once all have ended, every batch of theirs is published."""

    def __init__(self, factory: StoreFactory):
        self.factory = factory

    def write(self, iterator: Iterator) -> Delivered:
        store = self.factory()
        put = store.stage if hasattr(store, "stage") else store.push
        pending: dict[str, list[str]] = {}
        staged = []
        try:
            for batch in iterator:
                for key, value in zip(*(column.to_pylist() for column in batch.columns)):
                    values = pending.setdefault(key, [])
                    values.append(value)
                    if len(values) >= BATCH:
                        staged.append(put(key, pending.pop(key)))
            staged += [put(key, values) for key, values in pending.items()]
        finally:
            store.close()
        return Delivered([s for s in staged if s is not None])

    def _each(self, messages: list[Delivered | None], action: str) -> None:
        store = self.factory()
        for message in messages:
            for staged in message.staged if message else ():
                getattr(store, action)(staged)
        store.close()

    def commit(self, messages: list[Delivered | None]) -> None:
        self._each(messages, "publish")

    def abort(self, messages: list[Delivered | None]) -> None:
        self._each(messages, "discard")


class ListTarget(DataSource):
    """Spark's view of a list store; the option ``factory`` holds the pickled store factory."""

    @classmethod
    def name(cls) -> str:
        return "logweave_lists"

    def schema(self) -> str:
        return "key string, value string"

    def writer(self, schema, overwrite: bool) -> ListWriter:
        return ListWriter(cloudpickle.loads(base64.b64decode(self.options["factory"])))


def deliver(rows: DataFrame, factory: StoreFactory) -> None:
    """Push each row's ``value`` onto the list named by its ``key``.

    With a store that can stage batches, every row arrives exactly once however often
    its task is run, and nothing arrives if the job fails.  Only a driver lost while
    it publishes leaves a part.  Other stores, such as Redis, get the rows of a
    repeated task again.
    """
    target = register_source(rows.sparkSession, ListTarget)
    pickled = base64.b64encode(cloudpickle.dumps(factory)).decode()
    rows.write.format(target).mode("append").option("factory", pickled).save()

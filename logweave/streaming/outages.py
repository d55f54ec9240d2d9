"""Devices that fall silent while their heartbeats stream in."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.functions.times import epoch_micros
from logweave.plans.messages import DEFAULT_TIMEOUT_SECONDS, HEARTBEAT_TOPIC
from logweave.streaming.jobs import start_batches
from logweave.streaming.sinks import UpsertLog

SEEN = "device string, at timestamp_ntz, us long"
OUTAGES = "device string, last_seen timestamp_ntz, returned timestamp_ntz"


class OutageWatch:
    """Micro-batch handler that reports each outage when the timeout passes and once more when it ends.

    The clock is the latest arrival time of any message.  After every batch the last
    heartbeat of each device and the clock are stored in ``state`` under
    ``_batch=<id>``; the next batch reads only these.  So a repeated batch starts from
    the same state and rewrites its own reports.
    """

    def __init__(self, state: str, output: str, timeout_seconds: float = DEFAULT_TIMEOUT_SECONDS):
        self.state = state
        self.reports = UpsertLog(output, ["device", "last_seen"])
        self.timeout = round(timeout_seconds * 1_000_000)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = (spark.read.schema(SEEN).parquet(posixpath.join(self.state, f"_batch={batch_id - 1}"))
                  if batch_id else spark.createDataFrame([], SEEN))
        # The row without a device is the clock.
        arrived = batch.select(
            F.when(F.col("topic") == HEARTBEAT_TOPIC, F.col("msg_key")).alias("device"),
            F.col("ingest_ts").alias("at"), epoch_micros(F.col("ingest_ts")).alias("us"))
        # No outage lies between heartbeats of one stretch as long as the timeout, so its ends are enough.
        stretch = F.floor(F.col("us") / self.timeout)
        ends = arrived.groupBy("device", stretch.alias("stretch")).agg(
            F.min(F.struct("us", "at")).alias("first"), F.max(F.struct("us", "at")).alias("last"))
        beats = before.select("device", "at", "us", F.lit(True).alias("known")).unionByName(
            ends.select("device", F.explode(F.array("first", "last")).alias("beat"))
            .select("device", "beat.at", "beat.us", F.lit(False).alias("known"))).persist()

        old_clock, clock = beats.agg(F.max(F.when(F.col("known"), F.col("us"))), F.max("us")).first()
        latest = beats.groupBy("device").agg(F.max(F.struct("us", "at")).alias("last"))
        if clock is not None:
            latest = latest.where("device is not null").unionByName(
                spark.createDataFrame([(None, (clock, None))], latest.schema))
        latest.select("device", "last.at", "last.us").write.mode("overwrite") \
            .parquet(posixpath.join(self.state, f"_batch={batch_id}"))

        order = Window.partitionBy("device").orderBy("us", F.desc("known"))
        following = beats.where("device is not null").withColumn("next", F.lead(F.struct("us", "at")).over(order))
        silent = F.coalesce("next.us", F.lit(clock)) - F.col("us") > self.timeout
        reported = F.col("next").isNull() & F.col("known") & (F.lit(old_clock) - F.col("us") > self.timeout)
        self.reports.write(following.where(silent & ~F.coalesce(reported, F.lit(False))).select(
            "device", F.col("at").alias("last_seen"), F.col("next.at").alias("returned")), batch_id)
        beats.unpersist()


def start_outage_watch(messages: DataFrame, state: str, output: str, checkpoint: str,
                       timeout_seconds: float = DEFAULT_TIMEOUT_SECONDS, trigger: dict | None = None) -> StreamingQuery:
    """Report outages of the devices in a message stream that comes in order of arrival (see :class:`OutageWatch`)."""
    return start_batches(messages.select("topic", "msg_key", "ingest_ts"),
                         OutageWatch(state, output, timeout_seconds), checkpoint, trigger)


def read_outages(spark: SparkSession, output: str) -> DataFrame:
    """One row per outage: ``device, last_seen, returned`` (NULL while it lasts)."""
    schema = spark.createDataFrame([], OUTAGES).schema
    return UpsertLog.read(spark, output, ["device", "last_seen"], schema=schema).select("device", "last_seen", "returned")

"""Streaming sources: Kafka topics, TCP sockets and folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def kafka_messages(spark: SparkSession, brokers: str, topics: list[str],
                   starting_offsets: str = "earliest") -> DataFrame:
    """Messages of the named topics, in the message-table layout.

    Columns: ``topic, kafka_partition, msg_offset, ts`` (record time),
    ``ingest_ts`` (when this job read the record), ``msg_key, value``.
    Needs the Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", brokers)
           .option("subscribe", ",".join(topics))
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("ts"),
        F.current_timestamp().cast("timestamp_ntz").alias("ingest_ts"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP socket, one ``value`` per line (testing only:
    the socket source keeps no offsets and cannot replay after a failure)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def folder_stream(spark: SparkSession, path: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in a folder, oldest first.

    ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_lines(spark: SparkSession, brokers: str, topics: list[str],
                starting_offsets: str = "earliest") -> DataFrame:
    """Raw log lines from Kafka topics: ``line`` (the message value) and
    ``seq``, a per-topic-partition arrival position (partition in the high
    bits, offset in the low 40 bits), so the line jobs can run on a stream."""
    m = kafka_messages(spark, brokers, topics, starting_offsets)
    seq = F.shiftleft(F.col("kafka_partition").cast("long"), 40) + F.col("msg_offset")
    return m.select(seq.alias("seq"), F.col("value").alias("line"), "topic", "ingest_ts")

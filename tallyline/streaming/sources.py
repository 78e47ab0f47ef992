"""Streaming sources: message exports, Kafka topics, landed text files and tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.text import decode_utf8
from tallyline.sources.messages import MESSAGE_ID, parse_topic_list

MESSAGE_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                  "timestamp timestamp, timestampType int")

# Files count however old they are: by default a stream skips files a week older than the newest one it has seen.
ANY_FILE_AGE = {"maxFileAge": "36500d"}

LOOKUP_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_lookup_tasks(spark: SparkSession, tasks: int = 32) -> Iterator[None]:
    """While file streams run inside, each batch looks its files up in at most ``tasks`` tasks.

    By default a batch of thousands of files starts a task for each, which takes longer than reading them.
    """
    before = spark.conf.get(LOOKUP_SETTING)
    spark.conf.set(LOOKUP_SETTING, str(min(tasks, int(before))))
    try:
        yield
    finally:
        spark.conf.set(LOOKUP_SETTING, before)


def table_stream(spark: SparkSession, folder: str, name: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's Parquet files in a folder: ``<name>.parquet`` and later ``<name>-*.parquet``.

    Files present at start are read as well as files that land later; with
    ``max_files_per_trigger`` each batch takes at most that many files.
    """
    reader = spark.readStream.schema(schema).options(**ANY_FILE_AGE).option("pathGlobFilter", f"{{{name}.parquet,{name}-*.parquet}}")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def export_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder of message-export Parquet files (Kafka-shaped rows)."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_options(brokers: str, topics: str | Iterable[str], max_offsets_per_trigger: int | None = None,
                  starting_offsets: str = "earliest") -> dict[str, str]:
    """Options of Spark's Kafka source for a de-duplicated topic subscription."""
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(parse_topic_list(topics)),
        "startingOffsets": starting_offsets,
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def kafka_stream(spark: SparkSession, brokers: str, topics: str | Iterable[str],
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to topics from the earliest offset (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(
        **kafka_options(brokers, topics, max_offsets_per_trigger)).load()


def kafka_range_options(brokers: str, topic: str, partition: int, start: int, end: int) -> dict[str, str]:
    """Options for a bounded read of ``start <= offset < end`` of one partition."""
    return {
        "kafka.bootstrap.servers": brokers,
        "assign": json.dumps({topic: [partition]}),
        "startingOffsets": json.dumps({topic: {str(partition): start}}),
        "endingOffsets": json.dumps({topic: {str(partition): end}}),
    }


def kafka_range(spark: SparkSession, brokers: str, topic: str, partition: int, start: int, end: int) -> DataFrame:
    """Batch read of a fixed offset span of one partition (needs the Kafka connector)."""
    return spark.read.format("kafka").options(**kafka_range_options(brokers, topic, partition, start, end)).load()


def distinct_stream_messages(messages: DataFrame) -> DataFrame:
    """Drop repeated copies of a message id from a message stream.

    Every id seen is kept in state, which is exact whatever the order of arrival.
    """
    return messages.dropDuplicates(MESSAGE_ID)


def stream_lines(messages: DataFrame, topics: Iterable[str] | None = ("text-lines",),
                 keep: Iterable[str] = ()) -> DataFrame:
    """Distinct messages of ``topics`` with non-null values, decoded as ``line``; the key dropped."""
    src = messages
    if topics is not None:
        src = src.filter(F.col("topic").isin(list(topics)))
    src = distinct_stream_messages(src.filter(F.col("value").isNotNull()))
    return src.select(*MESSAGE_ID, *keep, decode_utf8(F.col("value")).alias("line"))


def text_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they land: ``file_name``, ``arrived_at`` (file time) and ``line``.

    Lines end at ``\\n`` only, so a carriage return before it stays part of the line.
    """
    reader = spark.readStream.options(**ANY_FILE_AGE).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"),
    )

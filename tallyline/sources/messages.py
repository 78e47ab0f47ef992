"""Message exports shaped like Spark's Kafka source.

Columns: ``key binary, value binary, topic string, partition int, offset bigint,
timestamp timestamp, timestampType int``.  A message is identified by
``(topic, partition, offset)``; an export may hold the same message twice as an
exact copy, while a producer re-sending a payload creates a new offset that
counts again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import decode_utf8

MESSAGE_ID = ["topic", "partition", "offset"]


def parse_topic_list(topics: str | Iterable[str]) -> list[str]:
    """Split a comma-separated subscription; pieces are kept as written, repeats once."""
    pieces = topics.split(",") if isinstance(topics, str) else list(topics)
    return list(dict.fromkeys(pieces))


def distinct_messages(messages: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per message id, with the requested columns.

    Rows that share an id are exact copies, so a keys-only hash aggregate over
    the projected columns removes them; the projection is pruned down to the
    Parquet scan before the shuffle.
    """
    cols = list(dict.fromkeys(MESSAGE_ID + list(columns or [])))
    return messages.select(*cols).distinct()


def decoded_messages(messages: DataFrame, topics: Iterable[str] | None = None,
                     extra: Iterable[str] = ()) -> DataFrame:
    """Distinct messages of ``topics`` with a non-null value decoded as ``line``."""
    src = messages
    if topics is not None:
        src = src.filter(F.col("topic").isin(list(topics)))
    src = src.filter(F.col("value").isNotNull())
    cols = ["value"] + [c for c in extra if c not in MESSAGE_ID]
    return (
        distinct_messages(src, cols)
        .withColumn("line", decode_utf8(F.col("value")))
        .drop("value")
    )


def message_lines(messages: DataFrame, topic: str = "text-lines") -> DataFrame:
    """Text lines of one topic: the value as a string, the key dropped."""
    return decoded_messages(messages, [topic]).select(*MESSAGE_ID, "line")


def subscribed_messages(messages: DataFrame, topics: str | Iterable[str]) -> DataFrame:
    """Messages of every subscribed topic (exact names), each topic read once."""
    return decoded_messages(messages, parse_topic_list(topics))


def offset_span(messages: DataFrame, topic: str, partition: int, start: int, end: int) -> DataFrame:
    """Messages of one partition with ``start <= offset < end``; the filter reaches the scan."""
    return messages.filter(
        (F.col("topic") == topic)
        & (F.col("partition") == partition)
        & (F.col("offset") >= start)
        & (F.col("offset") < end)
    )


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 UTC of a timestamp (session time zone free)."""
    return F.unix_micros(ts)


def minute_batch(ts: Column) -> Column:
    """One-minute batch id of a message timestamp."""
    return F.floor(epoch_micros(ts) / F.lit(60_000_000)).cast("bigint")

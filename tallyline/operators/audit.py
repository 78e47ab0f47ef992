"""Checks on a message export: copies, null, empty and undecodable values, re-sends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.sources.messages import MESSAGE_ID


def message_audit(messages: DataFrame) -> DataFrame:
    """Per topic: rows, distinct messages, repeated rows, value and key problems, re-sends.

    A re-send is a message whose ``(key, value)`` equals that of the message at
    the previous offset of its partition.  It is found with an equi-join on
    ``(topic, partition, offset - 1)``, which spreads evenly however large a
    partition is, instead of a window over each partition.
    """
    rows = messages.groupBy("topic").agg(F.count(F.lit(1)).alias("rows"))
    msgs = messages.select(*MESSAGE_ID, "key", "value").distinct()
    prev = msgs.select("topic", "partition", (F.col("offset") + 1).alias("offset"),
                       F.col("key").alias("prev_key"), F.col("value").alias("prev_value"))
    paired = msgs.join(prev, MESSAGE_ID, "left")
    resent = (F.col("value").isNotNull() & F.col("prev_value").isNotNull()
              & (F.col("value") == F.col("prev_value")) & F.col("key").eqNullSafe(F.col("prev_key")))
    per_topic = paired.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.length("value") == 0).alias("empty_values"),
        F.count_if(F.col("value").isNotNull() & ~F.is_valid_utf8(F.col("value").cast("string")))
        .alias("invalid_utf8"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(resent).alias("resent"),
    )
    return rows.join(per_topic, "topic").select(
        "topic", "rows", "messages", (F.col("rows") - F.col("messages")).alias("repeated_rows"),
        "null_values", "empty_values", "invalid_utf8", "null_keys", "resent")


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files whose lines equal those of an earlier-arrived file.

    ``lines`` holds ``file_name, line_no, line, arrived_at`` (one row per
    line).  Each file gets an order-free fingerprint (line count plus the sum
    of a 64-bit hash of every ``(line_no, line)``), computed with partial
    aggregation.  Within a fingerprint the earliest file (by arrival, then
    name) is the original; every other file is matched to it and the match is
    verified line by line with an equi-join, so a hash collision can never
    report a false copy.  Returns one row per file:
    ``file_name, arrived_at, n_lines, copy_of`` (null for originals).
    """
    h = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    files = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(h).alias("fp"), F.max("arrived_at").alias("arrived_at"))
    originals = files.groupBy("n_lines", "fp").agg(
        F.min_by("file_name", F.struct("arrived_at", "file_name")).alias("original"))
    candidates = (files.join(originals, ["n_lines", "fp"])
                  .filter(F.col("file_name") != F.col("original"))
                  .select("file_name", "original", "n_lines"))
    mine = lines.select("file_name", "line_no", "line").join(candidates, "file_name")
    theirs = lines.select(F.col("file_name").alias("original"), "line_no", "line")
    matched = (mine.join(theirs, ["original", "line_no", "line"])
               .groupBy("file_name", "original", "n_lines").agg(F.count(F.lit(1)).alias("same")))
    verified = matched.filter(F.col("same") == F.col("n_lines")).select("file_name", F.col("original").alias("copy_of"))
    return files.join(verified, "file_name", "left").select("file_name", "arrived_at", "n_lines", "copy_of")


def lateness(messages: DataFrame, block: int = 65_536) -> DataFrame:
    """Per message: how far its timestamp lags the latest timestamp at earlier offsets.

    ``messages`` holds ``topic, partition, offset, timestamp`` (one row per
    message).  The running maximum over each partition's offsets is computed
    in blocks of ``block`` offsets: block maxima are combined over the small
    per-block table, and rows are scanned within their block, so a large
    partition is spread over many tasks.  Returns the input columns plus
    ``lateness_us`` (0 when the message is not behind).
    """
    part = ["topic", "partition"]
    t = F.unix_micros("timestamp")
    tagged = messages.withColumn("_blk", F.floor(F.col("offset") / block)).withColumn("_t", t)
    block_max = tagged.groupBy(*part, "_blk").agg(F.max("_t").alias("_bmax"))
    before = Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select(*part, "_blk", F.max("_bmax").over(before).alias("_prev"))
    within = Window.partitionBy(*part, "_blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.max("_t").over(within), F.col("_prev"))
    return (tagged.join(carried, [*part, "_blk"])
            .withColumn("lateness_us", F.greatest(F.lit(0), F.coalesce(seen - F.col("_t"), F.lit(0))))
            .drop("_blk", "_t", "_prev"))

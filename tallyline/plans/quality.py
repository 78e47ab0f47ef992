"""Data-quality jobs over landed files and the message export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.audit import duplicate_files, lateness
from tallyline.sources.messages import distinct_messages
from tallyline.sources.tables import read_table
from tallyline.sources.text import distinct_doc_lines


def inbox_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that repeat an earlier file's lines exactly, with the file they copy."""
    lines = distinct_doc_lines(read_table(spark, data_dir, "doc_lines"), ("line", "arrived_at"))
    return duplicate_files(lines)


INBOX_DUPLICATE_FILES_SQL = """
WITH l AS (SELECT DISTINCT file_name, line_no, line, arrived_at FROM doc_lines),
f AS (SELECT file_name, max(arrived_at) AS arrived_at, count(*) AS n_lines,
             list((line_no, line) ORDER BY line_no) AS content FROM l GROUP BY file_name),
o AS (SELECT content, arg_min(file_name, (arrived_at, file_name)) AS original FROM f GROUP BY content)
SELECT f.file_name, f.arrived_at, f.n_lines, CASE WHEN o.original <> f.file_name THEN o.original END AS copy_of
FROM f JOIN o USING (content)
"""

# Lateness buckets reported per partition, in seconds.
LATENESS_BUCKETS_S = (60, 600, 3600)


def topic_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, how many arrive behind an earlier offset's time, and by how much.

    A message is late when its timestamp is before the latest timestamp at an
    earlier offset of its partition.  The counts by lateness bound tell how
    long a streaming watermark or de-duplication delay must be so that no
    late message is dropped.
    """
    msgs = distinct_messages(read_table(spark, data_dir, "messages"), ["timestamp"])
    late = lateness(msgs).withColumn("lag_s", F.col("lateness_us") / 1e6)
    a, b, c = LATENESS_BUCKETS_S
    return late.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lateness_us") > 0).alias("late"),
        F.count_if((F.col("lateness_us") > 0) & (F.col("lag_s") <= a)).alias("late_1m"),
        F.count_if((F.col("lag_s") > a) & (F.col("lag_s") <= b)).alias("late_10m"),
        F.count_if((F.col("lag_s") > b) & (F.col("lag_s") <= c)).alias("late_1h"),
        F.count_if(F.col("lag_s") > c).alias("late_over_1h"),
        (F.max("lateness_us") / 1e6).alias("max_lateness_s"),
    )


TOPIC_LATENESS_PROFILE_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM messages),
l AS (SELECT topic, partition, epoch_us(timestamp) AS t,
             max(epoch_us(timestamp)) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM m),
g AS (SELECT topic, partition, greatest(0, coalesce(seen - t, 0)) AS lat FROM l)
SELECT topic, partition, count(*) AS messages, count(*) FILTER (WHERE lat > 0) AS late,
       count(*) FILTER (WHERE lat > 0 AND lat / 1e6 <= 60) AS late_1m,
       count(*) FILTER (WHERE lat / 1e6 > 60 AND lat / 1e6 <= 600) AS late_10m,
       count(*) FILTER (WHERE lat / 1e6 > 600 AND lat / 1e6 <= 3600) AS late_1h,
       count(*) FILTER (WHERE lat / 1e6 > 3600) AS late_over_1h,
       max(lat) / 1e6 AS max_lateness_s
FROM g GROUP BY topic, partition
"""

"""Sketches and audits over the message export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.operators import wordcount as wc
from tallyline.operators.audit import message_audit
from tallyline.operators.sketches import approx_distinct, heavy_hitters, read_sketches, rolling_distinct, store_sketches
from tallyline.plans.wordcount import MINUTE_COUNTS_SQL, topic_minute_lines, topic_lines
from tallyline.session import work_dir
from tallyline.sources.tables import read_table


def approx_distinct_words_per_batch(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct words of each one-minute batch from a fixed-size sketch."""
    toks = wc.tokenize(topic_minute_lines(spark, data_dir), keep=["batch_id"])
    return approx_distinct(toks, "batch_id", "word", rsd, name="approx_words")


def approx_words_rolling_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every hour with words, the estimated number of distinct words of the last 24 hours.

    One small sketch per one-minute batch is stored; the answer, like that for any other span, comes from these alone.
    """
    tokens = wc.tokenize(topic_minute_lines(spark, data_dir), keep=["batch_id"])
    path = store_sketches(tokens, "word", work_dir(spark, "word_sketches"))
    hours = rolling_distinct(read_sketches(spark, path), 24, "approx_words")
    return hours.select(F.timestamp_seconds((F.col("span") + 1) * 3600).alias("hour_end"), "approx_words")


# The exact number that the sketches estimate.
EXACT_WORDS_ROLLING_DAY_SQL = MINUTE_COUNTS_SQL + """,
hourly AS (SELECT DISTINCT batch_id // 60 AS hour, word FROM counts),
hours AS (SELECT DISTINCT hour FROM hourly)
SELECT make_timestamp((h.hour + 1) * 3600000000) AS hour_end, count(DISTINCT word) AS words
FROM hours h JOIN hourly w ON w.hour BETWEEN h.hour - 23 AND h.hour GROUP BY h.hour
"""


def trending_words_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words of the text topic whose share of all words rose most since the last day with words.

    Rises of a day have one denominator, so their whole numerators are compared.
    """
    tokens = wc.tokenize(topic_minute_lines(spark, data_dir).withColumn("day", F.floor(F.col("batch_id") / 1440).cast("int")), keep=["day"])
    counts = tokens.groupBy("day", "word").count().checkpoint()
    # One row per day, so that one task may order them.
    days = counts.groupBy("day").agg(F.sum("count").alias("n")).select(
        "day", "n", F.lag("day").over(Window.orderBy("day")).alias("before"), F.lag("n").over(Window.orderBy("day")).alias("n_before"))
    by_word = Window.partitionBy("word").orderBy("day")
    previous = F.when(F.lag("day").over(by_word) == F.col("before"), F.lag("count").over(by_word))
    compared = counts.join(days, "day").withColumn("previous_count", F.coalesce(previous, F.lit(0))).filter("before IS NOT NULL")
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    risen = compared.withColumn("_rise", whole("count") * whole("n_before") - whole("previous_count") * whole("n")).filter("_rise > 0")
    ranked = risen.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(F.desc("_rise"), "word"))).filter(F.col("rank") <= k)
    rise = F.col("count") / F.col("n") - F.col("previous_count") / F.col("n_before")
    return ranked.select(F.date_from_unix_date("day").alias("day"), "rank", "word", "count", "previous_count", rise.alias("rise"))


TRENDING_WORDS_PER_DAY_SQL = MINUTE_COUNTS_SQL + """,
daily AS (SELECT batch_id // 1440 AS d, word, sum(count)::HUGEINT AS c FROM counts GROUP BY ALL),
days AS (SELECT d, sum(c)::HUGEINT AS n, lag(d) OVER (ORDER BY d) AS before, lag(sum(c)::HUGEINT) OVER (ORDER BY d) AS n_before FROM daily GROUP BY d),
rises AS (SELECT a.d, a.word, a.c, coalesce(b.c, 0) AS p, n, n_before FROM daily a JOIN days USING (d)
          LEFT JOIN daily b ON b.d = days.before AND b.word = a.word WHERE days.before IS NOT NULL)
SELECT DATE '1970-01-01' + d::INTEGER AS day, row_number() OVER (PARTITION BY d ORDER BY c * n_before - p * n DESC, word)::INTEGER AS rank,
       word, c::BIGINT AS count, p::BIGINT AS previous_count, c / n - p / n_before AS rise
FROM rises WHERE c * n_before > p * n QUALIFY rank <= 10
"""


def heavy_hitter_words(spark: SparkSession, data_dir: str, phi: float = 0.001) -> DataFrame:
    """Words holding at least ``phi`` of all text-topic tokens, with their counts."""
    counts = wc.count_words(topic_lines(spark, data_dir))
    return heavy_hitters(counts, phi).select("word", F.col("count").alias("approx_count"))


def message_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: repeated rows, null, empty and undecodable values, null keys and re-sends."""
    return message_audit(read_table(spark, data_dir, "messages"))


MESSAGE_VALUE_AUDIT_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", key, value FROM messages),
r AS (SELECT topic, count(*) AS rows FROM messages GROUP BY topic),
p AS (SELECT m.*, q.key AS pk, q.value AS pv, q."offset" IS NOT NULL AS has_prev FROM m
      LEFT JOIN m q ON q.topic = m.topic AND q.partition = m.partition AND q."offset" = m."offset" - 1)
SELECT r.topic, r.rows, count(*) AS messages, r.rows - count(*) AS repeated_rows,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values,
       count(*) FILTER (WHERE value IS NOT NULL AND try(decode(value)) IS NULL) AS invalid_utf8,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE has_prev AND value IS NOT NULL AND pv IS NOT NULL AND value = pv
                        AND key IS NOT DISTINCT FROM pk) AS resent
FROM p JOIN r USING (topic) GROUP BY r.topic, r.rows
"""

HEAVY_HITTER_WORDS_SQL = MINUTE_COUNTS_SQL + """,
tot AS (SELECT word, sum(count) AS c FROM counts GROUP BY word)
SELECT word, c::BIGINT AS approx_count FROM tot WHERE c >= 0.001 * (SELECT sum(c) FROM tot)
"""

"""Word-count jobs over documents, landed text lines and the text topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.operators import wordcount as wc
from tallyline.operators.windows import gapped, ntz_micros, tumbling
from tallyline.session import work_dir
from tallyline.sinks.text import write_text
from tallyline.sources.messages import (
    decoded_messages,
    distinct_messages,
    message_lines,
    minute_batch,
    offset_span,
    subscribed_messages,
)
from tallyline.sources.tables import read_table
from tallyline.sources.text import distinct_doc_lines

TEXT_TOPIC = "text-lines"

# Single-space tokens of a line in DuckDB, and a message value decoded as UTF-8
# with an invalid leading byte shown as U+FFFD.
_TOKENS_SQL = (
    "CASE WHEN {l} = '' THEN [''] WHEN rtrim({l}, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim({l}, ' '), ' ') END"
)
_DECODE_SQL = "coalesce(try(decode(value)), chr(65533) || try(decode(value[2:])))"
_TEXT_LINES_SQL = (
    "SELECT DISTINCT topic, partition, \"offset\", timestamp, " + _DECODE_SQL + " AS line "
    "FROM messages WHERE topic = 'text-lines' AND value IS NOT NULL"
)


def tokens_sql(line: str) -> str:
    return _TOKENS_SQL.format(l=line)


# ---------------------------------------------------------------- documents

def document_lines(documents: DataFrame) -> DataFrame:
    """Lines of ``documents.text``: every piece between newlines, empty ones included."""
    return documents.select(F.explode(F.split(F.col("text"), "\n", -1)).alias("line"))


def documents_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over every line of the shared documents (the flagship job)."""
    docs = read_table(spark, data_dir, "documents").select("text")
    return wc.count_words(document_lines(docs))


DOCUMENTS_WORD_COUNT_SQL = f"""
WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL)
SELECT word, count(*) AS count
FROM (SELECT unnest({tokens_sql('line')}) AS word FROM lines)
GROUP BY word
"""


# ---------------------------------------------------------------- landed files

def file_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over all landed lines, also written as ``'word: count'`` text lines.

    Each ``(file_name, line_no)`` counts once; a file landed again under another
    name counts again.  The text output goes to a fresh folder below the shared
    work folder; the counts are returned.
    """
    lines = distinct_doc_lines(read_table(spark, data_dir, "doc_lines"))
    counts = wc.count_words(lines).persist()
    write_text(wc.format_counts(counts), work_dir(spark, "file_word_count"))
    return counts


FILE_WORD_COUNT_SQL = f"""
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM doc_lines)
SELECT word, count(*) AS count FROM (SELECT unnest({tokens_sql('line')}) AS word FROM lines) GROUP BY word
"""


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every landed line with its position."""
    lines = distinct_doc_lines(read_table(spark, data_dir, "doc_lines"))
    return wc.tokenize_with_positions(lines, keep=["file_name", "line_no"]).select(
        "file_name", "line_no", F.col("pos").cast("int"), "word"
    )


TOKENIZE_LINES_SQL = f"""
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM doc_lines)
SELECT file_name, line_no, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS word
FROM (SELECT file_name, line_no, {tokens_sql('line')} AS t FROM lines)
"""


def arrival_batch(ts_col: str = "arrived_at", micros: int = 2_000_000):
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(micros)).cast("bigint")


def inbox_batch_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table form of the watched-directory count: words per two-second arrival batch."""
    lines = distinct_doc_lines(read_table(spark, data_dir, "doc_lines"), ("line", "arrived_at"))
    return wc.batch_counts(lines.withColumn("batch_id", arrival_batch()))


INBOX_BATCH_WORD_COUNTS_SQL = f"""
WITH lines AS (SELECT DISTINCT file_name, line_no, line, epoch_us(arrived_at) // 2000000 AS batch_id FROM doc_lines)
SELECT batch_id, word, count(*) AS count
FROM (SELECT batch_id, unnest({tokens_sql('line')}) AS word FROM lines) GROUP BY batch_id, word
"""


def inbox_files_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per two-second arrival batch: files picked up, lines read and tokens."""
    lines = distinct_doc_lines(read_table(spark, data_dir, "doc_lines"), ("line", "arrived_at"))
    return (
        lines.withColumn("batch_id", arrival_batch())
        .groupBy("batch_id")
        .agg(
            F.count_distinct("file_name").alias("n_files"),
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(wc.token_count(F.col("line"))).alias("n_tokens"),
        )
    )


INBOX_FILES_PER_BATCH_SQL = f"""
WITH lines AS (SELECT DISTINCT file_name, line_no, line, epoch_us(arrived_at) // 2000000 AS batch_id FROM doc_lines)
SELECT batch_id, count(DISTINCT file_name) AS n_files, count(*) AS n_lines,
       sum(len({tokens_sql('line')}))::BIGINT AS n_tokens
FROM lines GROUP BY batch_id
"""


# ---------------------------------------------------------------- text topic

def topic_lines(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    """Distinct text-topic messages with a value, decoded as ``line`` (plus ``extra`` columns)."""
    messages = read_table(spark, data_dir, "messages")
    if not extra:
        return message_lines(messages, TEXT_TOPIC)
    return decoded_messages(messages, [TEXT_TOPIC], extra)


def decode_topic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text-topic messages as lines: value decoded, key dropped, one row per message."""
    return topic_lines(spark, data_dir)


DECODE_TOPIC_LINES_SQL = """
SELECT DISTINCT topic, partition, "offset", """ + _DECODE_SQL + """ AS line
FROM messages WHERE topic = 'text-lines' AND value IS NOT NULL
"""


def topic_minute_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text-topic lines with the one-minute ``batch_id`` of their message time."""
    return topic_lines(spark, data_dir, extra=["timestamp"]).withColumn(
        "batch_id", minute_batch(F.col("timestamp"))
    )


def topic_batch_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts within each one-minute batch of the text topic."""
    return wc.batch_counts(topic_minute_lines(spark, data_dir))


# Common start of the per-minute statements: distinct lines, tokens and counts per batch.
MINUTE_COUNTS_SQL = f"""
WITH lines AS ({_TEXT_LINES_SQL}),
toks AS (SELECT epoch_us(timestamp) // 60000000 AS batch_id, unnest({tokens_sql('line')}) AS word FROM lines),
counts AS (SELECT batch_id, word, count(*) AS count FROM toks GROUP BY batch_id, word)
"""

TOPIC_BATCH_WORD_COUNTS_SQL = MINUTE_COUNTS_SQL + "SELECT batch_id, word, count FROM counts"


def running_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each one-minute batch, the new total of every word the batch touched."""
    return wc.running_totals(wc.batch_counts(topic_minute_lines(spark, data_dir)))


RUNNING_WORD_TOTALS_SQL = MINUTE_COUNTS_SQL + (
    "SELECT batch_id, word, sum(count) OVER (PARTITION BY word ORDER BY batch_id) AS total FROM counts"
)


def updated_words_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words each one-minute batch updated in the running totals."""
    return wc.updated_words(wc.batch_counts(topic_minute_lines(spark, data_dir)))


UPDATED_WORDS_PER_BATCH_SQL = MINUTE_COUNTS_SQL + "SELECT batch_id, count(*) AS n FROM counts GROUP BY batch_id"


def word_count_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each one-minute batch, every word seen so far with its total."""
    return wc.snapshots(wc.batch_counts(topic_minute_lines(spark, data_dir)))


WORD_COUNT_SNAPSHOTS_SQL = MINUTE_COUNTS_SQL + """,
b AS (SELECT DISTINCT batch_id FROM counts),
firsts AS (SELECT word, min(batch_id) AS first_b FROM counts GROUP BY word)
SELECT b.batch_id, f.word,
       (SELECT sum(c.count) FROM counts c WHERE c.word = f.word AND c.batch_id <= b.batch_id) AS total
FROM b JOIN firsts f ON f.first_b <= b.batch_id
"""


def word_total_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every total that a word had in the running count, with the first and last one-minute batch for which it held."""
    return wc.total_history(wc.batch_counts(topic_minute_lines(spark, data_dir)).checkpoint())


WORD_TOTAL_HISTORY_SQL = MINUTE_COUNTS_SQL + """,
b AS (SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS before FROM (SELECT DISTINCT batch_id FROM counts)),
t AS (SELECT word, batch_id, sum(count) OVER w AS total, lead(batch_id) OVER w AS next_id
      FROM counts WINDOW w AS (PARTITION BY word ORDER BY batch_id))
SELECT t.word, t.total, t.batch_id AS first_batch_id, coalesce(b.before, (SELECT max(batch_id) FROM b)) AS last_batch_id
FROM t LEFT JOIN b ON t.next_id = b.batch_id
"""


def topic_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final totals of every word over the whole text topic (``word, total``)."""
    return wc.count_words(topic_lines(spark, data_dir)).withColumnRenamed("count", "total")


TOPIC_WORD_TOTALS_SQL = f"""
WITH lines AS ({_TEXT_LINES_SQL})
SELECT word, count(*) AS total FROM (SELECT unnest({tokens_sql('line')}) AS word FROM lines) GROUP BY word
"""


def subscribed_topics_word_count(spark: SparkSession, data_dir: str, topics: str = TEXT_TOPIC) -> DataFrame:
    """Word counts over every message of a comma-separated topic subscription."""
    lines = subscribed_messages(read_table(spark, data_dir, "messages"), topics)
    return wc.count_words(lines)


def topic_offset_range_word_count(spark: SparkSession, data_dir: str, partition: int = 0,
                                  start: int = 0, end: int = 2**63 - 1) -> DataFrame:
    """Word counts over ``start <= offset < end`` of one text-topic partition."""
    span = offset_span(read_table(spark, data_dir, "messages"), TEXT_TOPIC, partition, start, end)
    return wc.count_words(message_lines(span, TEXT_TOPIC))


TOPIC_OFFSET_RANGE_WORD_COUNT_SQL = f"""
WITH lines AS ({_TEXT_LINES_SQL} AND partition = 0)
SELECT word, count(*) AS count FROM (SELECT unnest({tokens_sql('line')}) AS word FROM lines) GROUP BY word
"""


def rows_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages in each one-minute batch of each topic, whatever their value."""
    msgs = distinct_messages(read_table(spark, data_dir, "messages"), ["timestamp"])
    return msgs.groupBy("topic", minute_batch(F.col("timestamp")).alias("batch_id")).agg(
        F.count(F.lit(1)).alias("n")
    )


ROWS_PER_BATCH_SQL = """
SELECT topic, epoch_us(timestamp) // 60000000 AS batch_id, count(*) AS n
FROM (SELECT DISTINCT topic, partition, "offset", timestamp FROM messages) GROUP BY ALL
"""


# ---------------------------------------------------------------- windows

def tumbling_window_word_counts(spark: SparkSession, data_dir: str, width_micros: int = 60_000_000) -> DataFrame:
    """Word counts in fixed windows of message time; late messages count in their own window."""
    lines = topic_lines(spark, data_dir, extra=["timestamp"]).withColumn("t", F.unix_micros("timestamp"))
    toks = wc.tokenize(tumbling(lines, "t", width_micros), keep=["window_start", "window_end"])
    return toks.groupBy("window_start", "window_end", "word").count()


TUMBLING_WINDOW_WORD_COUNTS_SQL = f"""
WITH lines AS ({_TEXT_LINES_SQL}),
t AS (SELECT epoch_us(timestamp) // 60000000 * 60000000 AS s, unnest({tokens_sql('line')}) AS word FROM lines)
SELECT make_timestamptz(s) AS window_start, make_timestamptz(s + 60000000) AS window_end, word, count(*) AS count
FROM t GROUP BY s, word
"""


def gapped_window_word_counts(spark: SparkSession, data_dir: str, length_ms: int = 100,
                              slide_ms: int = 300) -> DataFrame:
    """Word counts in the last ``length_ms`` of every ``slide_ms`` of message time."""
    lines = topic_lines(spark, data_dir, extra=["timestamp"]).withColumn(
        "t", F.unix_millis("timestamp"))
    kept = gapped(lines, "t", length_ms, slide_ms, unit_to_micros=1000)
    return wc.tokenize(kept, keep=["window_start", "window_end"]).groupBy(
        "window_start", "window_end", "word").count()


GAPPED_WINDOW_WORD_COUNTS_SQL = f"""
WITH lines AS ({_TEXT_LINES_SQL}),
k AS (SELECT epoch_us(timestamp) // 1000 AS t, line FROM lines WHERE (epoch_us(timestamp) // 1000) % 300 >= 200),
t AS (SELECT t // 300 * 300 + 200 AS s, unnest({tokens_sql('line')}) AS word FROM k)
SELECT make_timestamptz(s * 1000) AS window_start, make_timestamptz((s + 100) * 1000) AS window_end,
       word, count(*) AS count
FROM t GROUP BY s, word
"""


def events_gapped_window_counts(spark: SparkSession, data_dir: str, length_min: int = 10,
                                slide_min: int = 30) -> DataFrame:
    """Event counts in the last ``length_min`` minutes of every ``slide_min`` minutes."""
    events = read_table(spark, data_dir, "events").select("ts").filter(F.col("ts").isNotNull())
    kept = gapped(events.withColumn("t", ntz_micros(F.col("ts"))), "t",
                  length_min * 60_000_000, slide_min * 60_000_000)
    return kept.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("n"))


EVENTS_GAPPED_WINDOW_COUNTS_SQL = """
WITH t AS (SELECT epoch_us(ts) AS t FROM events WHERE ts IS NOT NULL AND epoch_us(ts) % 1800000000 >= 1200000000)
SELECT make_timestamptz(t // 1800000000 * 1800000000 + 1200000000) AS window_start,
       make_timestamptz(t // 1800000000 * 1800000000 + 1800000000) AS window_end, count(*) AS n
FROM t GROUP BY 1, 2
"""


def events_batch_key_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events as three ten-day batches: rows, keys updated, and keys seen so far.

    ``keys_so_far`` counts each key once, in the first batch where it occurs,
    and accumulates those first-seen counts over the (few) batch rows.
    """
    ev = (read_table(spark, data_dir, "events")
          .filter(F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("props").isNotNull())
          .select(((F.dayofmonth("ts") - 1) / 10).cast("bigint").alias("batch_id"),
                  F.concat_ws(":", F.col("user_id").cast("string"), F.col("props")).alias("k")))
    per_key = ev.groupBy("batch_id", "k").agg(F.count(F.lit(1)).alias("rows"))
    first = per_key.groupBy("k").agg(F.min("batch_id").alias("batch_id"))
    new_keys = first.groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_keys"))
    per_batch = per_key.groupBy("batch_id").agg(F.sum("rows").alias("n_rows"),
                                                F.count(F.lit(1)).alias("updated_keys"))
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_batch.join(new_keys, "batch_id", "left")
            .select("batch_id", "n_rows", "updated_keys",
                    F.sum(F.coalesce("new_keys", F.lit(0))).over(w).cast("bigint").alias("keys_so_far")))


EVENTS_BATCH_KEY_UPDATES_SQL = """
WITH e AS (SELECT (dayofmonth(ts) - 1) // 10 AS batch_id, CAST(user_id AS VARCHAR) || ':' || props AS k
           FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND props IS NOT NULL),
b AS (SELECT batch_id, count(*) AS n_rows, count(DISTINCT k) AS updated_keys FROM e GROUP BY batch_id)
SELECT batch_id::BIGINT AS batch_id, n_rows, updated_keys,
       (SELECT count(DISTINCT k) FROM e WHERE e.batch_id <= b.batch_id) AS keys_so_far
FROM b
"""


SUBSCRIBED_TOPICS_WORD_COUNT_SQL = f"""
WITH lines AS ({_TEXT_LINES_SQL})
SELECT word, count(*) AS count FROM (SELECT unnest({tokens_sql('line')}) AS word FROM lines) GROUP BY word
"""

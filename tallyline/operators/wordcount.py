"""Word counting: tokens, totals, per-batch counts and running totals.

Every count is a ``groupBy(...).count()``: Spark aggregates partially inside
each task before the shuffle, so a word that holds a large share of all tokens
is combined map-side and never lands in one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.text import single_space_tokens


def tokenize(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per single-space token (``word``), keeping the ``keep`` columns."""
    return lines.select(*keep, F.explode(single_space_tokens(F.col(line_col))).alias("word"))


def tokenize_with_positions(lines: DataFrame, line_col: str = "line",
                            keep: Sequence[str] = ()) -> DataFrame:
    """Like :func:`tokenize` with the 0-based position ``pos`` of each token."""
    return lines.select(
        *keep, F.posexplode(single_space_tokens(F.col(line_col))).alias("pos", "word")
    )


def count_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, count``: the number of tokens of each distinct word."""
    return tokenize(lines, line_col).groupBy("word").count()


def token_count(line: Column) -> Column:
    """Number of single-space tokens of a line (0 for a null line)."""
    return F.coalesce(F.size(single_space_tokens(line)), F.lit(0)).cast("bigint")


def format_counts(counts: DataFrame, word_col: str = "word", count_col: str = "count") -> DataFrame:
    """``value`` = ``'word: count'``, one text line per word."""
    return counts.select(F.concat_ws(": ", F.col(word_col), F.col(count_col).cast("string")).alias("value"))


def batch_counts(lines: DataFrame, batch_col: str = "batch_id", line_col: str = "line") -> DataFrame:
    """``batch_id, word, count`` within each batch; nothing carries between batches."""
    return tokenize(lines, line_col, keep=[batch_col]).groupBy(batch_col, "word").count()


def running_totals(counts: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Table form of the stateful count: after each batch, the new total of every word it touched.

    ``counts`` holds ``batch_id, word, count``.  The window is partitioned by
    word over already aggregated rows, so a word has at most one row per batch.
    """
    w = (Window.partitionBy("word").orderBy(batch_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.select(batch_col, "word", F.sum("count").over(w).alias("total"))


def updated_words(counts: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """``batch_id, n``: distinct words each batch updated (rows of that batch)."""
    return counts.groupBy(batch_col).agg(F.count(F.lit(1)).alias("n"))


def total_history(counts: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """``word, total, first_batch_id, last_batch_id``: every total a word had, and the batches for which it held.

    ``counts`` holds ``batch_id, word, count``.  A total holds until the batch before the word's next one, the latest
    until the last batch of all.  The history says what full snapshots after every batch would, in one row per change.
    """
    w = Window.partitionBy("word").orderBy(batch_col)
    changes = running_totals(counts, batch_col).withColumn("_next", F.lead(batch_col).over(w))
    # One row per batch interval, so the unpartitioned window stays small.
    batches = counts.select(F.col(batch_col).alias("_next")).distinct().withColumn("_before", F.lag("_next").over(Window.orderBy("_next")))
    latest = counts.agg(F.max(batch_col)).scalar()
    return changes.join(batches, "_next", "left").select(
        "word", "total", F.col(batch_col).alias("first_batch_id"), F.coalesce("_before", latest).alias("last_batch_id"))


def snapshots(counts: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """After each batch that has tokens, every word seen so far with its total.

    Each word's running totals hold between its own change points; the batches
    in between are listed by dense batch number with ``sequence``, so no
    batch-by-word cross product is formed beyond the rows of the result.
    """
    batches = counts.select(batch_col).distinct()
    numbered = batches.select(
        batch_col, (F.dense_rank().over(Window.orderBy(batch_col)) - 1).alias("batch_no")
    )
    n_batches = numbered.agg(F.max("batch_no") + 1).scalar()
    totals = running_totals(counts, batch_col).join(numbered, batch_col)
    w = Window.partitionBy("word").orderBy("batch_no")
    spans = totals.select(
        "word", "total", "batch_no",
        F.coalesce(F.lead("batch_no").over(w) - 1, n_batches - 1).alias("last_no"),
    )
    expanded = spans.select(
        "word", "total", F.explode(F.sequence("batch_no", "last_no")).alias("batch_no")
    )
    return expanded.join(numbered, "batch_no").select(batch_col, "word", "total")

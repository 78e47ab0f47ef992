"""Readers' reviews of passages in texts: check where the passages lie, and settle one label for each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINDING = ["doc_id", "start", "length"]


def settle_reviews(reviews: DataFrame) -> DataFrame:
    """One row per passage ``doc_id, start, length`` with its votes and the label of the majority.

    Only a reader's latest review of a passage counts; one without an opinion is no vote.  Without a majority
    ``is_secret`` is null.
    """
    latest = reviews.groupBy(*FINDING, "reader").agg(F.max_by("is_secret", "reviewed_at").alias("vote"))
    votes = latest.groupBy(*FINDING).agg(F.count_if(F.col("vote")).alias("n_secret"), F.count_if(~F.col("vote")).alias("n_harmless"))
    majority = F.when(F.col("n_secret") != F.col("n_harmless"), F.col("n_secret") > F.col("n_harmless"))
    return votes.withColumn("is_secret", majority)


def locate_findings(findings: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``found``, the passage itself, and ``reason``, why there is none: bad_start, bad_length, no_text or beyond_end.

    Positions count characters (code points) from 0.  Each doc_id of ``texts`` stands for one text.
    """
    ends = F.col("start").cast("bigint") + F.col("length")
    reason = (
        F.when(F.col("start") < 0, "bad_start").when(F.col("length") < 1, "bad_length")
        .when(F.col("text").isNull(), "no_text").when(ends > F.length("text"), "beyond_end")
    )
    placed = findings.join(texts.select("doc_id", "text"), "doc_id", "left").withColumn("reason", reason)
    found = F.when(F.col("reason").isNull(), F.substring("text", F.col("start") + 1, F.col("length")))
    return placed.withColumn("found", found).drop("text")

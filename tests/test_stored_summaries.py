"""Estimates from stored sketches, and dataset families scored as streams."""

from pyspark.sql import functions as F

from tallyline.operators.sketches import read_sketches, rolling_distinct, store_sketches
from tallyline.plans import topic_checks
from tests.oracle import duck


def test_words_of_the_last_day_are_estimated(spark, sf001):
    exact = dict(duck(sf001).execute(f"SELECT epoch_us(hour_end), words FROM ({topic_checks.EXACT_WORDS_ROLLING_DAY_SQL})").fetchall())
    rows = topic_checks.approx_words_rolling_day(spark, sf001).select(F.unix_micros("hour_end"), "approx_words").collect()
    errors = [abs(n / exact[end] - 1) for end, n in rows]
    assert len(rows) == len(exact) and max(errors) < 0.1
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_storing_batches_again_replaces_them(spark, tmp_path):
    words = spark.range(200).selectExpr("id % 4 * 30 batch_id", "cast(id as string) word")
    for _ in range(2):
        store_sketches(words, "word", f"{tmp_path}/sketches")
    store_sketches(words.where("batch_id >= 60").withColumn("word", F.lit("one")), "word", f"{tmp_path}/sketches")
    sketches = read_sketches(spark, f"{tmp_path}/sketches")
    assert sketches.count() == 4
    assert {r.span: r.approx for r in rolling_distinct(sketches, 2).collect()} == {0: 100, 1: 101}

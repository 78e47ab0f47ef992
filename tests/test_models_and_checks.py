import json

import pytest
from pyspark.sql import functions as F

from tallyline.functions.format import two_decimals
from tallyline.operators import perceptron as pc
from tallyline.operators.audit import message_audit
from tallyline.operators.sketches import approx_distinct, heavy_hitters
from tallyline.operators.wordcount import tokenize
from tallyline.plans import scoring, topic_checks, wordcount
from tallyline.streaming.sources import kafka_options, kafka_range_options


def test_two_decimals(spark):
    values = [0.1, -0.0, 0.0, 1.005, 0.125, -0.001, -0.7, 2.675, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.s for r in df.select(two_decimals(F.col("v")).alias("s")).collect()]
    assert got == ["0.10", "-0.00", "0.00", "1.00", "0.13", "-0.00", "-0.70", "2.67", None]


def test_weight_rows_round_trip(spark, sf001):
    rows = scoring.model_weight_rows(spark, sf001)
    per_model = rows.groupBy("model_id").count().collect()
    assert per_model and all(r["count"] == 21 for r in per_model)
    rebuilt = {r.model_id: (r.weights, r.threshold) for r in scoring.rebuild_models(rows.orderBy(F.rand(3))).collect()}
    import pyarrow.parquet as pq
    raw = pq.read_table(f"{sf001}/models.parquet").to_pylist()
    stored = {r["model_id"]: (r["weights"], r["threshold"]) for r in raw
              if len(r["weights"]) == 20 and None not in r["weights"] and r["threshold"] is not None}
    assert stored == rebuilt
    import math
    negative_zeros = 0
    for mid, (w, t) in rebuilt.items():
        orig = stored[mid][0] + [stored[mid][1]]
        assert [math.copysign(1, a) for a in w + [t]] == [math.copysign(1, b) for b in orig]
        negative_zeros += sum(1 for a in w if a == 0 and math.copysign(1, a) < 0)
    assert negative_zeros > 0
    shown = {(r.model_id, r.pos): r.shown for r in rows.collect()}
    assert any(v == "-0.00" for v in shown.values())


def test_unusable_models_have_reasons(spark, sf001):
    bad = pc.unusable_models(spark.read.parquet(f"{sf001}/models.parquet"), "rec20", 20).collect()
    reasons = sorted(r.reason for r in bad)
    assert reasons == ["has 19 weights, needs 20", "null threshold", "null weight"]


def test_kafka_options():
    opts = kafka_options("b:9092", "text-lines,score-requests,text-lines", 1000)
    assert opts["subscribe"] == "text-lines,score-requests"
    assert opts["startingOffsets"] == "earliest" and opts["maxOffsetsPerTrigger"] == "1000"
    rng = kafka_range_options("b:9092", "text-lines", 2, 10, 20)
    assert json.loads(rng["startingOffsets"]) == {"text-lines": {"2": 10}}
    assert json.loads(rng["endingOffsets"]) == {"text-lines": {"2": 20}}


def test_approx_distinct_within_bound(spark, sf001):
    est = {r.batch_id: r.approx_words for r in topic_checks.approx_distinct_words_per_batch(spark, sf001).collect()}
    exact = {r.batch_id: r.n for r in wordcount.updated_words_per_batch(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    close = sum(1 for b in exact if abs(est[b] - exact[b]) <= 0.05 * exact[b])
    assert close >= 0.99 * len(exact) and min(est.values()) >= 1


def test_heavy_hitters_guarantee(spark):
    words = ["the"] * 500 + ["a"] * 300 + [f"w{i}" for i in range(200)]
    df = spark.createDataFrame([(w,) for w in words], "word string").groupBy("word").count()
    got = {r.word: r["count"] for r in heavy_hitters(df, 0.2).collect()}
    assert got == {"the": 500, "a": 300}


def test_message_audit_small(spark):
    # made-up message rows for the test
    rows = [
        (b"k", b"x", "t", 0, 1), (b"k", b"x", "t", 0, 2), (b"k", b"x", "t", 0, 2),
        (None, b"y", "t", 0, 3), (None, b"y", "t", 0, 4), (None, None, "t", 0, 5),
        (b"k", b"", "t", 1, 1), (b"k", bytes([0xE9]) + b"z", "t", 1, 2),
    ]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    r = message_audit(df).first().asDict()
    assert r == {"topic": "t", "rows": 8, "messages": 7, "repeated_rows": 1, "null_values": 1,
                 "empty_values": 1, "invalid_utf8": 1, "null_keys": 3, "resent": 2}


def test_subscription_repeats_and_unknown_topics(spark, sf001):
    one = sorted(tuple(r) for r in wordcount.subscribed_topics_word_count(spark, sf001, "text-lines").collect())
    two = sorted(tuple(r) for r in wordcount.subscribed_topics_word_count(
        spark, sf001, "text-lines,text-lines,nope").collect())
    assert one == two


def test_approx_distinct_order_independent(spark):
    df = spark.createDataFrame([(1, f"w{i % 37}") for i in range(1000)], "b long, word string")
    a = approx_distinct(df, "b", "word").first()[1]
    b = approx_distinct(df.repartition(7).orderBy(F.rand(1)), "b", "word").first()[1]
    assert a == b == 37


def test_parse_records_raise_or_quarantine(spark):
    from tallyline.operators.records import parse_records
    from tallyline.operators.spec import Feature, Spec
    spec = Spec((Feature("a", "T", "F"), Feature("b", "T", "F")), Feature("output", "poor", "good"))
    lines = spark.createDataFrame([("n1 good T F extra",), ("n2 poor\tF",), ("n3 ok X T",)], "line string")
    ex, bad = parse_records(lines, spec)
    assert sorted((r.name, r.y, r.features) for r in ex.collect()) == [("n1", 1, [0, 1]), ("n3", -1, [-1, 0])]
    assert [r.n_tokens for r in bad.collect()] == [3]
    ex2, _ = parse_records(lines, spec, on_error="raise")
    with pytest.raises(Exception, match="malformed record"):
        ex2.collect()


def test_duplicate_files_small(spark):
    from tallyline.operators.audit import duplicate_files
    rows = [("a", 1, "x", 1), ("a", 2, "y", 1), ("b", 1, "x", 2), ("b", 2, "y", 2),
            ("c", 1, "y", 3), ("c", 2, "x", 3), ("d", 1, "x", 0), ("d", 2, "y", 0), ("e", 1, "", 4)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string, t long").withColumn(
        "arrived_at", F.timestamp_seconds("t")).drop("t")
    got = {r.file_name: r.copy_of for r in duplicate_files(df).collect()}
    assert got == {"a": "d", "b": "d", "c": None, "d": None, "e": None}


def test_lateness_small(spark):
    from tallyline.operators.audit import lateness
    rows = [("t", 0, o, ts) for o, ts in [(1, 10), (2, 30), (3, 20), (4, 40), (5, 5)]] + [("t", 1, 1, 100)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, s long").withColumn(
        "timestamp", F.timestamp_seconds("s")).drop("s")
    got = {(r.partition, r.offset): r.lateness_us // 1_000_000 for r in lateness(df, block=2).collect()}
    assert got == {(0, 1): 0, (0, 2): 0, (0, 3): 10, (0, 4): 0, (0, 5): 35, (1, 1): 0}


def test_offset_span_counts(spark, sf001):
    from tests.oracle import duck
    from tallyline.plans.wordcount import tokens_sql
    con = duck(sf001)
    lo, hi = con.execute("SELECT min(\"offset\"), max(\"offset\") FROM messages "
                         "WHERE topic = 'text-lines' AND partition = 1").fetchall()[0]
    start, end = lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3
    got = {r.word: r["count"] for r in wordcount.topic_offset_range_word_count(
        spark, sf001, partition=1, start=start, end=end).collect()}
    sql = f"""
        WITH m AS (SELECT DISTINCT "offset", coalesce(try(decode(value)), chr(65533) || try(decode(value[2:]))) AS line
                   FROM messages WHERE topic = 'text-lines' AND partition = 1 AND value IS NOT NULL
                     AND "offset" >= {start} AND "offset" < {end})
        SELECT word, count(*) FROM (SELECT unnest({tokens_sql('line')}) AS word FROM m) GROUP BY word"""
    assert got == dict(con.execute(sql).fetchall())
    assert got
    assert wordcount.topic_offset_range_word_count(spark, sf001, partition=1, start=end, end=end).count() == 0

"""Physical plans: the shuffles and Python stages each operator is meant to have."""

from pyspark.sql import functions as F

from tallyline.operators import perceptron as pc
from tallyline.operators.wordcount import count_words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_has_one_shuffle_and_no_python(spark):
    lines = spark.createDataFrame([("a b a",), ("b c",)], "line string").repartition(3)
    plan = _plan(count_words(lines.select("line")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
    assert "Python" not in plan


def test_scoring_is_narrow_and_in_the_jvm(spark):
    df = spark.range(1000).select(F.array(*[(F.col("id") + i) % 2 for i in range(20)]).alias("features"))
    scored = pc.score(df, pc.BUILT_IN)
    plan = _plan(scored)
    assert "Exchange" not in plan and "Python" not in plan
    many = pc.score_many(df, [pc.Model(i, pc.BUILT_IN_WEIGHTS, 0.1 * i) for i in range(3)], keep=["features"])
    plan = _plan(many)
    assert "Exchange" not in plan and "Join" not in plan and "Python" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    from tallyline.plans import wordcount
    plan = _plan(wordcount.topic_batch_word_counts(spark, sf001))
    assert "EqualTo(topic,text-lines)" in plan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan


def test_mixed_training_pass_does_not_reshuffle(spark):
    import pandas as pd
    df = spark.range(100).select(F.col("id").alias("ord"), (F.col("id") % 2).cast("int").alias("y"))
    sharded = df.withColumn("shard", F.pmod("ord", F.lit(4))).repartition(4, "shard").cache()
    out = sharded.mapInPandas(lambda it: (pd.DataFrame({"n": [len(p)]}) for p in it), "n long")
    plan = _plan(out)
    assert plan.count("Exchange") == 1  # the one in the cached, sharded input
    sharded.unpersist()

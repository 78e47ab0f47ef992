"""Properties of counting that hold for any input."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.operators.wordcount import count_words, token_count
from tallyline.session import cluster_conf

LINES = st.lists(st.text(alphabet="ab \t\r", max_size=12), min_size=0, max_size=25)


@settings(max_examples=15, deadline=None)
@given(LINES, st.integers(1, 5))
def test_counts_sum_to_tokens_and_ignore_partitioning(spark, lines, parts):
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    one = {r.word: r["count"] for r in count_words(df.coalesce(1)).collect()}
    many = {r.word: r["count"] for r in count_words(df.repartition(parts)).collect()}
    assert one == many
    tokens = df.select(token_count(df.line).alias("n")).groupBy().sum("n").first()[0] or 0
    assert sum(one.values()) == tokens
    assert all(c >= 1 for c in one.values())


def test_cluster_conf_scales_with_input():
    small = cluster_conf(10 << 20, 8)
    big = cluster_conf(100 << 40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert big["spark.sql.shuffle.partitions"] == "100000"
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 << 20)

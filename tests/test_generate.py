from collections import Counter

from pyspark.sql import functions as F

from tallyline.functions.random import seeded_draw
from tallyline.operators import generate as gen


def test_seeded_draw_counts(spark):
    df = spark.range(10_000).select(seeded_draw(42, F.col("id"), 5).alias("p"))
    got = Counter(r.p for r in df.collect())
    assert [got[i] for i in range(5)] == [1950, 2144, 1967, 1970, 1969]


def test_draws_do_not_depend_on_partitioning(spark):
    a = gen.random_words(spark.range(0, 500, numPartitions=1)).collect()
    b = gen.random_words(spark.range(0, 500, numPartitions=7).repartition(3)).collect()
    assert sorted(a) == sorted(b)
    s1 = gen.random_strings(spark.range(0, 300, numPartitions=1)).collect()
    s2 = gen.random_strings(spark.range(0, 300, numPartitions=5)).collect()
    assert sorted(s1) == sorted(s2)
    assert all(1 <= len(r.word) <= 5 and set(r.word) <= set("abcde") for r in s1)
    assert len({len(r.word) for r in s1}) == 5


def test_amplify_laws(spark):
    rows = [("f", i, f"e{i}", "no" if i % 2 else "yes", [i % 2, -1]) for i in range(4)]
    df = spark.createDataFrame(rows, "file_name string, ord long, name string, label string, features array<int>")
    out = gen.amplify(df, 2, seed=42, by=["file_name"]).orderBy("ord").collect()
    assert [r.ord for r in out] == list(range(12))
    assert [r.name for r in out[:4]] == ["e0", "e1", "e2", "e3"]
    assert sorted(r.name for r in out[4:]) == sorted(f"testEx{5000 + i}" for i in range(8))
    for rnd in (1, 2):
        part = [r for r in out if r.round == rnd]
        assert Counter((r.label, tuple(r.features)) for r in part) == \
            Counter((r.label, tuple(r.features)) for r in out[:4])
    again = gen.amplify(df.repartition(3), 2, seed=42, by=["file_name"]).orderBy("ord").collect()
    assert again == out

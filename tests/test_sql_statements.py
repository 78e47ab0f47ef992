"""Each job with a SQL statement gives the same rows as that statement in DuckDB."""

import pytest

from tallyline.plans import  scoring, wordcount


def test_word_count_sizes_at_sf001(spark, sf001):
    counts = wordcount.documents_word_count(spark, sf001)
    row = counts.agg({"count": "sum", "*": "count"}).first()
    assert (row["count(1)"], row["sum(count)"]) == (93_796, 390_171)
    lines = wordcount.document_lines(spark.read.parquet(f"{sf001}/documents.parquet"))
    assert lines.count() == 9_344


def test_embedding_scoring_counts(spark, sf001):
    got = {(r.y, r.prediction): r.n for r in scoring.embeddings_examples_scoring(spark, sf001).collect()}
    assert got == {(0, 0): 207, (0, 1): 40, (1, 0): 208, (1, 1): 45}


def test_events_batches(spark, sf001):
    rows = sorted(wordcount.events_batch_key_updates(spark, sf001).collect())
    assert [r.n_rows for r in rows] == [3307, 3375, 3318]
    assert [r.updated_keys for r in rows] == [2956, 3027, 2975]
    assert rows[-1].keys_so_far == 7310


def test_mixed_training_on_embeddings(spark, sf001):
    from tallyline.plans import training
    rows = training.embeddings_mixed_training(spark, sf001).collect()
    got = {(r.shards, r.epoch): r.correct for r in rows}
    assert [got[(4, e)] for e in range(1, 6)] == [401, 379, 343, 375, 361]
    assert [got[(1, e)] for e in range(1, 6)] == [360, 384, 395, 367, 364]


def test_events_gapped_windows(spark, sf001):
    df = wordcount.events_gapped_window_counts(spark, sf001)
    assert df.count() == 1301
    assert df.agg({"n": "sum"}).first()[0] == 3273

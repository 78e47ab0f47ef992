"""Jobs that generate data reproducibly from the ids and examples of the tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import datasets as ds
from tallyline.plans import datasets, scoring
from tallyline.operators import generate as gen
from tallyline.operators import perceptron as pc
from tallyline.operators import wordcount as wc
from tallyline.operators.ordering import number_rows
from tallyline.plans.scoring import embedding_examples
from tallyline.session import work_dir
from tallyline.sources.tables import read_table

BATCH_DRAWS = 400_000


def document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct ``doc_id`` of the documents once, as ``id``."""
    return read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id")).distinct()


def random_word_draws(spark: SparkSession, data_dir: str, seed: int = 42,
                      vocabulary=gen.DEFAULT_VOCABULARY) -> DataFrame:
    """One uniform word draw per document id."""
    return gen.random_words(document_ids(spark, data_dir), vocabulary=vocabulary, seed=seed)


def _md5_draw_sql(seed: int, m: int) -> str:
    return (f"('0x' || substr(md5('{seed}:' || CAST(id AS VARCHAR)), 1, 15))::BIGINT % {m}")


RANDOM_WORD_DRAWS_SQL = f"""
WITH ids AS (SELECT DISTINCT doc_id AS id FROM documents)
SELECT id, {list(gen.DEFAULT_VOCABULARY)}[{_md5_draw_sql(42, 5)} + 1] AS word FROM ids
"""


def random_short_strings(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """One short random string over ``a``..``e`` per document id."""
    return gen.random_strings(document_ids(spark, data_dir), seed=seed)


def _generated(spark: SparkSession, data_dir: str, seed: int, batch_size: int) -> DataFrame:
    draws = random_word_draws(spark, data_dir, seed)
    return draws.withColumn("batch_id", gen.batch_of(F.col("id"), batch_size))


def generated_word_batch_counts(spark: SparkSession, data_dir: str, seed: int = 42,
                                batch_size: int = BATCH_DRAWS) -> DataFrame:
    """Counts of generated words within each batch of ``batch_size`` ids."""
    return _generated(spark, data_dir, seed, batch_size).groupBy("batch_id", "word").count()


GENERATED_WORD_BATCH_COUNTS_SQL = f"""
WITH ids AS (SELECT DISTINCT doc_id AS id FROM documents)
SELECT id // 400000 AS batch_id, {list(gen.DEFAULT_VOCABULARY)}[{_md5_draw_sql(42, 5)} + 1] AS word,
       count(*) AS count
FROM ids GROUP BY ALL
"""


def generated_word_totals(spark: SparkSession, data_dir: str, seed: int = 42,
                          batch_size: int = BATCH_DRAWS) -> DataFrame:
    """Table form of the running totals of generated words, per batch."""
    counts = _generated(spark, data_dir, seed, batch_size).groupBy("batch_id", "word").count()
    return wc.running_totals(counts)


GENERATED_RUNNING_WORD_TOTALS_SQL = GENERATED_WORD_BATCH_COUNTS_SQL.replace(
    "SELECT id // 400000", "SELECT batch_id, word, sum(count) OVER (PARTITION BY word ORDER BY batch_id) AS total "
    "FROM (SELECT id // 400000", 1) + ")"


def valid_test_examples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = read_table(spark, data_dir, "dataset_lines").select("file_name", "line_no", "line")
    examples, _, _, arrays = ds.parse_examples(lines)
    test = examples.filter(ds.split_of(F.col("file_name")) == "test")
    return test, arrays


def dataset_amplification(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 42) -> DataFrame:
    """Each valid test file enlarged by ``k`` shuffled, renamed copies; also written as dataset files."""
    test, arrays = valid_test_examples(spark, data_dir)
    amplified = gen.amplify(test.select("file_name", "ord", "name", "label", "features"), k, seed,
                            by=["file_name"]).select("file_name", "ord", "round", "name", "label", "features")
    amplified = amplified.checkpoint()  # written as files and returned: computed once
    datasets.write_dataset_files(amplified, arrays, work_dir(spark, "dataset_amplification"))
    return amplified


def amplified_embeddings_scoring(spark: SparkSession, data_dir: str, k: int = 100, seed: int = 42) -> DataFrame:
    """Embedding examples enlarged ``k``-fold and scored; per round: rows, positives, correct.

    All scored rows are first run into the discarding ``noop`` sink, which is
    the throughput measurement; the per-round summary is returned.
    """
    examples = embedding_examples(read_table(spark, data_dir, "embeddings")).withColumn(
        "name", F.concat(F.lit("vec"), F.col("ord").cast("string")))
    dense = number_rows(examples, [], ["ord"], F.floor(F.col("ord") / 65536), name="rn").withColumn(
        "ord", F.col("rn") - 1).drop("rn")
    scored = pc.score(gen.amplify(dense, k, seed), pc.BUILT_IN).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scored.write.format("noop").mode("overwrite").save()
        # One row per round (k + 1 rows): small enough to hand back as a local frame.
        summary = scored.groupBy("round").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("prediction") == 1).alias("n_positive"),
            F.count_if(F.col("prediction") == F.col("y")).alias("n_correct"),
        ).collect()
    finally:
        scored.unpersist()
    return spark.createDataFrame(summary, "round int, n_rows bigint, n_positive bigint, n_correct bigint")


# Round r of a file orders its examples by the first 15 hex digits of
# MD5('<seed>:<file>:<r>:<ord>'), ties by ord.
DATASET_AMPLIFICATION_SQL = datasets.DATASET_PARSE_SQL + """,
ex AS (SELECT file_name, ord, name, label, features FROM examples WHERE regexp_matches(file_name, '/test\\.txt$')),
sizes AS (SELECT file_name, count(*) AS n FROM ex GROUP BY file_name),
copies AS (SELECT ex.*, r.round FROM ex, (SELECT unnest(range(1, 3)) AS round) r),
ranked AS (
  SELECT copies.*, row_number() OVER (
           PARTITION BY file_name, round
           ORDER BY ('0x' || substr(md5('42:' || file_name || ':' || CAST(round AS VARCHAR) || ':'
                                        || CAST(ord AS VARCHAR)), 1, 15))::BIGINT, ord) - 1 AS pos
  FROM copies)
SELECT file_name, ord, 0 AS round, name, label, features FROM ex
UNION ALL
SELECT r.file_name, r.round * s.n + r.pos AS ord, r.round::INTEGER AS round,
       'testEx' || CAST(5000 + (r.round - 1) * s.n + r.pos AS VARCHAR) AS name, r.label, r.features
FROM ranked r JOIN sizes s USING (file_name)
"""

# Every round is a permutation of the examples, so each round counts like round 0.
AMPLIFIED_EMBEDDINGS_SCORING_SQL = f"""
WITH e AS (SELECT vec_id, embedding FROM embeddings
           WHERE embedding IS NOT NULL AND len(embedding) >= 20
             AND NOT list_contains(list_transform(embedding[1:20], lambda v: v IS NULL), true)),
x AS (SELECT CASE WHEN (0.0::DOUBLE + embedding[1]::DOUBLE + embedding[2]::DOUBLE + embedding[3]::DOUBLE) > 0
                  THEN 1 ELSE 0 END AS y,
             list_transform(embedding[1:20], lambda v: CASE WHEN v > 0 THEN 0 ELSE 1 END) AS features FROM e),
s AS (SELECT y, CASE WHEN {scoring.BUILT_IN_MARGIN_SQL} >= 0 THEN 1 ELSE 0 END AS p FROM x)
SELECT r.round::INTEGER AS round, count(*) AS n_rows, count(*) FILTER (WHERE p = 1) AS n_positive,
       count(*) FILTER (WHERE p = y) AS n_correct
FROM s, (SELECT unnest(range(0, 101)) AS round) r GROUP BY r.round
"""

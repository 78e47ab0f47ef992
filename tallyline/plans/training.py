"""Training jobs: per dataset family, per producer key, and mixed over shards."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.text import decode_utf8
from tallyline.operators import datasets as ds
from tallyline.operators import perceptron as pc
from tallyline.operators import training as tr
from tallyline.operators.ordering import number_rows
from tallyline.plans.scoring import embedding_examples, score_request_records
from tallyline.session import work_dir
from tallyline.sinks.text import write_table
from tallyline.sources.messages import minute_batch
from tallyline.sources.tables import read_table

EPOCHS = 1000


def family_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples of the usable families with ``family`` and ``split`` columns."""
    lines = read_table(spark, data_dir, "dataset_lines").select("file_name", "line_no", "line")
    examples, facts, _, arrays = ds.parse_examples(lines)
    usable = ds.family_consistency(facts, arrays).filter("usable").select("family")
    return (examples.withColumn("family", ds.family_of(F.col("file_name")))
            .withColumn("split", ds.split_of(F.col("file_name")))
            .filter(F.col("split") != "")
            .join(usable, "family"))


def family_models(spark: SparkSession, data_dir: str, epochs: int = EPOCHS,
                  examples: DataFrame | None = None) -> DataFrame:
    examples = examples if examples is not None else family_examples(spark, data_dir)
    train = examples.filter(F.col("split") == "train")
    return tr.train_by_key(train, ["family"], epochs=epochs).select("family", "weights", "threshold")


def train_per_family(spark: SparkSession, data_dir: str, epochs: int = EPOCHS) -> DataFrame:
    """Exact online training on each usable family's train file; models are stored as a table."""
    path = write_table(family_models(spark, data_dir, epochs), work_dir(spark, "family_models"))
    return spark.read.parquet(path)


def training_mistakes_per_epoch(spark: SparkSession, data_dir: str, epochs: int = EPOCHS) -> DataFrame:
    """Mistakes made during each training pass, with the threshold after it."""
    train = family_examples(spark, data_dir).filter(F.col("split") == "train")
    return tr.mistakes_by_epoch(train, ["family"], epochs=epochs)


def perceptron_training_run(spark: SparkSession, data_dir: str, epochs: int = EPOCHS,
                            every: int = 50) -> DataFrame:
    """Train each usable family and report train, tune and test accuracy every ``every`` epochs.

    Families whose three specs differ are not usable and are skipped.  The
    final weights are written as a model table next to the run's outputs.
    """
    examples = family_examples(spark, data_dir)
    curve = tr.learning_curve(examples, ["family"], epochs=epochs, every=every).checkpoint()
    final = curve.filter((F.col("epoch") == epochs) & (F.col("split") == "train"))
    write_table(final.select("family", "weights", "threshold"), work_dir(spark, "training_run_models"))
    return curve.drop("weights", "threshold")


def best_model_by_tune_set(spark: SparkSession, data_dir: str, epochs: int = EPOCHS, every: int = 50) -> DataFrame:
    """Per usable family, the model of the epoch that does best on the tune file, next to the last one on the test file.

    Among equals the earliest epoch counts.  The chosen models are stored as a table.
    """
    curve = tr.learning_curve(family_examples(spark, data_dir), ["family"], epochs=epochs, every=every)
    of = lambda split, value: F.coalesce(F.max(F.when(F.col("split") == split, F.col(value))), F.lit(0))
    by_epoch = curve.groupBy("family", "epoch").agg(
        F.first("weights").alias("weights"), F.first("threshold").alias("threshold"),
        of("tune", "correct").alias("tune_correct"), of("test", "correct").alias("test_correct"), of("test", "total").alias("test_total"))
    best = F.max_by(F.struct("epoch", "weights", "threshold", "tune_correct", "test_correct"), F.struct(F.col("tune_correct"), -F.col("epoch")))
    chosen = by_epoch.groupBy("family").agg(
        best.alias("best"), F.max_by("test_correct", "epoch").alias("last_test_correct"), F.max("test_total").alias("test_total"))
    path = write_table(chosen.select("family", "best.*", "last_test_correct", "test_total"), work_dir(spark, "tuned_family_models"))
    return spark.read.parquet(path)


def update_family_models(spark: SparkSession, data_dir: str, epochs: int = EPOCHS) -> DataFrame:
    """Train each family's stored model on over its tune file, and compare test results before and after."""
    examples = family_examples(spark, data_dir).checkpoint()
    old = spark.read.parquet(write_table(family_models(spark, data_dir, epochs, examples), work_dir(spark, "family_models")))
    updated = tr.continue_by_key(old, examples.filter(F.col("split") == "tune"), ["family"])
    new = spark.read.parquet(write_table(updated, work_dir(spark, "updated_family_models")))
    both = new.join(old.select("family", F.col("weights").alias("old_weights"), F.col("threshold").alias("old_threshold")), "family")
    right = lambda w, t: F.count_if(pc.predict(pc.margin_arrays(F.col("features"), F.col(w), F.col(t))) == F.col("y"))
    tested = examples.filter(F.col("split") == "test").join(both, "family").groupBy("family").agg(
        right("old_weights", "old_threshold").alias("correct_before"), right("weights", "threshold").alias("correct_after"),
        F.count(F.lit(1)).alias("total"))
    return new.join(tested, "family", "left").fillna(0, ["correct_before", "correct_after", "total"])


def score_family_test_sets(spark: SparkSession, data_dir: str, epochs: int = EPOCHS) -> DataFrame:
    """Each usable family's test examples scored with the model trained on its train file."""
    examples = family_examples(spark, data_dir)
    models = family_models(spark, data_dir, epochs, examples)
    test = examples.filter(F.col("split") == "test").join(models, "family")
    margin = pc.margin_arrays(F.col("features"), F.col("weights"), F.col("threshold"))
    return test.select("family", "ord", "name", "y", margin.alias("margin")).withColumn(
        "prediction", pc.predict(F.col("margin")))


def train_per_feed(spark: SparkSession, data_dir: str, epochs: int = EPOCHS) -> DataFrame:
    """Exact online training on the request records of each producer key (null keys together)."""
    examples, _, spec = score_request_records(spark, data_dir, extra=["key", "timestamp"])
    feeds = examples.withColumn("feed", decode_utf8(F.col("key")))
    return tr.train_by_key(feeds, ["feed"], n_features=spec.size, epochs=epochs,
                           order=["timestamp", "partition", "offset"]).select(
        "feed", "n_records", "weights", "threshold")


def numbered_records(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Well-formed request records numbered ``ord`` from 0 by (timestamp, partition, offset)."""
    examples, _, spec = score_request_records(spark, data_dir, extra=["timestamp"])
    numbered = number_rows(examples, [], ["timestamp", "partition", "offset"],
                           minute_batch(F.col("timestamp")), name="rn")
    return numbered.select((F.col("rn") - 1).alias("ord"), "y", "features"), spec.size


def train_mixed_shards_records(spark: SparkSession, data_dir: str, shards: int = 4,
                               epochs: int = 5) -> DataFrame:
    """Distributed perceptron over all request records by iterative parameter mixing."""
    examples, f = numbered_records(spark, data_dir)
    history = tr.train_mixed(examples, f, shards=shards, epochs=epochs)
    return spark.createDataFrame(
        history, "epoch int, weights array<double>, threshold double, correct bigint")


def numbered_embedding_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = embedding_examples(read_table(spark, data_dir, "embeddings"))
    numbered = number_rows(examples, [], ["ord"], F.floor(F.col("ord") / 65536), name="rn")
    return numbered.select((F.col("rn") - 1).alias("ord"), "y", "features")


def embeddings_mixed_training(spark: SparkSession, data_dir: str, shard_counts=(1, 4),
                              epochs: int = 5) -> DataFrame:
    """Parameter-mixing training on embedding examples: correct predictions after each epoch."""
    examples = numbered_embedding_examples(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    for s in shard_counts:
        for epoch, _w, _t, correct in tr.train_mixed(examples, 20, shards=s, epochs=epochs):
            rows.append((s, epoch, correct))
    examples.unpersist()
    return spark.createDataFrame(rows, "shards int, epoch int, correct bigint")


FIT_CUTOFF = "2026-03-07 00:00:00"


def score_requests_model_fit(spark: SparkSession, data_dir: str, cutoff: str = FIT_CUTOFF) -> DataFrame:
    """Learn a linear threshold unit from earlier labelled records and predict later ones.

    Records before ``cutoff`` (UTC) with a known label train the model; all
    later records are the test set, where an unknown label counts as wrong.
    The learned weights and threshold are stored as a model row.
    """
    examples, _, spec = score_request_records(spark, data_dir, extra=["timestamp"])
    cut = F.to_timestamp(F.lit(f"{cutoff} UTC"))
    early = examples.filter(F.col("timestamp") < cut)
    weights, threshold = tr.fit_linear_threshold(early, spec.size)
    model = spark.createDataFrame([(SPEC_NAME_FIT, weights, threshold)],
                                  "spec_name string, weights array<double>, threshold double")
    write_table(model, work_dir(spark, "score_requests_model"))
    scored = pc.score(examples, pc.Model(0, tuple(weights), threshold))
    is_test = F.col("timestamp") >= cut
    return scored.agg(
        F.count_if(~is_test & F.col("y").isin(0, 1)).alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        F.count_if(is_test & (F.col("prediction") == F.col("y"))).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct") * F.lit(100.0), F.col("n_test")))


SPEC_NAME_FIT = "rec20"

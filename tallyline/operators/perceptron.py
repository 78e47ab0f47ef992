"""Perceptron scoring and evaluation as column expressions.

The margin of a record is ``((0.0 + x0*w0) + x1*w1 ...) + (-1)*threshold`` in
doubles, summed left to right, and the prediction is 1 when the margin is at
least 0.  The order matters: a margin that is exactly 0 in real arithmetic can
round either way, and the prediction follows the rounded double.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALPHA = 0.1

# The built-in scoring model: 20 weights in feature order and its threshold.
BUILT_IN_WEIGHTS = (-0.3, 0.2, 0.2, 0.1, -0.0, -0.1, -0.3, 0.2, 0.4, -0.1,
                    0.1, 0.4, -0.1, -0.7, -0.2, -0.2, 0.1, -0.5, -0.0, -0.9)
BUILT_IN_THRESHOLD = -0.1

# Upper bound on models turned into literal expressions in one pass over the data.
MODELS_PER_PASS = 64
MAX_MODELS = 100_000


@dataclass(frozen=True)
class Model:
    model_id: int
    weights: tuple[float, ...]
    threshold: float


BUILT_IN = Model(0, BUILT_IN_WEIGHTS, BUILT_IN_THRESHOLD)


def margin_literal(features: Column, weights: Sequence[float], threshold: float) -> Column:
    """Unrolled margin for fixed weights; stays inside whole-stage code generation."""
    acc = F.lit(0.0)
    for i, w in enumerate(weights):
        acc = acc + F.get(features, i) * F.lit(float(w))
    return acc + F.lit(-1.0) * F.lit(float(threshold))


def margin_arrays(features: Column, weights: Column, threshold: Column) -> Column:
    """Margin for weights held in a column, summed left to right."""
    products = F.zip_with(features, weights, lambda x, w: x * w)
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v) + F.lit(-1.0) * threshold


def predict(margin: Column) -> Column:
    return F.when(margin >= 0, 1).otherwise(0)


def score(df: DataFrame, model: Model, features_col: str = "features") -> DataFrame:
    """Add ``margin`` and ``prediction`` for one fixed model."""
    m = margin_literal(F.col(features_col), model.weights, model.threshold)
    return df.withColumn("margin", m).withColumn("prediction", predict(F.col("margin")))


def score_many(df: DataFrame, models: Sequence[Model], keep: Sequence[str],
               features_col: str = "features") -> DataFrame:
    """``model_id, *keep, margin, prediction`` for every model and row.

    The result has one row per (model, row) by definition.  Models are applied
    as literal expressions, ``MODELS_PER_PASS`` at a time, so each pass is a
    narrow scan with no join and no shuffle.
    """
    if not models:
        return df.select(F.lit(None).cast("bigint").alias("model_id"), *keep,
                         F.lit(None).cast("double").alias("margin"),
                         F.lit(None).cast("int").alias("prediction")).limit(0)
    passes = []
    for start in range(0, len(models), MODELS_PER_PASS):
        chunk = models[start:start + MODELS_PER_PASS]
        scored = F.array(*[
            F.struct(F.lit(m.model_id).cast("bigint").alias("model_id"),
                     margin_literal(F.col(features_col), m.weights, m.threshold).alias("margin"))
            for m in chunk
        ])
        passes.append(
            df.select(*keep, F.explode(scored).alias("s"))
            .select("s.model_id", *keep, F.col("s.margin").alias("margin"))
            .withColumn("prediction", predict(F.col("margin")))
        )
    out = passes[0]
    for p in passes[1:]:
        out = out.unionByName(p)
    return out


def evaluate(scored: DataFrame, by: Sequence[str] = (), y_col: str = "y") -> DataFrame:
    """``*by, correct, wrong, total, accuracy``; accuracy is null when total is 0."""
    agg = [
        F.count_if(F.col(y_col) == F.col("prediction")).alias("correct"),
        F.count(F.lit(1)).alias("total"),
    ]
    grouped = scored.groupBy(*by).agg(*agg) if by else scored.agg(*agg)
    return grouped.select(
        *by, "correct", (F.col("total") - F.col("correct")).alias("wrong"), "total",
        F.try_divide(F.col("correct") * F.lit(100.0), F.col("total")).alias("accuracy"),
    )


def corrections(scored: DataFrame, alpha: float = ALPHA, y_col: str = "y",
                features_col: str = "features") -> DataFrame:
    """For misclassified rows: ``d``, ``delta_weights`` and ``delta_threshold`` of one update."""
    d = (F.col(y_col) - F.col("prediction")).cast("int")
    c = F.lit(float(alpha)) * d
    return (scored.filter(F.col(y_col) != F.col("prediction"))
            .withColumn("d", d)
            .withColumn("delta_weights", F.transform(F.col(features_col), lambda x: c * x))
            .withColumn("delta_threshold", c * F.lit(-1)))


def distinct_models(models: DataFrame) -> DataFrame:
    """One row per ``model_id`` (repeated rows of a model are copies).

    De-duplicating on the id alone keeps every weight as stored: grouping on
    the double values themselves would turn -0.0 into 0.0.
    """
    return models.select("model_id", "spec_name", "weights", "threshold").dropDuplicates(["model_id"])


def usable_models(models: DataFrame, spec_name: str, n_features: int) -> DataFrame:
    """Stored models that fit the spec: right size, no null weight or threshold."""
    distinct = distinct_models(models)
    return distinct.filter(
        (F.col("spec_name") == spec_name)
        & (F.size("weights") == n_features)
        & ~F.exists("weights", lambda w: w.isNull())
        & F.col("threshold").isNotNull()
    ).select("model_id", "weights", "threshold")


def unusable_models(models: DataFrame, spec_name: str, n_features: int) -> DataFrame:
    """Stored models that cannot be used, each with its first reason."""
    distinct = distinct_models(models)
    reason = (
        F.when(F.col("spec_name") != spec_name, F.lit("spec mismatch"))
        .when(F.col("weights").isNull(), F.lit("no weights"))
        .when(F.size("weights") != n_features, F.concat(F.lit("has "), F.size("weights").cast("string"),
                                                        F.lit(f" weights, needs {n_features}")))
        .when(F.exists("weights", lambda w: w.isNull()), F.lit("null weight"))
        .when(F.col("threshold").isNull(), F.lit("null threshold"))
    )
    return distinct.select("model_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def collect_models(models: DataFrame, limit: int = MAX_MODELS) -> list[Model]:
    """Bring a bounded set of models to the driver (each is F + 1 doubles)."""
    rows = models.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} models; score them in groups")
    return sorted((Model(r.model_id, tuple(r.weights), r.threshold) for r in rows),
                  key=lambda m: m.model_id)

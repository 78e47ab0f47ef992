"""Scoring jobs over the request topic, stored models and shared embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.format import two_decimals
from tallyline.functions.text import decode_utf8
from tallyline.operators import perceptron as pc
from tallyline.operators.records import parse_records
from tallyline.operators.spec import load_spec
from tallyline.session import work_dir
from tallyline.sinks.text import write_table
from tallyline.sources.messages import decoded_messages, minute_batch
from tallyline.sources.tables import read_table

SCORE_TOPIC = "score-requests"
SPEC_NAME = "rec20"
RECORD_ID = ["topic", "partition", "offset"]


def score_request_records(spark: SparkSession, data_dir: str, extra=()) -> tuple[DataFrame, DataFrame, object]:
    """``(examples, malformed, spec)`` of the distinct request-topic messages."""
    spec = load_spec(read_table(spark, data_dir, "feature_specs"), SPEC_NAME)
    msgs = decoded_messages(read_table(spark, data_dir, "messages"), [SCORE_TOPIC], extra)
    examples, malformed = parse_records(msgs, spec)
    return examples, malformed, spec


def parse_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded examples of the well-formed request records; malformed ones are quarantined."""
    examples, malformed, _ = score_request_records(spark, data_dir)
    write_table(malformed.select(*RECORD_ID, "n_tokens", "reason"),
                work_dir(spark, "score_records_quarantine"))
    return examples.select(*RECORD_ID, "name", "label", "y", "features")


def topic_record_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every well-formed request record scored with the built-in 20-weight model."""
    examples, malformed, _ = score_request_records(spark, data_dir)
    write_table(malformed.select(*RECORD_ID, "n_tokens", "reason"),
                work_dir(spark, "topic_record_scoring_quarantine"))
    return pc.score(examples, pc.BUILT_IN).select(
        *RECORD_ID, "name", "label", "margin", "prediction")


def built_in_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the built-in model on the labelled request records."""
    examples, _, _ = score_request_records(spark, data_dir)
    return pc.evaluate(pc.score(examples, pc.BUILT_IN))


def _usable(spark: SparkSession, data_dir: str, n_features: int = 20) -> list:
    models = read_table(spark, data_dir, "models")
    return pc.collect_models(pc.usable_models(models, SPEC_NAME, n_features))


def _scored_by_models(spark: SparkSession, data_dir: str, keep=(), extra=()) -> DataFrame:
    examples, _, spec = score_request_records(spark, data_dir, extra)
    models = _usable(spark, data_dir, spec.size)
    return pc.score_many(examples, models, keep=[*RECORD_ID, "y", "features", *keep])


def score_records_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every well-formed record scored with every usable stored model.

    Unusable models are written with their reason next to the run's outputs.
    """
    models = read_table(spark, data_dir, "models")
    write_table(pc.unusable_models(models, SPEC_NAME, 20), work_dir(spark, "unusable_models"))
    return _scored_by_models(spark, data_dir).select("model_id", *RECORD_ID, "margin", "prediction")


def evaluate_models_on_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each usable stored model on the labelled records."""
    return pc.evaluate(_scored_by_models(spark, data_dir), by=["model_id"])


def confusion_matrix_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records by label code and prediction for each usable model."""
    return (_scored_by_models(spark, data_dir)
            .groupBy("model_id", "y", "prediction").agg(F.count(F.lit(1)).alias("n")))


def model_accuracy_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each usable model on the records of each producer key."""
    scored = _scored_by_models(spark, data_dir, keep=["key"], extra=["key"])
    scored = scored.withColumn("feed", decode_utf8(F.col("key")))
    return pc.evaluate(scored, by=["model_id", "feed"]).select(
        "model_id", "feed", "correct", "total", "accuracy")


def champion_model_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each UTC day after the first, the model that was best on all earlier days, and how it does on that day.

    Records are reduced to one row per day and model before any comparison.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.expr("int(unix_micros(timestamp) div 86400000000)"))
    scored = _scored_by_models(spark, data_dir, keep=["timestamp"], extra=["timestamp"]).withColumn("day", day)
    daily = pc.evaluate(scored, by=["model_id", "day"])
    earlier = Window.partitionBy("model_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = daily.withColumn("before", F.sum("correct").over(earlier)).where("before is not null")
    best = F.max_by(F.struct("model_id", "correct", "total", "accuracy"), F.struct(F.col("before"), -F.col("model_id")))
    return known.groupBy("day").agg(best.alias("best"), F.max("correct").alias("best_correct")).select("day", "best.*", "best_correct")


def misclassification_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight and threshold change one update would make, per model and wrong record."""
    return pc.corrections(_scored_by_models(spark, data_dir)).select(
        "model_id", *RECORD_ID, "d", "delta_weights", "delta_threshold")


def latest_prediction_per_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final keyed state over the request stream: per feature vector, its prediction,
    how many records carried it and the name of the latest one."""
    examples, _, _ = score_request_records(spark, data_dir, extra=["timestamp"])
    state = examples.groupBy("features").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.max_by("name", F.struct("timestamp", "partition", "offset")).alias("last_name"),
    )
    return pc.score(state, pc.BUILT_IN).select("features", "prediction", "n_records", "last_name")


def prediction_counts_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per one-minute batch: records, positives, distinct vectors and running class totals."""
    examples, _, _ = score_request_records(spark, data_dir, extra=["timestamp"])
    scored = pc.score(examples.withColumn("batch_id", minute_batch(F.col("timestamp"))), pc.BUILT_IN)
    per_batch = scored.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == 1).alias("n_positive"),
        F.count_distinct("features").alias("distinct_vectors"),
    )
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_batch.select(
        "batch_id", "n", "n_positive", "distinct_vectors",
        F.sum(F.col("n") - F.col("n_positive")).over(w).alias("total_0"),
        F.sum("n_positive").over(w).alias("total_1"),
    )


def feature_code_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature of the spec: records carrying its first value, its second, or neither.

    One global aggregate with three counters per feature, then one row per feature.
    """
    examples, _, spec = score_request_records(spark, data_dir)
    aggs = []
    for i in range(spec.size):
        for c, name in ((0, "f"), (1, "s"), (-1, "u")):
            aggs.append(F.count_if(F.get("features", i) == c).alias(f"{name}{i}"))
    totals = examples.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("feature"),
                 F.col(f"f{i}").alias("n_first"), F.col(f"s{i}").alias("n_second"),
                 F.col(f"u{i}").alias("n_unknown"))
        for i, f in enumerate(spec.features)
    ])
    return totals.select(F.inline(rows))


# ---------------------------------------------------------------- model tables

def weight_rows(models: DataFrame, feature_names: list[str]) -> DataFrame:
    """Long form of models: ``model_id, pos, feature, weight, shown``; the threshold is last."""
    names = F.array(*[F.lit(n) for n in feature_names], F.lit("threshold"))
    values = F.concat(F.col("weights"), F.array(F.col("threshold")))
    long = models.select("model_id", F.posexplode(values).alias("pos", "weight"), names.alias("names"))
    return long.select(
        "model_id", F.col("pos").cast("int"), F.get("names", F.col("pos")).alias("feature"),
        "weight", two_decimals(F.col("weight")).alias("shown"))


def rebuild_models(rows: DataFrame) -> DataFrame:
    """Models from their long rows, in any order: weights by position, threshold last."""
    grouped = rows.groupBy("model_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "weight"))).alias("ws"))
    return grouped.select(
        "model_id",
        F.transform(F.slice("ws", 1, F.size("ws") - 1), lambda s: s["weight"]).alias("weights"),
        F.element_at("ws", -1)["weight"].alias("threshold"),
    )


def model_weight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long weight rows of the usable stored models, also stored as a table."""
    spec = load_spec(read_table(spark, data_dir, "feature_specs"), SPEC_NAME)
    usable = pc.usable_models(read_table(spark, data_dir, "models"), SPEC_NAME, spec.size)
    rows = weight_rows(usable, [f.name for f in spec.features])
    path = write_table(rows, work_dir(spark, "model_weight_rows"))
    return spark.read.parquet(path)


def rebuild_models_from_weight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models rebuilt from the stored long weight rows."""
    return rebuild_models(model_weight_rows(spark, data_dir))


# ---------------------------------------------------------------- embeddings

def embedding_examples(embeddings: DataFrame, n_features: int = 20) -> DataFrame:
    """Binary examples from embeddings: value i is code 0 when element i is above 0.

    Rows without an embedding, shorter than ``n_features`` or with a null among
    the first ``n_features`` elements are skipped.  ``y`` is 1 when the first
    three elements, as doubles summed left to right, exceed 0.
    """
    e = F.col("embedding")
    head = F.slice(e, 1, n_features)
    ok = e.isNotNull() & (F.size(e) >= n_features) & ~F.exists(head, lambda v: v.isNull())
    y_sum = (F.lit(0.0) + F.get(e, 0).cast("double") + F.get(e, 1).cast("double")
             + F.get(e, 2).cast("double"))
    return embeddings.filter(ok).select(
        F.col("vec_id").alias("ord"),
        F.when(y_sum > 0, 1).otherwise(0).alias("y"),
        F.transform(head, lambda v: F.when(v > 0, 0).otherwise(1)).alias("features"),
    )


def embeddings_examples_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embedding examples scored with the built-in model, counted by label and prediction."""
    examples = embedding_examples(read_table(spark, data_dir, "embeddings"))
    return (pc.score(examples, pc.BUILT_IN)
            .groupBy("y", "prediction").agg(F.count(F.lit(1)).alias("n")))


# ---------------------------------------------------------------- SQL statements of the jobs

# Java whitespace as an RE2 class, and the request records parsed in SQL.
_NON_WS_SQL = (r"[^\t\n\x0B\x0C\r\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
               r"\x{2028}\x{2029}\x{205F}\x{3000}]+")
_DECODE_SQL = "coalesce(try(decode(value)), chr(65533) || try(decode(value[2:])))"


def _unrolled(features: str, weights: list[str], threshold: str) -> str:
    acc = "0.0::DOUBLE"
    for i, w in enumerate(weights):
        acc = f"({acc} + {features}[{i + 1}] * {w})"
    return f"({acc} + (-1)::DOUBLE * {threshold})"


# The built-in model's margin over a ``features`` list, summed left to right.
BUILT_IN_MARGIN_SQL = _unrolled("features", [f"({w})::DOUBLE" for w in pc.BUILT_IN_WEIGHTS],
                                 f"({pc.BUILT_IN_THRESHOLD})::DOUBLE")
_MODEL_MARGIN_SQL = _unrolled("r.features", [f"mo.weights[{i + 1}]" for i in range(20)], "mo.threshold")

REQUEST_RECORDS_SQL = f"""
WITH spec AS (
  SELECT list(first ORDER BY pos) FILTER (WHERE pos < 20) AS firsts,
         list(second ORDER BY pos) FILTER (WHERE pos < 20) AS seconds,
         max(first) FILTER (WHERE pos = 20) AS lab0, max(second) FILTER (WHERE pos = 20) AS lab1
  FROM feature_specs WHERE spec_name = 'rec20'),
m AS (SELECT DISTINCT topic, partition, "offset", key, timestamp, {_DECODE_SQL} AS line
      FROM messages WHERE topic = 'score-requests' AND value IS NOT NULL),
t AS (SELECT *, regexp_extract_all(line, '{_NON_WS_SQL}') AS tk FROM m),
records AS (
  SELECT topic, partition, "offset", key, timestamp, tk[1] AS name, tk[2] AS label,
         CASE WHEN tk[2] = spec.lab0 THEN 0 WHEN tk[2] = spec.lab1 THEN 1 ELSE -1 END AS y,
         list_transform(range(1, 21), lambda i: CASE WHEN tk[i + 2] = spec.firsts[i] THEN 0
                                                 WHEN tk[i + 2] = spec.seconds[i] THEN 1 ELSE -1 END) AS features
  FROM t, spec WHERE len(tk) >= 22),
models_ok AS (
  SELECT DISTINCT model_id, weights, threshold FROM models
  WHERE spec_name = 'rec20' AND len(weights) = 20 AND NOT list_contains(list_transform(weights, lambda w: w IS NULL), true)
    AND threshold IS NOT NULL),
scored AS (
  SELECT mo.model_id, r.*, {_MODEL_MARGIN_SQL} AS margin
  FROM records r, models_ok mo),
builtin AS (SELECT *, {BUILT_IN_MARGIN_SQL} AS margin FROM records)
"""

PARSE_SCORE_RECORDS_SQL = REQUEST_RECORDS_SQL + """
SELECT topic, partition, "offset", name, label, y, features FROM records
"""

TOPIC_RECORD_SCORING_SQL = REQUEST_RECORDS_SQL + """
SELECT topic, partition, "offset", name, label, margin, CASE WHEN margin >= 0 THEN 1 ELSE 0 END AS prediction
FROM builtin
"""

BUILT_IN_MODEL_ACCURACY_SQL = REQUEST_RECORDS_SQL + """
SELECT count(*) FILTER (WHERE y = p) AS correct, count(*) FILTER (WHERE y <> p) AS wrong, count(*) AS total,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE y = p)) * 100.0::DOUBLE / count(*) END AS accuracy
FROM (SELECT y, CASE WHEN margin >= 0 THEN 1 ELSE 0 END AS p FROM builtin)
"""

SCORE_RECORDS_ALL_MODELS_SQL = REQUEST_RECORDS_SQL + """
SELECT model_id, topic, partition, "offset", margin, CASE WHEN margin >= 0 THEN 1 ELSE 0 END AS prediction
FROM scored
"""

EVALUATE_MODELS_ON_RECORDS_SQL = REQUEST_RECORDS_SQL + """
SELECT model_id, count(*) FILTER (WHERE y = p) AS correct, count(*) FILTER (WHERE y <> p) AS wrong,
       count(*) AS total, (count(*) FILTER (WHERE y = p)) * 100.0::DOUBLE / count(*) AS accuracy
FROM (SELECT model_id, y, CASE WHEN margin >= 0 THEN 1 ELSE 0 END AS p FROM scored) GROUP BY model_id
"""

CONFUSION_MATRIX_PER_MODEL_SQL = REQUEST_RECORDS_SQL + """
SELECT model_id, y, CASE WHEN margin >= 0 THEN 1 ELSE 0 END AS prediction, count(*) AS n
FROM scored GROUP BY ALL
"""

MODEL_ACCURACY_BY_FEED_SQL = REQUEST_RECORDS_SQL + """
SELECT model_id, CASE WHEN key IS NULL THEN NULL ELSE coalesce(try(decode(key)), chr(65533) || try(decode(key[2:]))) END AS feed,
       count(*) FILTER (WHERE y = p) AS correct, count(*) AS total,
       (count(*) FILTER (WHERE y = p)) * 100.0::DOUBLE / count(*) AS accuracy
FROM (SELECT model_id, key, y, CASE WHEN margin >= 0 THEN 1 ELSE 0 END AS p FROM scored) GROUP BY ALL
"""

CHAMPION_MODEL_PER_DAY_SQL = REQUEST_RECORDS_SQL + """,
daily AS (SELECT model_id, make_timestamp(epoch_us(timestamp))::DATE AS day, count(*) AS total,
                 count(*) FILTER (WHERE y = CASE WHEN margin >= 0 THEN 1 ELSE 0 END) AS correct
          FROM scored GROUP BY ALL),
ranked AS (SELECT d.day, d.model_id, d.correct, d.total, max(d.correct) OVER (PARTITION BY d.day) AS best_correct,
                  row_number() OVER (PARTITION BY d.day ORDER BY (SELECT sum(e.correct) FROM daily e
                                     WHERE e.model_id = d.model_id AND e.day < d.day) DESC, d.model_id) AS place
           FROM daily d WHERE d.day > (SELECT min(day) FROM daily))
SELECT day, model_id, correct, total, correct * 100.0::DOUBLE / total AS accuracy, best_correct FROM ranked WHERE place = 1
"""

MISCLASSIFICATION_CORRECTIONS_SQL = REQUEST_RECORDS_SQL + """
SELECT model_id, topic, partition, "offset", d,
       list_transform(features, lambda x: (0.1::DOUBLE * d) * x) AS delta_weights, (0.1::DOUBLE * d) * -1 AS delta_threshold
FROM (SELECT *, y - CASE WHEN margin >= 0 THEN 1 ELSE 0 END AS d FROM scored) WHERE d <> 0
"""

LATEST_PREDICTION_PER_VECTOR_SQL = REQUEST_RECORDS_SQL + """
SELECT features, max(CASE WHEN margin >= 0 THEN 1 ELSE 0 END) AS prediction, count(*) AS n_records,
       arg_max(name, (timestamp, partition, "offset")) AS last_name
FROM builtin GROUP BY features
"""

PREDICTION_COUNTS_PER_BATCH_SQL = REQUEST_RECORDS_SQL + """,
b AS (SELECT epoch_us(timestamp) // 60000000 AS batch_id, count(*) AS n,
             count(*) FILTER (WHERE margin >= 0) AS n_positive, count(DISTINCT features) AS distinct_vectors
      FROM builtin GROUP BY 1)
SELECT batch_id, n, n_positive, distinct_vectors,
       sum(n - n_positive) OVER (ORDER BY batch_id)::BIGINT AS total_0,
       sum(n_positive) OVER (ORDER BY batch_id)::BIGINT AS total_1
FROM b
"""

FEATURE_CODE_FREQUENCIES_SQL = REQUEST_RECORDS_SQL + """,
codes AS (SELECT unnest(range(0, 20)) AS pos, unnest(features) AS code FROM records)
SELECT c.pos::INTEGER AS pos, f.feature, count(*) FILTER (WHERE code = 0) AS n_first,
       count(*) FILTER (WHERE code = 1) AS n_second, count(*) FILTER (WHERE code = -1) AS n_unknown
FROM codes c JOIN feature_specs f ON f.spec_name = 'rec20' AND f.pos = c.pos GROUP BY ALL
"""

EMBEDDINGS_EXAMPLES_SCORING_SQL = f"""
WITH e AS (SELECT vec_id, embedding FROM embeddings
           WHERE embedding IS NOT NULL AND len(embedding) >= 20
             AND NOT list_contains(list_transform(embedding[1:20], lambda v: v IS NULL), true)),
x AS (SELECT CASE WHEN (0.0::DOUBLE + embedding[1]::DOUBLE + embedding[2]::DOUBLE + embedding[3]::DOUBLE) > 0
                  THEN 1 ELSE 0 END AS y,
             list_transform(embedding[1:20], lambda v: CASE WHEN v > 0 THEN 0 ELSE 1 END) AS features FROM e)
SELECT y, CASE WHEN {BUILT_IN_MARGIN_SQL} >= 0 THEN 1 ELSE 0 END AS prediction, count(*) AS n FROM x GROUP BY ALL
"""

_USABLE_MODELS_SQL = """
usable AS (SELECT DISTINCT model_id, weights, threshold FROM models
           WHERE spec_name = 'rec20' AND len(weights) = 20
             AND NOT list_contains(list_transform(weights, lambda w: w IS NULL), true) AND threshold IS NOT NULL)
"""

MODEL_WEIGHT_ROWS_SQL = "WITH " + _USABLE_MODELS_SQL + """,
vals AS (SELECT model_id, unnest(range(0, 21)) AS pos, unnest(weights || [threshold]) AS weight FROM usable)
SELECT v.model_id, v.pos::INTEGER AS pos,
       CASE WHEN v.pos = 20 THEN 'threshold' ELSE f.feature END AS feature, v.weight,
       printf('%.2f', v.weight) AS shown
FROM vals v LEFT JOIN feature_specs f ON f.spec_name = 'rec20' AND f.pos = v.pos
"""

REBUILD_MODELS_FROM_WEIGHT_ROWS_SQL = "WITH " + _USABLE_MODELS_SQL + "SELECT model_id, weights, threshold FROM usable"

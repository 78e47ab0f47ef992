"""Bounded-size summaries: distinct counts per group and frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# 4,096 registers of a byte or less: about 4 KB a sketch, with a standard error of 1.6 %.
LG_REGISTERS = 12


def approx_distinct(df: DataFrame, by: str, col: str, rsd: float = 0.01, name: str = "approx") -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` per ``by``.

    Each task keeps one fixed-size sketch per group and only sketches are
    shuffled; merging is order- and partition-independent.
    """
    return df.groupBy(by).agg(F.approx_count_distinct(col, rsd).alias(name))


def heavy_hitters(counts: DataFrame, phi: float, count_col: str = "count") -> DataFrame:
    """Rows of ``counts`` whose count is at least ``phi`` of the total.

    ``counts`` is an exact, map-side combined word count, so the reported
    counts carry no error; the total is a scalar subquery over it.
    """
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.filter(F.col(count_col) >= F.lit(phi) * total)


def store_sketches(values: DataFrame, col: str, path: str, per_folder: int = 60) -> str:
    """Store one sketch of the distinct ``col`` values of each ``batch_id``, ``per_folder`` batches to a folder.

    Storing batches again replaces their folders, so a retry must hold all batches of each folder it touches.
    """
    sketches = values.groupBy("batch_id").agg(F.hll_sketch_agg(col, LG_REGISTERS).alias("sketch"))
    placed = sketches.withColumn("span", F.floor(F.col("batch_id") / per_folder).cast("bigint")).repartition("span")
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("span").parquet(path)
    return path


def read_sketches(spark: SparkSession, path: str) -> DataFrame:
    """Stored sketches: ``batch_id, sketch, span``."""
    return spark.read.schema("batch_id bigint, sketch binary, span bigint").parquet(path)


def rolling_distinct(sketches: DataFrame, width: int, name: str = "approx") -> DataFrame:
    """Estimated distinct values of the last ``width`` spans, for each ``span`` that has a sketch.

    Spans are first merged to one sketch each, so what is repeated ``width`` times is small.
    """
    spans = sketches.groupBy("span").agg(F.hll_union_agg("sketch").alias("sketch"))
    reached = spans.select(F.explode(F.sequence(F.col("span"), F.col("span") + width - 1)).alias("to"), "span", "sketch")
    merged = reached.groupBy("to").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(name), F.max("span").alias("last"))
    return merged.filter(F.col("last") == F.col("to")).select(F.col("to").alias("span"), name)

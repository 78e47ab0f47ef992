"""Scoring records: ``name label v0 ... v(F-1)`` lines, whitespace separated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import whitespace_tokens
from tallyline.operators.spec import Spec, encode_features, encode_label


def tokenize_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``tokens`` (whitespace-separated fields) and ``n_tokens``."""
    return (lines.withColumn("tokens", whitespace_tokens(F.col(line_col)))
            .withColumn("n_tokens", F.size("tokens")))


def parse_records(lines: DataFrame, spec: Spec, line_col: str = "line",
                  on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Split records into well-formed coded examples and malformed ones.

    Returns ``(examples, malformed)``.  Examples gain ``name, label, y,
    features``; extra trailing tokens are ignored.  Malformed rows keep their
    input columns plus ``n_tokens`` and ``reason``.  With ``on_error="raise"``
    a record with too few tokens fails the job instead of being set aside.
    """
    if on_error not in ("quarantine", "raise"):
        raise ValueError("on_error must be 'quarantine' or 'raise'")
    need = spec.size + 2
    tok = tokenize_records(lines, line_col)
    if on_error == "raise":
        tok = tok.withColumn("n_tokens", F.when(
            F.col("n_tokens") >= need, F.col("n_tokens")).otherwise(F.raise_error(F.concat(
                F.lit("malformed record with "), F.col("n_tokens").cast("string"),
                F.lit(f" tokens, needs {need}")))).cast("int"))
    good = tok.filter(F.col("n_tokens") >= need)
    examples = good.select(
        *[c for c in lines.columns if c != line_col],
        F.get("tokens", 0).alias("name"),
        F.get("tokens", 1).alias("label"),
        encode_label(F.get("tokens", 1), spec).alias("y"),
        encode_features(F.col("tokens"), spec, start=2).alias("features"),
    )
    malformed = (tok.filter(F.col("n_tokens") < need)
                 .drop("tokens")
                 .withColumn("reason", _too_few(need)))
    return examples, malformed


def _too_few(need: int) -> Column:
    return F.concat(F.lit("has "), F.col("n_tokens").cast("string"), F.lit(f" tokens, needs {need}"))


def tag_records(lines: DataFrame, spec: Spec, line_col: str = "line") -> DataFrame:
    """Every record in one pass: coded if well-formed, else with the reason why it is not.

    Keeps the input columns but for the line and adds ``name, label, y, features`` (null for malformed records),
    ``n_tokens`` and ``reason`` (null for well-formed ones).  A null line has neither codes nor a reason.
    """
    need = spec.size + 2
    good = F.col("n_tokens") >= need
    return tokenize_records(lines, line_col).select(
        *[c for c in lines.columns if c != line_col],
        F.when(good, F.get("tokens", 0)).alias("name"),
        F.when(good, F.get("tokens", 1)).alias("label"),
        F.when(good, encode_label(F.get("tokens", 1), spec)).alias("y"),
        F.when(good, encode_features(F.col("tokens"), spec, start=2)).alias("features"),
        "n_tokens",
        F.when(~good, _too_few(need)).alias("reason"),
    )

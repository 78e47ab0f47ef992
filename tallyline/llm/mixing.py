"""Mix corpus sources to target weights along a tree of domain, language and source.

A token budget goes down the tree: every node shares it among its children by weight.  A child that cannot use its
share, because it holds too few tokens even when repeated, leaves the rest to its siblings; only what all siblings
together cannot use goes to other branches.  Each leaf then takes documents in a seeded order, epoch after epoch,
until its budget is met.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

LEVELS = ("domain", "lang", "source")
NONE = "(none)"
BUCKET_DOCS = 4096


def share_out(budget: float, limits: Mapping[str, float], weights: Mapping[str, float]) -> dict[str, float]:
    """Split a budget by weight, no part above its limit; what full parts leave goes to the others by weight."""
    parts, open_ = {}, {k for k in limits if weights[k] > 0}
    while open_:
        total = sum(weights[k] for k in open_)
        full = {k for k in open_ if limits[k] <= budget * weights[k] / total}
        if not full:
            parts |= {k: budget * weights[k] / total for k in open_}
            break
        parts |= {k: limits[k] for k in full}
        budget -= sum(limits[k] for k in full)
        open_ -= full
    return {k: parts.get(k, 0.0) for k in limits}


def leaf_budgets(tokens: Mapping[tuple[str, ...], int], budget: float, weights: Mapping[tuple[str, ...], float], epochs: int) -> dict[tuple[str, ...], float]:
    """Token budget of each leaf.  ``weights`` are relative among siblings, by path from the top; a path left out has weight 1."""
    limits: dict[tuple[str, ...], float] = defaultdict(float)
    for leaf, n in tokens.items():
        for depth in range(len(leaf) + 1):
            limits[leaf[:depth]] += n * epochs
    children = defaultdict(list)
    for node in limits:
        if node:
            children[node[:-1]].append(node)
    found = {(): min(budget, limits.get((), 0.0))}
    for node in sorted(limits, key=len):
        if node in children:
            below = children[node]
            found |= share_out(found[node], {c: limits[c] for c in below}, {c: weights.get(c, 1.0) for c in below})
    return {leaf: found[leaf] for leaf in tokens}


def _place(seed: int, epoch: Column) -> Column:
    """A document's place in an epoch, the same on every run."""
    return F.xxhash64(F.lit(seed), epoch, "doc_id")


def _small_table(df: DataFrame, rows: list[dict], schema: str) -> DataFrame:
    """A table of a few rows from the driver."""
    return df.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def mix(
    docs: DataFrame, budget: float | None = None, weights: Mapping[tuple[str, ...], float] | None = None,
    epochs: int = 4, seed: int = 17, max_leaves: int = 50_000,
) -> DataFrame:
    """Documents of the mixture: the input's columns and ``epoch`` (from 0), one row for each time a document is taken.

    ``docs`` holds doc_id, n_tokens and the columns of ``LEVELS``; null names form a node of their own.  ``budget``
    is the mixture's size in tokens, by default that of the input.  A leaf takes the shortest run of whole documents
    in its seeded order that meets its budget, so it exceeds it by less than one document.  Documents with one
    doc_id (null is one too) share their place and are taken together.  The tree may have ``max_leaves`` leaves:
    their totals, not documents, pass through the driver.
    """
    path = [F.coalesce(F.col(c).cast("string"), F.lit(NONE)) for c in LEVELS]
    leaf = F.to_json(F.array(*path))
    narrow = docs.select(leaf.alias("leaf"), "doc_id", F.coalesce(F.col("n_tokens"), F.lit(0)).cast("long").alias("n")).checkpoint()
    totals = narrow.groupBy("leaf").agg(F.sum("n").alias("n"), F.count("*").alias("docs")).limit(max_leaves + 1).collect()
    if len(totals) > max_leaves:
        raise ValueError(f"more than {max_leaves} leaves; merge small sources first")
    tokens = {tuple(json.loads(r.leaf)): r.n for r in totals}
    budgets = leaf_budgets(tokens, sum(tokens.values()) if budget is None else budget, weights or {}, epochs)
    plan = []
    for r in totals:
        share, n = budgets[tuple(json.loads(r.leaf))], max(1, r.n)
        whole = min(epochs, int(share // n))
        plan.append({"leaf": r.leaf, "whole": whole, "rest": 0.0 if whole == epochs else share - whole * n, "parts": 1 + r.docs // BUCKET_DOCS})
    plan = F.broadcast(_small_table(docs, plan, "leaf: string, whole: int, rest: double, parts: long"))

    # The last epoch is cut where its running total meets the rest: first by buckets of places, then inside one bucket.
    place = _place(seed, F.col("whole"))
    bucket = F.floor((place / F.lit(2.0**64) + 0.5) * F.col("parts"))
    placed = narrow.join(plan, "leaf").where("rest > 0").select("leaf", "rest", "n", place.alias("place"), bucket.alias("bucket"))
    in_order = W.partitionBy("leaf").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(in_order), F.lit(0))
    cut = placed.groupBy("leaf", "rest", "bucket").agg(F.sum("n").alias("n")).withColumn("before", before)
    cut = cut.where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("n") >= F.col("rest"))).select("leaf", "bucket", "before")
    inside = W.partitionBy("leaf", "bucket").orderBy("place").rangeBetween(W.unboundedPreceding, W.currentRow)
    last = (
        placed.join(F.broadcast(cut), ["leaf", "bucket"]).withColumn("total", F.col("before") + F.sum("n").over(inside))
        .where(F.col("total") >= F.col("rest")).groupBy("leaf").agg(F.min("place").alias("last"))
    )
    chosen = F.broadcast(plan.join(last, "leaf", "left").select(F.col("leaf").alias("_leaf"), F.col("whole").alias("_whole"), F.col("last").alias("_last")))
    times = F.col("_whole") + (F.col("_last").isNotNull() & (_place(seed, F.col("_whole")) <= F.col("_last"))).cast("int")
    taken = docs.drop("epoch").withColumn("_leaf", leaf).join(chosen, "_leaf").withColumn("_times", times).where("_times > 0")
    return taken.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1))).drop("_leaf", "_whole", "_last", "_times")


def with_domain(docs: DataFrame) -> DataFrame:
    """Add n_tokens (words) and domain: ``listing`` if at least every tenth word is a lone bar between cells, else ``prose``."""
    text = F.btrim(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    bars = (F.length(text) - F.length(F.replace(text, F.lit(" | "), F.lit("  ")))).cast("long")
    n = F.when(text == "", 0).otherwise(F.regexp_count(text, F.lit("[\\x20\\x09-\\x0D]+")) + 1)
    return docs.withColumn("n_tokens", n.cast("long")).withColumn("domain", F.when(bars * 10 >= F.greatest(F.col("n_tokens"), F.lit(1)), "listing").otherwise("prose"))

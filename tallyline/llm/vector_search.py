"""Exact top-k inner-product search over integer vectors by branch and bound on column blocks.

Vectors lie in blocks, one dimension after the other.  For a block of queries and a block of candidates the scores
grow by a few dimensions at a time; what the remaining dimensions can add is at most the product of the remaining
lengths of both vectors (Cauchy-Schwarz).  Candidates that cannot reach a query's k-th best score any more are
dropped, and the survivors are compacted before the next dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

STEP = 16


def quantized(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, v): components floor(scale * x); vectors that are null or hold null or non-finite components are left out."""
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(x.isNotNull() & finite & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("v")
    )


def _rest(m: np.ndarray, step: int) -> list[np.ndarray]:
    """Length of each row from every ``step``-th dimension on."""
    return [np.sqrt((m[:, d:].astype(float) ** 2).sum(axis=1)) for d in range(0, m.shape[1] + step, step)]


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, step: int = STEP
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query id, ids, scores) of each query's k best vectors here; equal scores go to smaller ids.

    Sums are exact: float64 holds every integer below 2 ** 53, and the bound is widened by a little more than
    its rounding error.
    """
    order = np.argsort(-(vectors.astype(float) ** 2).sum(axis=0) * (queries.astype(float) ** 2).sum(axis=0), kind="stable")
    queries, columns = queries[:, order].astype(float), np.ascontiguousarray(vectors[:, order].T.astype(float))
    rest_q, rest_v = _rest(queries, step), _rest(columns.T, step)
    first = queries[:, :step] @ columns[:step]
    for i, query in enumerate(queries):
        alive = np.flatnonzero(ids != query_ids[i])
        partial = first[i, alive]
        if len(alive) > k:
            likely = alive[np.argpartition(-partial, k - 1)[:k]]
            floor = (query @ columns[:, likely]).min()
            for b, d in enumerate(range(step, len(query) + step, step), 1):
                bound = partial + rest_q[b][i] * rest_v[b][alive]
                keep = bound * (1 + 1e-9 * np.sign(bound)) + 1e-3 >= floor
                alive, partial = alive[keep], partial[keep]
                if d < len(query):
                    partial = partial + query[d : d + step] @ columns[d : d + step, alive]
        else:
            partial = query @ columns[:, alive]
        best = np.lexsort((ids[alive], -partial))[:k]
        yield query_ids[i], ids[alive][best], partial[best].astype(np.int64)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, block_rows: int = 8192, query_rows: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest integer inner products among the other vectors.

    Both inputs are (vec_id, v) as ``quantized`` makes them.  Every block of queries meets every block of vectors
    once.  Rows that repeat a vec_id with the same vector count once.  Shorter vectors count as padded with
    zeros.  Equal scores rank by smaller vec_id.  An empty input gives an empty result.
    """
    def blocks(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        n = max(1, -(-rows.count() // size))
        block = F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(name)
        return rows.dropDuplicates().groupBy(block).agg(F.collect_list(F.struct("vec_id", "v")).alias(f"{name}_rows")), n

    query_blocks, n_queries = blocks(queries, query_rows, "q")
    vector_blocks, n_vectors = blocks(vectors, block_rows, "b")
    every_query_block = F.sequence(F.lit(0).cast("long"), F.lit(n_queries - 1).cast("long"))
    pairs = vector_blocks.withColumn("q", F.explode(every_query_block)).join(query_blocks, "q")

    def matrix(rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        out = np.zeros((len(rows), width), np.int64)
        for i, r in enumerate(rows):
            out[i, : len(r["v"])] = r["v"]
        return out, np.array([r["vec_id"] for r in rows], np.int64)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for qs, vs in zip(frame["q_rows"], frame["b_rows"], strict=True):
                width = max(1, *(len(r["v"]) for rows in (qs, vs) for r in rows))
                found = list(search_block(*matrix(qs, width), *matrix(vs, width), k))
                yield pd.DataFrame({
                    "query_id": np.repeat([q for q, _, _ in found], [len(ids) for _, ids, _ in found]),
                    "vec_id": np.concatenate([ids for _, ids, _ in found]),
                    "score": np.concatenate([scores for _, _, scores in found]),
                })

    found = pairs.repartition(n_queries * n_vectors, "q", "b").select("q_rows", "b_rows").mapInPandas(
        search, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

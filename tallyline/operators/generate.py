"""Reproducible generated data: word draws, short strings and dataset amplification.

Every random choice is a hash of the seed and the row's own identity, so the
output is the same under retries, speculative execution and any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.random import seeded_draw, seeded_hash
from tallyline.operators.ordering import number_rows

# The five words drawn by the generated-word stream.
DEFAULT_VOCABULARY = ("harbor", "lantern", "meadow", "pepper", "violin")
ALPHABET = "abcde"
RENAME_PREFIX = "testEx"
RENAME_START = 5000
# Rows per block when numbering a shuffled round: a round larger than this is
# numbered by several tasks, split on the leading bits of its 60-bit draws.
TARGET_BLOCK_ROWS = 1 << 20


def random_words(ids: DataFrame, id_col: str = "id", vocabulary: Sequence[str] = DEFAULT_VOCABULARY,
                 seed: int = 42) -> DataFrame:
    """``id, word``: a uniform draw with replacement from ``vocabulary`` per id."""
    vocab = F.array(*[F.lit(w) for w in vocabulary])
    pick = seeded_draw(seed, F.col(id_col), len(vocabulary))
    return ids.select(F.col(id_col).alias("id"), F.get(vocab, pick).alias("word"))


def random_strings(ids: DataFrame, id_col: str = "id", alphabet: str = ALPHABET, max_len: int = 5,
                   seed: int = 42) -> DataFrame:
    """``id, word``: a string of 1 to ``max_len`` letters of ``alphabet``, drawn per id.

    The length and each letter are independent uniform draws keyed by
    ``(seed, id)`` and ``(seed, id, position)``.
    """
    letters = F.array(*[F.lit(c) for c in alphabet])
    ident = F.col(id_col).cast("string")
    length = seeded_draw(f"{seed}:len", ident, max_len) + 1
    chars = F.transform(F.sequence(F.lit(1), length),
                        lambda j: F.get(letters, seeded_draw(f"{seed}:chr", F.concat(ident, F.lit(":"), j),
                                                             len(alphabet))))
    return ids.select(F.col(id_col).alias("id"), F.array_join(chars, "").alias("word"))


def batch_of(id_col: Column, batch_size: int) -> Column:
    return F.floor(id_col / F.lit(batch_size)).cast("bigint")


def amplify(examples: DataFrame, k: int, seed: int = 42, by: Sequence[str] = (),
            prefix: str = RENAME_PREFIX, start: int = RENAME_START) -> DataFrame:
    """The originals followed by ``k`` seeded permutations of them under new names.

    ``examples`` holds ``*by, ord`` (dense from 0 within ``by``) and payload
    columns.  Round 0 keeps the originals in order with their names; round
    ``r`` puts every original exactly once at positions ``0..n-1`` ordered by a
    seeded hash, named ``prefix + (start + (r - 1) * n + pos)``, at new
    ``ord = r * n + pos``.  Copies are made with ``explode`` on each row, so no
    join against a round table is needed; positions are numbered in blocks of
    the draw's leading bits, one block per round unless the round is larger
    than ``TARGET_BLOCK_ROWS``.
    """
    by = list(by)
    key = F.concat_ws(":", *[F.col(c).cast("string") for c in by], F.col("round").cast("string"),
                      F.col("ord").cast("string"))
    copies = (examples.withColumn("round", F.explode(F.sequence(F.lit(1), F.lit(k))))
              .withColumn("_h", seeded_hash(seed, key)))
    if by:
        sizes = examples.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
        sized = copies.join(sizes, by)
    else:  # one group: its size is a scalar subquery
        sized = copies.withColumn("_n", examples.agg(F.count(F.lit(1))).scalar())
    # As many leading bits of the draw as it takes to keep blocks near TARGET_BLOCK_ROWS.
    bits = F.greatest(F.lit(0), F.ceil(F.log2(F.col("_n") / F.lit(TARGET_BLOCK_ROWS)))).cast("int")
    sized = sized.withColumn("_bits", F.least(bits, F.lit(60)))
    numbered = number_rows(sized, [*by, "round"], ["_h", "ord"],
                           F.expr("shiftright(_h, 60 - _bits)"), name="_pos")
    shuffled = numbered.select(
        *[c for c in examples.columns if c not in ("ord", "name")],
        "round",
        ((F.col("round") * F.col("_n")) + F.col("_pos") - 1).alias("ord"),
        F.concat(F.lit(prefix), (F.lit(start) + (F.col("round") - 1) * F.col("_n") + F.col("_pos") - 1)
                 .cast("string")).alias("name"),
    )
    originals = examples.withColumn("round", F.lit(0))
    return originals.unionByName(shuffled).withColumn("round", F.col("round").cast("int"))

"""Join texts whose sets of five-word shingles are alike: MinHash candidates, Bayesian pruning, exact verification.

1. Texts with the same words are one text from here on.
2. Texts that share a band of MinHash values may be alike; connected ones form a neighbourhood.
3. A neighbourhood is compared in pairs of blocks.  Pairs compare more and more MinHash values and are dropped when
   the posterior probability of reaching the threshold falls below a tolerance; the rest compare their shingles.
4. Each block returns the number of links of each text and a forest of links, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallyline.llm.hashing import Words, hash_words, mix, powers, slices

SHINGLE = 5
BANDS, ROWS = 32, 6
HASHES = BANDS * ROWS
STEP = 32
BLOCK = 256
SALTS = 64
# Bytes of text hashed at once; a task needs about 35 times as many.
SLICE = 1 << 20
# Bits of a set of ids that goes to every task: 4 MB, however many ids there are.
BITS = 1 << 25
_BASE = 0xA24BAED4963EE407
_random = np.random.Generator(np.random.PCG64(5))
_MASKS = _random.integers(0, 2**32, HASHES, np.uint32)
_FACTORS = _random.integers(0, 2**31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, text by text, and where each text's begin (with the end).

    A text of fewer than five words has one shingle, all its words; a text without words has none.
    """
    n = np.diff(words.bounds)
    counts = np.where(n == 0, 0, np.maximum(1, n - SHINGLE + 1))
    begins = np.concatenate([[0], np.cumsum(counts)])
    first = np.repeat(words.bounds[:-1] - begins[:-1], counts) + np.arange(begins[-1])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words.hashes * powers(_BASE, len(words.hashes)))])
    last = np.minimum(first + SHINGLE, np.repeat(words.bounds[1:], counts))
    return mix((sums[last] - sums[first]) * powers(pow(_BASE, -1, 2**64), len(words.hashes) + 1)[first]), begins


def signatures(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Texts x HASHES MinHash values, 16 bits of each; all texts must have shingles."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(begins) - 1, HASHES), np.uint16)
    for i in range(HASHES if len(out) else 0):
        out[:, i] = np.minimum.reduceat((short ^ _MASKS[i]) * _FACTORS[i], begins[:-1])
    return out


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """For each number of compared values in steps: the fewest matches that keep a pair.

    With n compared, m equal and a uniform prior, the chance that the similarity reaches t is that of at most m
    successes among n + 1 draws of chance t.
    """
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def similar_pairs(
    a: np.ndarray, b: np.ndarray, signs: np.ndarray, sets: list[np.ndarray], threshold: float, needed: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a text of ``a`` and one of ``b`` whose shingle sets reach the threshold; each pair once if both are the same."""
    matches = np.zeros((len(a), len(b)), np.int32)
    for i in range(STEP):
        matches += signs[a, i][:, None] == signs[b, i][None, :]
    kept = matches >= needed[0]
    x, y = np.nonzero(np.triu(kept, 1) if a is b else kept)
    count, x, y = matches[x, y], a[x], b[y]
    for i, least in enumerate(needed[1:], 1):
        step = slice(i * STEP, (i + 1) * STEP)
        count = count + (signs[x, step] == signs[y, step]).sum(axis=1)
        x, y, count = x[count >= least], y[count >= least], count[count >= least]
    linked = np.zeros(len(x), bool)
    for one in np.unique(x):
        at = np.flatnonzero(x == one)
        others = [sets[k] for k in y[at]]
        sizes = np.array([len(s) for s in others])
        flat, own = np.concatenate(others), sets[one]
        place = np.minimum(np.searchsorted(own, flat), len(own) - 1)
        both = np.add.reduceat(own[place] == flat, np.cumsum(sizes) - sizes, dtype=np.int64)
        linked[at] = both >= threshold * (len(own) + sizes - both) - 1e-9
    return x[linked], y[linked]


def _dealt(table: DataFrame) -> DataFrame:
    """``table`` for a join that deals out both sides by key.

    Tables of texts, links or classes grow with the corpus.  A broadcast would build each of them in the driver first.
    """
    return table.hint("merge")


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts: all rows whose doc_id is in ``ids``, with a few others among them, and the rest.

    Only the first part has to be dealt out, with its texts, for a join with ``ids``.  Every task gets the ids as
    bits; another doc_id meets one of them with a chance of ``ids / BITS``.  Rows without a doc_id are in the rest.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(BITS)) + 1
    bucket, place = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    bits = ids.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    among = F.col("doc_id").isNotNull() & (F.coalesce(F.getbit(byte, (place % 8).cast("int")), F.lit(0)) == 1)
    found = docs.join(F.broadcast(bits), bucket == F.col("_bucket"), "left")
    return found.where(among).select(*docs.columns), found.where(~among).select(*docs.columns)


def components(edges: DataFrame) -> DataFrame:
    """(v, c): every vertex of ``edges`` (a, b) with the smallest vertex it is connected to.

    Each round joins vertices to their first neighbour and contracts the graph.  Neighbours are ordered by number,
    which settles stars around a small vertex at once, and in every other round at random, which shrinks any graph by
    a constant factor.  Tables between rounds are checkpointed.
    """
    edges = edges.select("a", "b").where("a != b").distinct().checkpoint()
    steps: list[DataFrame] = []
    while not steps or not edges.isEmpty():
        salt = F.lit(len(steps))
        order = lambda c, salt=salt, random=len(steps) % 2: F.struct((F.xxhash64(salt, c) if random else F.col(c)).alias("h"), F.col(c).alias("v"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy("a").agg(F.min(order("b")).alias("n")).select(F.col("a").alias("v"), F.least("n", order("a")).v.alias("c")).checkpoint()
        steps.append(step)
        edges = (
            edges.join(_dealt(step.toDF("a", "ca")), "a").join(_dealt(step.toDF("b", "cb")), "b").where("ca != cb")
            .select(F.least("ca", "cb").alias("a"), F.greatest("ca", "cb").alias("b")).distinct().checkpoint()
        )
    found = steps[0]
    for step in steps[1:]:
        found = found.join(_dealt(step.toDF("_v", "_c")), F.col("c") == F.col("_v"), "left").select("v", F.coalesce("_c", "c").alias("c"))
    found = found.checkpoint()
    smallest = found.groupBy("c").agg(F.min("v").alias("least"))
    return found.join(_dealt(smallest), "c").select("v", F.col("least").alias("c"))


def _linked(table: pa.Table, threshold: float, needed: list[int]) -> pa.Table:
    """Links within neighbourhoods, or between two blocks of one: (doc_id, links, root)."""
    sets = []
    for batch in slices(table.select(["text"]).to_batches(), max_bytes=SLICE):
        hashes, begins = shingles(hash_words(batch.column("text")))
        sets += [np.unique(hashes[a:b]) for a, b in zip(begins, begins[1:], strict=False)]
    signs = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, HASHES)
    area, block, i, j = (table.column(c).to_numpy() for c in ("area", "block", "i", "j"))
    links, root = np.zeros(len(sets), np.int64), list(range(len(sets)))

    def top(v: int) -> int:
        while root[v] != v:
            root[v] = root[root[v]]
            v = root[v]
        return v

    ids = table.column("doc_id").to_numpy()
    order = np.lexsort((ids, area))
    for members in np.split(order, np.flatnonzero(np.diff(area[order])) + 1):
        members = members[np.unique(ids[members], return_index=True)[1]]
        if i[members[0]] == j[members[0]]:
            chunks = [members[k : k + BLOCK] for k in range(0, len(members), BLOCK)]
            parts = [(one, two) for k, one in enumerate(chunks) for two in chunks[k:]]
        else:
            parts = [(members[block[members] == i[members]], members[block[members] == j[members]])]
        for one, two in parts:
            x, y = similar_pairs(one, two, signs, sets, threshold, needed)
            np.add.at(links, x, 1)
            np.add.at(links, y, 1)
            for v, w in zip(x.tolist(), y.tolist(), strict=True):
                v, w = sorted((top(v), top(w)), key=ids.__getitem__)
                root[w] = v
    some = np.flatnonzero(links)
    return pa.Table.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(ids[[top(v) for v in some.tolist()]].astype(np.int64))], ["doc_id", "links", "root"])


def near_duplicates(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-5) -> DataFrame:
    """(doc_id, class_id, n_links, n_copies) of every document.

    ``class_id`` is the smallest doc_id that links lead to, ``n_links`` the number of different texts whose shingle
    sets have a Jaccard similarity of ``threshold`` or more with this one, ``n_copies`` the number of documents with
    the same words, this one included.  Texts without words, null ones too, are classes of their own.  Rows without
    a doc_id are left out.  Rows that repeat a doc_id each give a row; they should hold the same text.  A pair at
    the threshold is missed with a chance of about one in 10,000, and less above it.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=SLICE):
            words = hash_words(batch.column("text"))
            hashes, begins = shingles(words)
            some = np.flatnonzero(np.diff(begins))
            signs: list[bytes | None] = [None] * len(batch)
            names: list[bytes | None] = [None] * len(batch)
            # Texts with the same words have the same name: 64 bits of their order, 64 of their shingles.
            ordered = np.concatenate([[np.uint64(0)], np.cumsum(words.hashes * powers(_BASE, len(words.hashes)))])
            ordered = np.diff(ordered[words.bounds]) * powers(pow(_BASE, -1, 2**64), len(words.hashes) + 1)[words.bounds[:-1]]
            alike = np.diff(np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes))])[begins])
            for i, s in zip(some.tolist(), signatures(hashes, np.append(begins[some], begins[-1])), strict=True):
                signs[i], names[i] = s.tobytes(), ordered[i].tobytes() + alike[i].tobytes()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.binary()), pa.array(signs, pa.binary())], ["doc_id", "name", "signature"])

    signed = docs.mapInArrow(sign, "doc_id long, name binary, signature binary").checkpoint()
    texts = signed.where("name is not null").groupBy("name").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"), F.first("signature").alias("signature")).checkpoint()

    width = 2 * ROWS
    bands = texts.select("doc_id", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"), "signature").select(
        "doc_id", F.xxhash64("band", F.substring("signature", F.col("band") * width + 1, F.lit(width))).alias("band")
    )
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a != last").select("band", "a")
    areas = components(bands.join(_dealt(shared), "band").select("a", F.col("doc_id").alias("b"))).toDF("doc_id", "area").checkpoint()

    # Only large neighbourhoods are cut; their number of blocks is repeated by salt, so that no task reads a whole one.
    salts = areas.groupBy("area").agg(F.count("*").alias("size")).where(F.col("size") > 2 * BLOCK).select(
        "area", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    )
    groups = max(1, areas.count() // BLOCK)
    placed = (
        areas.withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(SALTS))).join(_dealt(salts), ["area", "salt"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1))).join(_dealt(texts.select("doc_id", "signature")), "doc_id")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .join(_dealt(split_by_ids(docs, areas)[0]), "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
        .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("area"), F.lit(groups))).otherwise(F.xxhash64("area", "i", "j")))
    )
    needed = least_matches(threshold, tolerance)
    links = placed.select("task", "area", "block", "i", "j", "doc_id", "signature", "text").groupBy("task").applyInArrow(
        lambda table: _linked(table, threshold, needed), "doc_id long, links long, root long"
    ).checkpoint()
    counts = links.groupBy("doc_id").agg(F.sum("links").alias("n_links"))
    classes = components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b"))).toDF("doc_id", "class_id")
    known = texts.drop("signature").join(_dealt(counts), "doc_id", "left").join(_dealt(classes), "doc_id", "left").select(
        "name", "n_copies", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    return signed.select("doc_id", "name").join(_dealt(known), "name", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies")
    )


def keep_one_per_class(docs: DataFrame, **options) -> DataFrame:
    """The document with the smallest doc_id of each class, with its own columns.

    Of rows that repeat a doc_id one stays.  Rows without a doc_id all stay.
    """
    found = near_duplicates(docs.select("doc_id", "text"), **options)
    # Ids that go, and ids of several rows, of which one may stay.
    marked = found.groupBy("doc_id").agg(F.max(F.col("doc_id") != F.col("class_id")).alias("goes"), F.count("*").alias("rows")).where("goes or rows > 1").checkpoint()
    # Columns of the documents stay inside a struct, where no name can clash.
    some, rest = split_by_ids(docs.select("doc_id", F.struct("*").alias("row")), marked)
    place = F.row_number().over(W.partitionBy("doc_id").orderBy("row.text"))
    stay = some.join(_dealt(marked.where("goes").select("doc_id")), "doc_id", "left_anti").withColumn("place", place).where("place = 1")
    return rest.select("row").unionByName(stay.select("row")).select("row.*")

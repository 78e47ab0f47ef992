"""Remove passages that occur earlier in the corpus, by windows of words compared exactly over all documents.

Neighbouring windows mostly share a minimiser, the smallest hash among their short word groups.  Such a run of windows
travels as one packed string to the bucket of its minimiser, where sorting finds the first place of every window.
Minimisers that occur once in the corpus hold no repeated window and never travel.  Windows below very common
minimisers are dealt out one by one instead, so that no bucket grows with a single phrase.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.hashing import Words, hash_words, mix, powers, slices

WINDOW = 20
GROUP = 8
COMMON = 4096
BUCKET_RUNS = 1 << 15
_BASES = (0xA24BAED4963EE407, 0x9FB21C651E98DF25)
NO_ID = 2**63 - 1


class Filter(NamedTuple):
    """Which slots of minimisers occur twice or more, and which are common: bitmaps of a fixed size."""

    bits: int
    repeated: np.ndarray
    common: np.ndarray

    def has(self, which: np.ndarray, keys: np.ndarray) -> np.ndarray:
        slot = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        return (which[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def word_groups(hashes: np.ndarray, size: int, base: int = _BASES[0]) -> np.ndarray:
    """Hash of every ``size`` consecutive words."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers(base, len(hashes)))])
    return mix((sums[size:] - sums[:-size]) * powers(pow(base, -1, 2**64), len(hashes))[: len(hashes) - size + 1])


def minimisers(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, minimiser, its place) of every window that lies within one text."""
    groups = word_groups(words.hashes, GROUP)
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    windows = np.flatnonzero(np.arange(len(ends)) + WINDOW <= ends)
    span = WINDOW - GROUP + 1
    if not len(windows):
        return windows, np.zeros(0, np.uint64), windows
    least, width = groups, 1
    while width * 2 <= span:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[windows], least[windows + span - width])
    place = windows + span - 1
    for step in range(span - 2, -1, -1):
        place = np.where(groups[windows + step] == least, windows + step, place)
    return windows, least, place


def spaced(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All words with one space after each, and where each word begins (with the end)."""
    lengths = words.ends - words.starts
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])
    out = np.full(begins[-1], 32, np.uint8)
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(begins[:-1], lengths) + inside] = words.data[np.repeat(words.starts, lengths) + inside]
    return out, begins


def repeat_filter(texts: DataFrame, bits: int) -> tuple[Filter, int]:
    """Count every minimiser of the corpus; also how many places repeated ones have."""
    chunk = 17

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, least, place = minimisers(hash_words(batch.column("text")))
            new = np.ones(len(place), bool)
            new[1:] = place[1:] != place[:-1]
            key, n = np.unique(least[new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])

    def pack(table: pa.Table) -> pa.Table:
        key, n = table.column("key").to_numpy().view(np.uint64), table.column("n").to_numpy()
        slot = (key >> np.uint64(64 - bits)).astype(np.int64) % (1 << chunk)
        maps = []
        for chosen in (slot, slot[n >= COMMON]):
            flags = np.zeros(1 << chunk, bool)
            flags[chosen] = True
            maps.append(pa.array([np.packbits(flags, bitorder="little").tobytes() if len(chosen) else b""], pa.binary()))
        return pa.Table.from_arrays([pa.array([table.column("chunk")[0].as_py()]), *maps, pa.array([int(n.sum())])], ["chunk", "repeated", "common", "places"])

    counts = texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1")
    packed = counts.withColumn("chunk", F.shiftrightunsigned("key", 64 - bits + chunk)).groupBy("chunk").applyInArrow(pack, "chunk long, repeated binary, common binary, places long")
    repeated, common, places = np.zeros(1 << (bits - 3), np.uint8), np.zeros(1 << (bits - 3), np.uint8), 0
    for r in packed.collect():
        at = slice(r.chunk << (chunk - 3), (r.chunk + 1) << (chunk - 3))
        for bitmap, part in ((repeated, r.repeated), (common, r.common)):
            if part:
                bitmap[at] = np.frombuffer(part, np.uint8)
        places += r.places
    return Filter(bits, repeated, common), places


def _first_places(table: pa.Table) -> pa.Table:
    """Where each distinct window of a bucket's strings comes first: (doc_id, first window, number of windows)."""
    words = hash_words(table.column("run").combine_chunks())
    keys = [word_groups(words.hashes, WINDOW, base) for base in _BASES]
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    windows = np.flatnonzero(np.arange(len(ends)) + WINDOW <= ends)
    run = words.text_of_word()[windows]
    doc = table.column("doc_id").to_numpy()[run]
    place = table.column("first").to_numpy()[run] + windows - words.bounds[run]
    order = np.lexsort((place, doc, keys[1][windows], keys[0][windows]))
    a, b = keys[0][windows][order], keys[1][windows][order]
    new = np.ones(len(order), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    doc, place = doc[order[new]], place[order[new]]
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order]
    cut = np.ones(len(doc), bool)
    cut[1:] = (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + 1)
    at = np.flatnonzero(cut)
    return pa.Table.from_arrays([pa.array(doc[at]), pa.array(place[at]), pa.array(np.diff([*at, len(doc)]))], ["doc_id", "place", "n"])


def remove_repeats(docs: DataFrame, filter_bits: int = 27, with_text: bool = True) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256, text) of every whole text.

    A word goes if one of the windows of 20 words over it also starts earlier: in a document with a smaller id, or
    before it in the same document.  ``text`` (left out without ``with_text``) joins the words that stay by one
    space, and the checksum is that of its bytes.  Windows are judged on the input.  A null text has no words.  A null doc_id
    counts as the largest.  Rows that share a doc_id count as one place: they lose nothing to each other.
    ``filter_bits`` sizes the filter of minimisers; a small one costs time, never results.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string"))
    found, places = repeat_filter(docs.select("text"), filter_bits)
    shared = docs.sparkSession.sparkContext.broadcast(found)

    def travelling(words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Windows that may be repeated, and their keys."""
        windows, least, _ = minimisers(words)
        some = shared.value.has(shared.value.repeated, least)
        windows, least = windows[some], least[some]
        common = np.flatnonzero(shared.value.has(shared.value.common, least))
        if len(common):
            least[common] = word_groups(words.hashes, WINDOW)[windows[common]]
        return windows, least

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = hash_words(batch.column("text"))
            windows, keys = travelling(words)
            text = words.text_of_word()[windows]
            new = np.ones(len(windows), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (windows[1:] != windows[:-1] + 1) | (text[1:] != text[:-1])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(windows))[: len(first)] - 1
            out, begins = spaced(words)
            out = out.tobytes()
            runs = [out[a:b] for a, b in zip(begins[windows[first]].tolist(), (begins[windows[last] + WINDOW] - 1).tolist(), strict=True)]
            # Of the same strings in a batch only the first place travels, so common passages stay small.
            places: dict[bytes, tuple[int, int, int]] = {}
            doc = np.array(batch.column("doc_id"))[text[first]].tolist()
            bucket = (keys[first] % np.uint64(buckets)).tolist()
            for run, *place in zip(runs, doc, (windows[first] - words.bounds[text[first]]).tolist(), bucket, strict=True):
                if run not in places or tuple(place) < places[run]:
                    places[run] = tuple(place)
            columns = list(zip(*places.values(), strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(places), pa.binary()).cast(pa.string()), *[pa.array(c, pa.int64()) for c in columns]], ["run", "doc_id", "first", "bucket"]
            )

    buckets = 1 + places // BUCKET_RUNS
    runs = docs.mapInArrow(pack, "run string, doc_id long, first long, bucket long")
    firsts = runs.groupBy("bucket").applyInArrow(_first_places, "doc_id long, place long, n long")
    kept = firsts.groupBy("doc_id").agg(F.collect_list("place").alias("places"), F.collect_list("n").alias("lengths"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = hash_words(batch.column("text"))
            windows, _ = travelling(words)
            repeated = np.zeros(len(words.hashes) + 1, bool)
            repeated[windows] = True
            for i, (places, lengths) in enumerate(zip(batch.column("places"), batch.column("lengths"), strict=True)):
                if places.is_valid:
                    for a, n in zip(places.values.to_numpy() + words.bounds[i], lengths.values.to_numpy(), strict=True):
                        repeated[a : a + n] = False
            steps = repeated.astype(np.int32)
            steps[WINDOW:] -= repeated[:-WINDOW]
            stays = np.cumsum(steps)[:-1] == 0
            out, begins = spaced(words)
            bytes_of = np.diff(begins)
            out = out[np.repeat(stays, bytes_of)].tobytes()
            ends = np.concatenate([[0], np.cumsum(np.where(stays, bytes_of, 0))])[words.bounds].tolist()
            texts = [out[a : max(a, b - 1)] for a, b in zip(ends, ends[1:], strict=False)]
            n_kept = np.diff(np.concatenate([[0], np.cumsum(stays)])[words.bounds])
            n_words = np.diff(words.bounds)
            columns = [batch.column("doc_id"), pa.array(n_words), pa.array(n_words - n_kept), pa.array([hashlib.sha256(t).hexdigest() for t in texts])]
            if with_text:
                columns.append(pa.array(texts, pa.binary()).cast(pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_sha256", "text"][: len(columns)])

    kinds = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", text string" * with_text
    return docs.join(kept, "doc_id", "left").mapInArrow(remove, kinds).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))

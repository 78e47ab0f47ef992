"""Stretches of a text that repeat the same words over and over, found exactly and collapsed to one copy.

Two places of a text that go on alike for many words belong to one class.  Classes are united from the longest common
continuation to the shortest, each with its places in order.  Where two places become neighbours in a class, and lie no
further apart than they go on alike, the words between them repeat: a run whose smallest period is their distance.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.hashing import Words, hash_words, mix, slices
from tallyline.llm.repeated_passages import spaced, word_groups

MIN_LENGTH = 24
MIN_PERIODS = 3
_SEPARATORS = np.uint64(0x9E3779B97F4A7C15)


def least_continuation(min_length: int, min_periods: int) -> int:
    """The fewest words for which a run's first two copies go on alike, over all periods."""
    return min(max(min_length - q, (min_periods - 1) * q) for q in range(1, min_length + 1))


def suffix_order(ids: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places so ordered that those that go on alike for longer lie closer, and the ranks for 1, 2, 4, ... words.

    Each step doubles the words that are compared, by the ranks of the places further on.  The last word occurs once.
    """
    tied = np.argsort(ids, kind="stable")
    keys, group, found = ids[tied], np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
    rank, steps = np.zeros(len(ids), np.int32), []
    while len(tied):
        slot = np.arange(len(tied))
        first_of_group, first = np.ones(len(tied), bool), np.ones(len(tied), bool)
        first_of_group[1:] = group[1:] != group[:-1]
        first[1:] = first_of_group[1:] | (keys[1:] != keys[:-1])
        group += np.maximum.accumulate(np.where(first, slot, 0)) - np.maximum.accumulate(np.where(first_of_group, slot, 0))
        rank[tied] = group
        alone = first & np.append(first[1:], True)
        found[group[alone]] = tied[alone]
        tied, group = tied[~alone], group[~alone]
        keys = rank[tied + (1 << len(steps))]
        steps.append(rank.copy())
        order = np.lexsort((keys, group))
        tied, group, keys = tied[order], group[order], keys[order]
    return found, steps


def common_words(ordered: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """For how many words neighbours of a suffix order go on alike."""
    alike = np.zeros(max(0, len(ordered) - 1), np.int64)
    for k in reversed(range(len(steps))):
        alike += (steps[k][ordered[:-1] + alike] == steps[k][ordered[1:] + alike]).astype(np.int64) << k
    return alike


def runs_from_classes(ids: np.ndarray, places: list[int], alike: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of every run, by uniting neighbours of the suffix order, longest continuation first."""
    leader = list(range(len(places)))
    members = [[i] for i in places]

    def find(k: int) -> int:
        while leader[k] != k:
            leader[k] = leader[leader[k]]
            k = leader[k]
        return k

    def still_neighbours(pairs: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
        for k, i, j in pairs:
            places_of_class = members[find(k)]
            if places_of_class[bisect(places_of_class, i)] == j:
                yield i, j - i + last, j - i

    # Unions of equal length count as one: only then is it clear which places are neighbours.
    found, last = [], 0
    unions = np.argsort(-alike, kind="stable")[: np.count_nonzero(alike >= least)]
    for k, n in zip(unions.tolist(), alike[unions].tolist(), strict=True):
        if n != last:
            yield from still_neighbours(found)
            found, last = [], n
        small, large = find(k), find(k + 1)
        if len(members[small]) > len(members[large]):
            small, large = large, small
        few, many = members[small], members[large]
        pairs = []
        for at, i in enumerate(few):
            right = bisect(many, i)
            if right and (not at or few[at - 1] < many[right - 1]):
                pairs.append((many[right - 1], i))
            if right < len(many) and (at + 1 == len(few) or few[at + 1] > many[right]):
                pairs.append((i, many[right]))
        for i, j in pairs:
            # A run begins where the words before its first two copies differ.
            if j - i <= n and ids[i - 1] != ids[j - 1]:
                found.append((k, i, j))
        for i in few:
            insort(many, i)
        leader[small], members[small] = large, []
    yield from still_neighbours(found)


def find_runs(words: Words, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int, int]]:
    """(text, start, length, period) of every run in a batch of texts, by text, start and period."""
    least = least_continuation(min_length, min_periods)
    text = words.text_of_word()
    # The same word gets another number in each text, and a word of its own before each text and after the last keeps them apart.
    ids = mix(np.arange(len(text) + len(words.bounds), dtype=np.uint64) + _SEPARATORS)
    text_at = np.append(np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds) + 1), len(words.bounds) - 1)
    ids[np.arange(len(text)) + text + 1] = mix(words.hashes ^ mix(text.astype(np.uint64)))
    # Only texts in which enough consecutive words occur twice can hold a run.
    windows = word_groups(ids, least)
    order = np.argsort(windows)
    twice = order[:-1][windows[order][1:] == windows[order][:-1]]
    chosen = np.isin(text_at, text_at[twice])
    chosen[-1] = True
    text_at, ids = text_at[chosen], ids[chosen]
    ordered, steps = suffix_order(ids)
    begins = np.searchsorted(text_at, text_at) + 1
    runs = []
    for start, length, period in runs_from_classes(ids, ordered.tolist(), common_words(ordered, steps), least):
        if length >= max(min_length, min_periods * period):
            runs.append((int(text_at[start]), int(start - begins[start]), length, period))
    return sorted(runs, key=lambda run: (run[0], run[1], run[3]))


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> DataFrame:
    """(doc_id, runs, text) of every whole text: its runs of repeated words, and the text with one copy of each.

    A run is a stretch of at least ``min_length`` words and ``min_periods`` times its smallest period, with words one
    period apart equal, that no neighbouring word extends.  ``runs`` is an array of (start, length, period) in words from
    0, by start and period.  ``text`` joins by one space the words that lie in no run after its first period.  A null
    text has no words and counts as empty.  Repeated rows and rows without a doc_id are rows of their own; other columns
    are ignored.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=1 << 20):
            words = hash_words(batch.column("text"))
            runs: list[list[tuple[int, int, int]]] = [[] for _ in range(batch.num_rows)]
            repeated = np.zeros(len(words.hashes) + 1, np.int32)
            for which, start, length, period in find_runs(words, min_length, min_periods):
                runs[which].append((start, length, period))
                repeated[words.bounds[which] + start + period] += 1
                repeated[words.bounds[which] + start + length] -= 1
            stays = np.cumsum(repeated)[:-1] == 0
            out, begins = spaced(words)
            sizes = np.diff(begins)
            out = out[np.repeat(stays, sizes)].tobytes()
            ends = np.concatenate([[0], np.cumsum(np.where(stays, sizes, 0))])[words.bounds].tolist()
            texts = [out[a : max(a, b - 1)] for a, b in zip(ends, ends[1:], strict=False)]
            spans = pa.array([[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in runs], _RUNS)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), spans, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")


_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def describe_runs(collapsed: DataFrame) -> DataFrame:
    """One row per text of ``collapse_runs``: number of runs, the one with most periods, and checksums of runs and text.

    Of runs with equally many periods the first counts, then the shortest period; without a run these columns are null.
    """
    ranked = F.transform("runs", lambda r: F.struct((r.length / r.period).alias("times"), (-r.start).alias("first"), (-r.period).alias("shortest"), r.alias("run")))
    line = lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))
    best = F.col("best")
    return collapsed.withColumn("best", F.array_max(ranked)["run"]).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best.start.alias("start"),
        best.length.alias("length"),
        best.period.alias("period"),
        F.floor(1000 * best.length / best.period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )

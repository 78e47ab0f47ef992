"""Toxic passages as maximum-scoring segments of word log-odds.

Words get the log-odds of toxic against other labelled documents under a Dirichlet prior; words outside the lexicon
cost a little.  A linear scan finds every maximal segment of a text.  How far a segment's score exceeds what chance
gives in a text of that length (an extreme-value law) is its evidence; the labels turn the best evidence of a text
into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.hashing import Table, letter_words, slices

DRIFT = 0.25


class Model(NamedTuple):
    """Lexicon (word hashes, scores), the extreme-value law (rate, log_k), and chance of toxicity by evidence."""

    words: Table
    scores: np.ndarray
    rate: float
    log_k: float
    evidence: np.ndarray
    chance: np.ndarray

    def excess(self, score: float, n_words: int) -> float:
        """Minus the log of the number of segments this good that chance gives a text of ``n_words`` words."""
        return self.rate * score - self.log_k - log(max(1, n_words))


def segments(places: list[int], scores: list[float], drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal segments (first word, last word, score): scored words at ``places``, each other word costs ``drift``.

    The linear-time scan of Ruzzo and Tompa over the scored words.
    """
    found: list[list[float]] = []  # first, last, sum before, sum after
    total, last = 0.0, -1
    for place, score in zip(places, scores, strict=True):
        before = total - drift * (place - last - 1)
        total, last = before + score, place
        if score <= 0:
            continue
        new = [place, place, before, total]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j -= 1
            if j < 0 or found[j][3] >= new[3]:
                found.append(new)
                break
            new = [found[j][0], place, found[j][2], total]
            del found[j:]
    return [(int(a), int(b), after - before) for a, b, before, after in found]


def _scan(batch: pa.RecordBatch, words: Table, scores: np.ndarray):
    """(number of words, segments, function from a segment to its text) of each text."""
    found = letter_words(batch.column("text"))
    entries = words.find(found.hashes)
    hits = np.flatnonzero(entries >= 0)
    cuts = np.searchsorted(hits, found.bounds)
    for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        first = found.bounds[i]
        text = lambda s, first=first: bytes(found.data[found.starts[first + s[0]] : found.ends[first + s[1]]]).decode()
        places = (hits[a:b] - first).tolist()
        yield int(found.bounds[i + 1] - first), segments(places, scores[entries[hits[a:b]]].tolist()) if places else [], text


def _monotone(weights: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Non-decreasing values closest to the means (pooling neighbours that are out of order)."""
    blocks: list[list[float]] = []
    for w, m in zip(weights, means, strict=True):
        blocks.append([w, m, 1])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            w2, m2, n2 = blocks.pop()
            w1, m1, n1 = blocks[-1]
            blocks[-1] = [w1 + w2, (w1 * m1 + w2 * m2) / (w1 + w2), n1 + n2]
    return np.repeat([b[1] for b in blocks], [int(b[2]) for b in blocks])


def some_rows(labels: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows of ``labels``, drawn one by one; all of them if there are no more."""
    share = most / max(1, labels.count())
    return labels if share >= 1 else labels.where(F.rand(9) < share).checkpoint()


def train(labelled: DataFrame, prior: float = 100.0, min_docs: int = 3, min_z: float = 4.0) -> Model:
    """Learn from all rows of ``labelled`` (text, toxic 0/1); rows without a label are left out.

    ``prior`` is the weight of the Dirichlet prior in documents, spread by how common a word is.  The lexicon holds
    all words in at least ``min_docs`` toxic documents whose log-odds lie ``min_z`` standard errors above 0.  Without
    toxic or other documents the lexicon is empty.
    """
    labelled = labelled.where(F.col("toxic").isNotNull()).select(F.col("text").cast("string"), (F.col("toxic") > 0).alias("toxic"))
    sizes = labelled.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other")).first()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, toxic = letter_words(batch.column("text")), np.array(batch.column("toxic").to_pylist(), bool)
            text = words.text_of_word()
            order = np.lexsort((text, words.hashes))
            word, text = words.hashes[order], text[order]
            new = np.ones(len(word), bool)
            new[1:] = (word[1:] != word[:-1]) | (text[1:] != text[:-1])
            distinct, which = np.unique(word[new], return_inverse=True)
            in_toxic = np.bincount(which, toxic[text[new]], len(distinct)).astype(np.int64)
            in_all = np.bincount(which, minlength=len(distinct))
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(in_toxic), pa.array(in_all - in_toxic)], ["word", "toxic", "other"])

    odds = lambda n, size: F.log((F.col(n) + F.col("a")) / (size + prior - F.col(n) - F.col("a")))
    lexicon = (
        labelled.mapInArrow(count, "word long, toxic long, other long")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where(F.col("toxic") >= min_docs)
        .withColumn("a", prior * (F.col("toxic") + F.col("other")) / (sizes.toxic + sizes.other + 1))
        .withColumn("score", odds("toxic", sizes.toxic + 1) - odds("other", sizes.other + 1))
        .withColumn("z", F.col("score") / F.sqrt(1 / (F.col("toxic") + F.col("a")) + 1 / (F.col("other") + F.col("a"))))
        .where(F.col("z") >= min_z).orderBy(F.desc("z"), "word").collect()
    ) if sizes.toxic and sizes.other else []
    words = Table(np.array([r.word for r in lexicon], np.int64).view(np.uint64))
    scores = np.array([r.score for r in lexicon], float)
    shared = labelled.sparkSession.sparkContext.broadcast((words, scores))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [(n, max((s[2] for s in segs), default=0.0)) for n, segs, _ in _scan(batch, *shared.value)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([n for n, _ in found]), pa.array([s for _, s in found], pa.float64())], ["toxic", "n", "score"])

    judged = labelled.mapInArrow(best, "toxic boolean, n long, score double").checkpoint()
    # Chance: words of the lexicon fall independently into other documents, as often as they do there.
    other = ~F.col("toxic")
    n_words = judged.where(other).agg(F.sum("n")).first()[0] or 1
    rates = np.array([r.other + 0.5 for r in lexicon]) / n_words
    rate, low, high = 1.0, 1e-3, 10.0
    for _ in range(60):
        rate = (low + high) / 2
        grown = (1 - rates.sum()) * exp(-rate * DRIFT) + (rates * np.exp(rate * scores)).sum()
        low, high = (rate, high) if grown < 1 else (low, rate)
    seen = judged.where(other).agg(F.avg((F.col("score") > 0).cast("double")).alias("hit"), F.avg("n").alias("n")).first()
    expected = -log(max(1e-9, 1 - (seen.hit or 0.0)))
    log_k = log(max(1e-9, expected)) - log(max(1.0, seen.n or 1.0)) + rate * float(scores.min(initial=5.0))
    model = Model(words, scores, rate, log_k, np.zeros(1), np.zeros(1))
    excess = F.when(F.col("score") > 0, F.greatest(F.lit(-20.0), F.least(F.lit(60.0), rate * F.col("score") - log_k - F.log(F.greatest(F.col("n"), F.lit(1)))))).otherwise(-21.0)
    bins = judged.groupBy(F.round(excess * 2).alias("bin")).agg(F.count("*").alias("n"), F.avg(F.col("toxic").cast("double")).alias("toxic")).orderBy("bin").collect()
    if not bins:
        return model
    n = np.array([r.n for r in bins], float)
    means = (np.array([r.toxic for r in bins]) * n + 0.1) / (n + 1)
    return model._replace(evidence=np.array([r.bin / 2 for r in bins]), chance=_monotone(n, means))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score, passages) of every whole text.

    ``passages`` are the segments that chance gives less than once in such a text: first and last letter run,
    evidence, and the words between in lower case.  ``score`` is the chance that a label calls the text toxic.  Null
    and empty texts have no passage and get the score of texts without one.  Rows are judged one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("evidence", pa.float64()), ("words", pa.string())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in slices(batches):
            best, passages = [], []
            for n, found, text in _scan(batch, m.words, m.scores):
                excess = [m.excess(s[2], n) for s in found]
                best.append(min(60.0, max([-20.0, *excess])) if excess else -21.0)
                passages.append([{"first": s[0], "last": s[1], "evidence": e, "words": text(s)} for s, e in zip(found, excess, strict=True) if e > 0])
            chance = np.interp(best, m.evidence, m.chance)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance), pa.array(passages, pa.list_(passage))], ["doc_id", "score", "passages"])

    kinds = "doc_id long, score double, passages array<struct<first: long, last: long, evidence: double, words: string>>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(judge, kinds)

"""Language identification by unigram models over subword pieces, with every segmentation of a word counted.

Each language has a probability for each piece of a fixed public vocabulary.  A word's probability is the sum over
all ways to cut it into pieces, which a forward recursion computes; no best cut is chosen.  Expectation-maximisation
learns the piece probabilities from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.hashing import Ranges, Table, Words, hash_tokens, letter_words, slices

UNKNOWN = 1e-7
# Keeps products of piece probabilities near 1; the factor is the same for all languages and cancels.
PER_BYTE = 16.0
_WORD_START = np.uint64(0x5851F42D4C957F2D)
NO_LETTERS = "und"


class Vocabulary:
    """Lower-case letter pieces; pieces that begin a word are entries of their own."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = sorted({model.id_to_piece(i) for i in range(model.get_piece_size())})
        pieces = [p for p in pieces if (q := p.removeprefix("▁")).isalpha() and q == q.lower()]
        first = np.array([p[0] == "▁" for p in pieces])
        hashes = hash_tokens([p.removeprefix("▁") for p in pieces])
        self.size = len(pieces)
        self.table = Table(np.where(first, hashes ^ _WORD_START, hashes))
        self.lengths = np.array([len(p.removeprefix("▁").encode()) for p in pieces])
        self.longest = int(self.lengths.max(initial=1))


@cache
def vocabulary(model_path: str) -> Vocabulary:
    return Vocabulary(model_path)


class Lattice:
    """All segmentations of distinct words, longest word first."""

    def __init__(self, words: Words, chosen: np.ndarray, vocab: Vocabulary):
        lengths = (words.ends - words.starts)[chosen]
        self.order = np.argsort(-lengths, kind="stable")
        self.starts, self.lengths = words.starts[chosen][self.order], lengths[self.order]
        self.longest = int(self.lengths[0]) if len(chosen) else 0
        self.active = np.searchsorted(-self.lengths, -np.arange(self.longest + 2), side="right")
        self.ranges, self.vocab = Ranges(words.data), vocab

    def edges(self, end: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(piece length, words, pieces) of the pieces that end after ``end`` bytes."""
        starts = self.starts[: self.active[end]]
        for k in range(1, min(end, self.vocab.longest) + 1):
            hashes = self.ranges.hash(starts + (end - k), starts + end)
            pieces = self.vocab.table.find(hashes ^ _WORD_START if k == end else hashes)
            found = np.flatnonzero(pieces >= 0)
            yield k, found, pieces[found]

    def _scale(self, start: int, end: int, scales: list[np.ndarray]) -> np.ndarray | None:
        """What sums at ``start`` are divided by at ``end``: a new scale begins every ``longest`` bytes."""
        block = end // self.vocab.longest
        return scales[block] if start // self.vocab.longest < block else None

    def forward(self, weights: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Sums over the segmentations of the first i bytes, for i from 0 to the longest word, and their scales: words x languages."""
        sums, scales = [np.ones((len(self.starts), weights.shape[1]))], [np.ones((len(self.starts), weights.shape[1]))]
        for end in range(1, self.longest + 1):
            new = end % self.vocab.longest == 0
            divided = lambda start, rows, end=end, new=new: (
                sums[start][rows] if new or (scale := self._scale(start, end, scales)) is None else sums[start][rows] / scale[rows])
            here = divided(end - 1, slice(self.active[end])) * (UNKNOWN * PER_BYTE)
            for k, found, pieces in self.edges(end):
                here[found] += divided(end - k, found) * weights[pieces]
            if new:  # the sums here become 1
                scales.append(here)
                here = np.ones_like(here)
            sums.append(here)
        return sums, scales

    def logs(self, sums: list[np.ndarray], scales: list[np.ndarray]) -> np.ndarray:
        """Log of each word's sum, in the order that the words were given."""
        out = np.zeros((len(self.starts), sums[0].shape[1]))
        for scale in scales[1:]:
            out[: len(scale)] += np.log(scale)
        for end in range(self.longest + 1):
            done = slice(self.active[end + 1], self.active[end])
            out[done] += np.log(sums[end][done])
        given = np.empty_like(out)
        given[self.order] = out
        return given

    def expected(self, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece by language, when word i occurs counts[i] times: forward and backward sums."""
        sums, scales = self.forward(weights)
        counts = counts[self.order]
        after = [np.zeros_like(s) for s in sums]
        uses = np.zeros_like(weights)
        for end in range(self.longest, 0, -1):
            done = slice(self.active[end + 1], self.active[end])
            after[end][done] = counts[done] / sums[end][done]
            scale = self._scale(end - 1, end, scales)
            after[end - 1][: self.active[end]] += after[end] * (UNKNOWN * PER_BYTE) / (1 if scale is None else scale[: self.active[end]])
            for k, found, pieces in self.edges(end):
                scale = self._scale(end - k, end, scales)
                flow = after[end][found] * weights[pieces] / (1 if scale is None else scale[found])
                after[end - k][found] += flow
                np.add.at(uses, pieces, flow * sums[end - k][found])
        return uses


def _weights(probabilities: np.ndarray, vocab: Vocabulary) -> np.ndarray:
    return probabilities * PER_BYTE ** vocab.lengths[:, None]


def train(labelled: DataFrame, model_path: str, per_language: int = 1500, rounds: int = 3) -> tuple[list[str], np.ndarray]:
    """(languages, pieces x languages probabilities) from ``labelled`` (text, lang).

    Fits on about ``per_language`` documents of each language, chosen by a hash of the text; rows without a text or
    language are left out.  Each round adds up expected piece counts over all partitions.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    langs, vocab = sorted(counts), vocabulary(model_path)
    if not langs:
        return [], np.zeros((vocab.size, 0))
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, per_language / n)).otherwise(share)
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).select("text", "lang")
    sample = sample.repartition(4 * len(langs)).checkpoint()
    probabilities = np.full((vocab.size, len(langs)), 1.0 / vocab.size)
    for _ in range(rounds):
        shared = sample.sparkSession.sparkContext.broadcast(_weights(probabilities, vocab))

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            uses = np.zeros(shared.value.shape)
            for batch in slices(batches):
                words = letter_words(batch.column("text"))
                lang = np.searchsorted(langs, batch.column("lang").to_pylist())
                _, chosen, which = np.unique(words.hashes, return_index=True, return_inverse=True)
                found = np.zeros((len(chosen), len(langs)))
                np.add.at(found, (which, lang[words.text_of_word()]), 1)
                uses += Lattice(words, chosen, vocabulary(model_path)).expected(shared.value, found)
            piece, lang = np.nonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(uses[piece, lang])], ["piece", "lang", "uses"])

        uses = np.full(probabilities.shape, 0.01)
        for r in sample.mapInArrow(expect, "piece long, lang long, uses double").groupBy("piece", "lang").agg(F.sum("uses").alias("uses")).collect():
            uses[r.piece, r.lang] += r.uses
        probabilities = uses / uses.sum(axis=0)
    return langs, probabilities


def identify(docs: DataFrame, langs: list[str], probabilities: np.ndarray, model_path: str) -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text; the score is the posterior probability, all languages being as likely before.

    A text that is null or has no letter gets ``und`` and score 0, as does every text when no language was learned.
    Rows are judged one by one, so repeated or null ids stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_weights(probabilities, vocabulary(model_path)))
    names = np.array([*langs, NO_LETTERS], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = letter_words(batch.column("text"))
            best, score = np.full(len(batch), len(langs)), np.zeros(len(batch))
            if langs and len(words.hashes):
                _, chosen, which = np.unique(words.hashes, return_index=True, return_inverse=True)
                lattice = Lattice(words, chosen, vocabulary(model_path))
                logs = lattice.logs(*lattice.forward(shared.value))[which]
                some = np.flatnonzero(np.diff(words.bounds))
                sums = np.add.reduceat(logs, words.bounds[some], axis=0)
                best[some] = sums.argmax(axis=1)
                score[some] = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(predict, "doc_id long, lang_pred string, score double")

"""Hidden Markov language model over whole texts, next to an exact add-0.1 unigram model.

Latent states emit symbols: a frequent word, the end of the text, or the class of a rarer word (by its last two
bytes), which the exact unigram model then tells apart within its class.  Baum-Welch steps add up expected counts over
all partitions.  A scaled forward recursion gives each text's exact likelihood.

Unigram counts cover every word.  Frequent words are counted in place; of rarer words one row for each text and word
travels to be counted, and each text adds up what it owes to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt, log, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.hashing import Table, hash_words, mix, slices

CLASSES = 256
SMOOTHING = 0.1
# Bytes of text that a task takes at once: to hash words, and to run the model, which is slow on few texts.
WORDS_SLICE = 1 << 20
MODEL_SLICE = 2 << 20


class Symbols(NamedTuple):
    """Symbols of a batch of texts by position: all first symbols, then all second ones, ..., longest text first."""

    order: np.ndarray
    widths: np.ndarray
    symbols: np.ndarray


class Model(NamedTuple):
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # symbols x states


def word_classes(words) -> np.ndarray:
    """Class of each word: a hash of its last two bytes."""
    last = words.data[words.ends - 1].astype(np.uint64)
    before = np.where(words.ends - words.starts > 1, words.data[words.ends - 2], 0).astype(np.uint64)
    return (mix(last * np.uint64(256) + before + np.uint64(1)) % np.uint64(CLASSES)).astype(np.int64)


def read_symbols(texts: pa.Array, frequent: Table):
    """(words, symbol of each word, Symbols).  Ids: frequent words, then classes, then the end."""
    words = hash_words(texts, lower=True)
    found = frequent.find(words.hashes).astype(np.int64)
    n = len(frequent.hashes) - 1
    of_word = np.where(found >= 0, found, n + word_classes(words))
    lengths = np.diff(words.bounds) + 1
    flat = np.full(lengths.sum(), n + CLASSES)
    flat[np.arange(len(of_word)) + words.text_of_word()] = of_word
    order = np.argsort(-lengths, kind="stable")
    place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    widths = np.bincount(place)
    symbols = np.empty_like(flat)
    symbols[(np.cumsum(widths) - widths)[place] + np.repeat(rank, lengths)] = flat
    return words, of_word, Symbols(order, widths, symbols)


def forward(model: Model, s: Symbols, keep: bool = False):
    """Natural log-likelihood of each text in its order of input, and with ``keep`` the scaled state sums."""
    logs = np.zeros(len(s.order))
    kept, scales = [], []
    emits, at, state = model.emits[s.symbols], 0, None
    for width in s.widths.tolist():
        state = (model.start if state is None else state[:width] @ model.moves) * emits[at : at + width]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        logs[:width] += np.log(scale)
        at += width
        if keep:
            kept.append(state)
            scales.append(scale)
    out = np.empty_like(logs)
    out[s.order] = logs
    return (out, kept, scales) if keep else out


def expected_counts(model: Model, s: Symbols) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves between states and emissions (symbols x states) of a batch of texts."""
    _, states, scales = forward(model, s, keep=True)
    moves, emits = np.zeros_like(model.moves), np.zeros_like(model.emits)
    at, later, uses = len(s.symbols), None, [None] * len(states)
    for i in range(len(states) - 1, -1, -1):
        width = len(states[i])
        at -= width
        after = np.ones_like(states[i])
        if later is not None:
            after[: len(later)] = later @ model.moves.T
            moves += states[i][: len(later)].T @ later
        uses[i] = states[i] * after
        later = after * model.emits[s.symbols[at : at + width]] / scales[i][:, None]
    used = np.concatenate(uses)
    for k in range(used.shape[1]):
        emits[:, k] = np.bincount(s.symbols, used[:, k], len(emits))
    return uses[0].sum(axis=0), moves * model.moves, emits


def _step(texts: DataFrame, frequent: Table, model: Model) -> tuple[Model, np.ndarray]:
    """One Baum-Welch step over all texts: the better model, and how often each symbol occurs."""
    shared = texts.sparkSession.sparkContext.broadcast((frequent, model))
    n_symbols, n_states = model.emits.shape

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, model = shared.value
        # Rows of one table: emissions and occurrences by symbol, then moves, then starts.
        total = np.zeros((n_symbols + n_states + 1, n_states + 1))
        for batch in slices(batches, max_bytes=MODEL_SLICE):
            _, _, symbols = read_symbols(batch.column("text"), frequent)
            starts, moves, emits = expected_counts(model, symbols)
            total[:n_symbols, :n_states] += emits
            total[:n_symbols, n_states] += np.bincount(symbols.symbols, minlength=n_symbols)
            total[n_symbols:-1, :n_states] += moves
            total[-1, :n_states] += starts
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *map(pa.array, np.ascontiguousarray(total[rows].T))], ["r", *columns])

    columns = [f"n{k}" for k in range(n_states + 1)]
    total = np.zeros((n_symbols + n_states + 1, n_states + 1))
    parts = texts.select("text").mapInArrow(count, ", ".join(["r long", *[f"{c} double" for c in columns]]))
    sums = parts.groupBy("r").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
    total[sums["r"].to_numpy()] = np.column_stack([sums[c].to_numpy() for c in columns])
    emits, moves, starts = total[:n_symbols, :n_states], total[n_symbols:-1, :n_states], total[-1, :n_states]
    # Every symbol keeps a little of its overall share in each state, so that no text is impossible.
    share = (total[:n_symbols, n_states] + SMOOTHING) / (total[:n_symbols, n_states] + SMOOTHING).sum()
    emits = emits + 10 * share[:, None]
    moves, starts = moves + 0.1, starts + 0.1
    return Model(starts / starts.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0)), total[:n_symbols, n_states]


def train(texts: DataFrame, n_states: int = 8, frequent_words: int = 8192, first_texts: int = 4000, first_rounds: int = 12, rounds: int = 2):
    """(frequent words, model, occurrences of each symbol) from all ``texts`` (text).

    The frequent words are the top ones of all texts: ``frequent_words``, or as many as the square root of the texts'
    bytes if that is more, since vocabularies grow about so.  About ``first_texts`` rows, drawn one by one, give a
    first model in ``first_rounds`` steps; ``rounds`` steps over all texts follow.
    """
    size = texts.agg(F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes")).first()
    frequent_words = max(frequent_words, isqrt(size.bytes or 0))
    sample = texts.where(F.rand(11) < first_texts / max(1, size.rows)).select("text").repartition(12).checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=WORDS_SLICE):
            word, n = np.unique(hash_words(batch.column("text"), lower=True).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    top = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(frequent_words).collect()
    frequent = Table(np.array([r.word for r in top], np.int64).view(np.uint64))
    random = np.random.Generator(np.random.PCG64(11))
    emits = random.dirichlet(np.full(len(top) + CLASSES + 1, 5.0), n_states).T
    moves = np.full((n_states, n_states), 0.1 / n_states) + 0.9 * np.eye(n_states)
    model = Model(np.full(n_states, 1 / n_states), moves, emits)
    for _ in range(first_rounds):
        model, _ = _step(sample, frequent, model)
    occurrences = np.zeros(len(emits))
    for _ in range(max(1, rounds)):
        model, occurrences = _step(texts, frequent, model)
    return frequent, model, occurrences


def rare_words(docs: DataFrame, frequent: Table) -> DataFrame:
    """(word, class, doc_id, n, c): how often each rarer word occurs in a text, and in all texts marked ``training``.

    ``first`` marks one row of each word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=WORDS_SLICE):
            words = hash_words(batch.column("text"), lower=True)
            rare = np.flatnonzero(shared.value.find(words.hashes) < 0)
            word, text = words.hashes[rare], words.text_of_word()[rare]
            order = np.lexsort((word, text))
            word, text = word[order], text[order]
            at = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (text[1:] != text[:-1]))[: len(word)])
            columns = [pa.array(word[at].view(np.int64)), pa.array(word_classes(words)[rare][order][at])]
            columns += [batch.column(name).take(pa.array(text[at])) for name in ("doc_id", "training")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(np.append(at, len(word))))], ["word", "class", "doc_id", "training", "n"])

    by_word = Window.partitionBy("word")
    return docs.select("doc_id", "text", "training").mapInArrow(count, "word long, class long, doc_id long, training boolean, n long").select(
        "class", "doc_id", "n", F.sum(F.when(F.col("training"), F.col("n")).otherwise(0)).over(by_word).alias("c"),
        (F.row_number().over(by_word.orderBy("doc_id")) == 1).alias("first"),
    )


def score(docs: DataFrame, **options) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of each whole text in ``docs`` (doc_id, text, training).

    Learns from the rows marked ``training``; ``options`` go to ``train``.  Tokens are words with A-Z in lower case,
    then one end.  Null texts count as empty, a null mark as not training.  Rows that repeat a document get its
    scores; if different texts share a doc_id (or have none), each is charged their mean cost of rarer words.
    """
    nobody = -(2**63)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(nobody)).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce("training", F.lit(False)).alias("training"))
    frequent, model, occurrences = train(docs.where("training"), **options)
    n_frequent, train_tokens = len(frequent.hashes) - 1, int(round(occurrences.sum()))
    # One table of sums by text and of sums by class, so that the words are counted once.
    count, known_word = F.col("c") + SMOOTHING, F.col("c") > 0
    sums = rare_words(docs, frequent).groupingSets([["doc_id"], ["class"]], "doc_id", "class").agg(
        F.sum(F.col("n") * F.log10(count)).alias("log_sum"), F.sum(F.when(known_word, F.col("n")).otherwise(0)).alias("known"),
        F.sum(F.when(F.col("first") & known_word, count)).alias("mass"), F.count_if(F.col("first") & known_word).alias("words"),
    ).checkpoint()
    masses, distinct = np.full(CLASSES, SMOOTHING), 0
    for r in sums.where("class is not null").select("class", F.coalesce("mass", F.lit(0.0)).alias("mass"), F.col("words").alias("n")).collect():
        masses[r["class"]] += r.mass
        distinct += r.n
    counts = np.concatenate([occurrences[:n_frequent], occurrences[-1:]])
    distinct += int((counts > 0).sum())
    total = log10(train_tokens + SMOOTHING * (distinct + 1))
    # log10 of c + 0.1 for frequent words and the end, 0 for classes; and of each class's mass.
    own = np.concatenate([np.log10(occurrences[:n_frequent] + SMOOTHING), np.zeros(CLASSES), [log10(occurrences[-1] + SMOOTHING)]])
    known = np.concatenate([occurrences[:n_frequent] > 0, np.zeros(CLASSES, bool), [occurrences[-1] > 0]])
    mass = np.concatenate([np.zeros(n_frequent), np.log10(masses), [0.0]])
    shared = docs.sparkSession.sparkContext.broadcast((frequent, model, own, known, mass))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, model, own, known, mass = shared.value
        for batch in slices(batches, max_bytes=MODEL_SLICE):
            words, of_word, symbols = read_symbols(batch.column("text"), frequent)
            text, n = words.text_of_word(), len(batch)
            add = lambda values, text=text, of_word=of_word, n=n: np.bincount(text, values[of_word], n)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(np.diff(words.bounds) + 1), pa.array((add(known) + known[-1]).astype(np.int64)),
                    pa.array(add(own) + own[-1]), pa.array(forward(model, symbols) / log(10) - add(mass)), pa.array(np.bincount(text, of_word >= n_frequent, n).astype(np.int64)),
                ],
                ["doc_id", "n_tokens", "n_known", "own", "hidden", "n_rare"],
            )

    here = docs.select("doc_id", "text").mapInArrow(judge, "doc_id long, n_tokens long, n_known long, own double, hidden double, n_rare long")
    owed = sums.where("class is null").select("doc_id", "log_sum", "known")
    # Rows that share a doc_id were summed together.
    copies = docs.groupBy("doc_id").agg(F.count("*").alias("copies"))
    rare_log, rare_known = F.coalesce(F.col("log_sum") / F.col("copies"), F.lit(0.0)), F.coalesce(F.col("known") / F.col("copies"), F.lit(0))
    return here.join(copies, "doc_id").join(owed, "doc_id", "left").select(
        F.nullif("doc_id", F.lit(nobody)).alias("doc_id"), "n_tokens", (F.col("n_known") + rare_known).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("own") + rare_log - F.col("n_tokens") * total).alias("base_score"), (F.col("hidden") + rare_log).alias("score"),
    )

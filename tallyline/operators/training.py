"""Perceptron training: exact online passes per key, and parameter mixing over shards.

Online rule, for examples visited in order: the margin is
``((0.0 + x0*w0) + x1*w1 ...) + (-1)*t`` in doubles, the prediction is 1 when
the margin is at least 0, and on a mistake ``c = alpha * (y - prediction)``,
every ``w_i += c * x_i`` and then ``t += c * (-1)``; the next example sees the
new values.  Epoch ``e`` starts at example ``e mod n`` and wraps.

Exact online training is sequential within a key, so each key is trained in one
task.  The scalable trainer is :func:`train_mixed`: every epoch
each shard runs one online pass from the shared weights inside its own task,
and the driver only averages ``shards`` small weight vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.online_passes import OnlinePasses
from tallyline.operators.perceptron import ALPHA


class Weights:
    """Weights and threshold of a perceptron that learns from examples in the order they come.

    Codes are 0, 1 or -1.  A code of 0 adds ``0 * w`` (a signed zero) to a
    margin that starts at +0.0, which never changes it, and adds ``c * 0`` to a
    weight that is never -0.0, which never changes it either; so only nonzero
    codes are visited.  Weights are held twice, as ``w`` and ``-w``, so that a
    margin is one left-to-right reduction over the row's terms in feature order.
    """

    def __init__(self, weights: Sequence[float], threshold: float, alpha: float = ALPHA):
        self.f = len(weights)
        self.alpha = float(alpha)
        self.wx = [float(v) for v in weights] + [-float(v) for v in weights]
        self.t = float(threshold)

    @property
    def weights(self) -> list[float]:
        return self.wx[: self.f]

    def terms(self, codes: np.ndarray) -> list[list[int]]:
        """Per row: indices into ``wx``, in feature order (i for code 1, i + F for code -1)."""
        rows, cols = np.nonzero(codes)
        index = np.where(codes[rows, cols] > 0, cols, cols + self.f).tolist()
        ends = np.cumsum(np.count_nonzero(codes, axis=1)).tolist()
        return [index[a:b] for a, b in zip([0, *ends], ends)]

    def learn(self, rows: Iterable[Sequence[int]], y: Iterable[int]) -> int:
        """Visit examples given by their terms and label codes; returns the mistakes made."""
        wx, f, alpha, t = self.wx, self.f, self.alpha, self.t
        mistakes = 0
        for terms, label in zip(rows, y):
            m = 0.0
            for j in terms:
                m += wx[j]
            m = m + -t
            p = 1 if m >= 0 else 0
            if p != label:
                mistakes += 1
                c = alpha * (label - p)
                for j in terms:
                    if j < f:
                        v = wx[j] + c
                        wx[j] = v
                        wx[j + f] = -v
                    else:
                        i = j - f
                        v = wx[i] + c * -1
                        wx[i] = v
                        wx[j] = -v
                t = t + c * -1
        self.t = t
        return mistakes


class PackedExamples:
    """Ordered examples, each as two bit masks (its codes 1 and its codes -1) and a label code.

    A row takes ``2 * ceil(F / 8) + 1`` bytes: 7 with 20 features.
    """

    def __init__(self, n_features: int = 0):
        self.f, self.n = n_features, 0
        self.blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def append(self, codes: np.ndarray, y: np.ndarray) -> None:
        self.f = codes.shape[1]
        self.n += len(y)
        self.blocks.append((np.packbits(codes == 1, axis=1), np.packbits(codes == -1, axis=1), np.asarray(y).astype(np.int8)))

    @property
    def nbytes(self) -> int:
        return sum(part.nbytes for block in self.blocks for part in block)

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Codes and label codes, block by block."""
        for ones, minus, y in self.blocks:
            unpack = lambda bits: np.unpackbits(bits, axis=1, count=self.f).view(np.int8)
            yield unpack(ones) - unpack(minus), y


class OnlinePerceptron(Weights):
    """Exact online training over a fixed, ordered list of examples.

    Up to ``FEW_ROWS`` examples are kept as lists.  After the first pass up to
    ``KEPT_ROWS`` are kept as :class:`OnlinePasses` (about 350 bytes a row with
    20 features), which make repeated passes faster.  Where weights or labels
    don't suit these, up to ``LISTED_ROWS`` are kept as lists, and of more
    examples one block at a time is unpacked.
    """

    FEW_ROWS = 1 << 12
    LISTED_ROWS = 1 << 17
    KEPT_ROWS = 1 << 22

    def __init__(self, features: np.ndarray | PackedExamples, y: np.ndarray | None, weights: Sequence[float],
                 threshold: float, alpha: float = ALPHA):
        super().__init__(weights, threshold, alpha)
        if not isinstance(features, PackedExamples):
            packed = PackedExamples(self.f)
            if len(features):
                packed.append(features, y)
            features = packed
        self.examples, self.n = features, features.n
        self._kept = list(self._blocks()) if self.n <= self.FEW_ROWS else None
        self._passes: OnlinePasses | None = None
        self._passed = 0

    def _blocks(self) -> Iterator[tuple[list[list[int]], list[int]]]:
        for codes, y in self.examples:
            yield self.terms(codes), y.tolist()

    def _keep(self) -> None:
        """Keep the examples for more passes, in the form that suits them."""
        if self.n <= self.KEPT_ROWS and self.alpha > 0:
            codes, y = (np.concatenate(parts) for parts in zip(*self.examples))
            if np.isin(y, (-1, 0, 1)).all():
                self._passes = OnlinePasses(codes, y, self.alpha)
        if self._passes is None:
            self._list()

    def _list(self) -> None:
        self._kept = list(self._blocks()) if self.n <= self.LISTED_ROWS else None

    def _visit(self, start: int, stop: int) -> int:
        """Learn from examples ``start`` to ``stop``; returns the mistakes made."""
        mistakes = 0
        if self._passes:
            after, start, mistakes = self._passes.visit(np.array([*self.weights, -self.t]), start, stop)
            weights = after[:-1].tolist()
            self.wx, self.t = weights + [-v for v in weights], 0.0 - float(after[-1])
            if start < stop:  # the weights no longer suit it
                self._passes = None
                self._list()
        at = 0
        for rows, y in (self._kept or self._blocks()) if start < stop else ():
            if at >= stop:
                break
            part = slice(max(start - at, 0), stop - at)
            mistakes += self.learn(rows[part], y[part])
            at += len(y)
        return mistakes

    def run_pass(self, start: int) -> int:
        """One pass from example ``start``, wrapping; returns the mistakes made."""
        self._passed += 1
        if self._passed == 2 and self.n > self.FEW_ROWS:
            self._keep()
        return self._visit(start, self.n) + self._visit(0, start)

    def train(self, epochs: int, first_epoch: int = 0,
              on_epoch: Callable[[int, int], None] | None = None) -> None:
        """Run ``epochs`` rotated passes; ``on_epoch(epoch, mistakes)`` after each (1-based).

        Once a pass makes no mistake the state is fixed, so the remaining passes
        are reported without being run.
        """
        mistakes = 0 if self.n == 0 else None
        for epoch in range(first_epoch, first_epoch + epochs):
            if mistakes != 0:
                mistakes = self.run_pass(epoch % self.n)
            if on_epoch:
                on_epoch(epoch + 1, mistakes)


def margins(features: np.ndarray, weights: Sequence[float], threshold: float) -> np.ndarray:
    """Left-to-right double margins for many rows at once (exact per row)."""
    m = np.zeros(features.shape[0], dtype=np.float64)
    for i, w in enumerate(weights):
        m = m + features[:, i].astype(np.float64) * w
    return m + (-1.0) * threshold


def count_correct(features: np.ndarray, y: np.ndarray, weights: Sequence[float], threshold: float) -> int:
    return int(((margins(features, weights, threshold) >= 0) == y).sum())


def feature_matrix(column: pd.Series, n_features: int) -> np.ndarray:
    if len(column) == 0:
        return np.zeros((0, n_features), dtype=np.int8)
    return np.stack([np.asarray(v, dtype=np.int8) for v in column])


def _group_rows(pdf: pd.DataFrame, order: Sequence[str]) -> pd.DataFrame:
    return pdf.sort_values(list(order), kind="stable").reset_index(drop=True)


# About 0.7 GB of packed examples with 20 features.
MAX_GROUP_ROWS = 100_000_000


def _check_size(n: int, limit: int) -> None:
    if n > limit:
        raise ValueError(
            f"a key holds {n} examples or more, above the {limit} that one task trains exactly; "
            "train it with train_mixed, which spreads the examples over shards")


def _codes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Codes, one row per example, and label codes."""
    values = batch.column("features").flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, -1), batch.column("y").to_numpy(zero_copy_only=False)


def _apply_in_order(examples: DataFrame, keys: Sequence[str], order: Sequence[str], extra: Sequence[str],
                    train: Callable[[Iterator[pa.RecordBatch]], pa.Table], fields: str) -> DataFrame:
    """One call of ``train`` per key, which gets the key's examples in ``order``, some rows at a time."""
    keys, order = list(keys), list(order)
    key_fields = examples.select(*keys).schema.fields

    def fit(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = train(batch for batch in batches if batch.num_rows)
        columns = [pa.array([value.as_py()] * found.num_rows, value.type) for value in key]
        yield from pa.Table.from_arrays([*columns, *found.columns], [*keys, *found.column_names]).to_batches()

    rows = examples.select(*keys, *extra, *order, F.col("y").cast("int"), F.col("features").cast("array<tinyint>").alias("features"))
    # The grouping below needs rows sorted by key, which they already are, so it keeps their order.
    rows = rows.repartition(*keys).sortWithinPartitions(*keys, *extra, *order)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields)
    return rows.groupBy(*keys).applyInArrow(fit, f"{schema}, {fields}")


def _pack(batches: Iterator[pa.RecordBatch], limit: int) -> PackedExamples:
    packed = PackedExamples()
    for batch in batches:
        packed.append(*_codes(batch))
        _check_size(packed.n, limit)
    return packed


def train_by_key(examples: DataFrame, keys: Sequence[str], n_features: int | None = None,
                 epochs: int = 1000, alpha: float = ALPHA, order: Sequence[str] = ("ord",),
                 max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Exact online training, one model per key: ``*keys, n_records, weights, threshold``.

    ``examples`` holds ``*keys, *order, y, features``; within a key the rows
    are visited in ``order``.  The number of features is taken per key from
    its rows when ``n_features`` is not given.  Each key is trained in one
    task, as the rule is sequential.  The task packs the examples as they come
    (see :class:`PackedExamples`); a key with more than ``max_group_rows`` of
    them fails with a pointer to :func:`train_mixed`.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> pa.Table:
        packed = _pack(batches, max_group_rows)
        model = OnlinePerceptron(packed, None, [0.0] * (packed.f if n_features is None else n_features), 0.0, alpha)
        model.train(epochs)
        return pa.table({"n_records": [packed.n], "weights": [model.weights], "threshold": [model.t]})

    return _apply_in_order(examples, keys, order, [], train, "n_records bigint, weights array<double>, threshold double")


def continue_by_key(models: DataFrame, examples: DataFrame, keys: Sequence[str], alpha: float = ALPHA,
                    order: Sequence[str] = ("ord",), max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """One more online pass for stored models: ``*keys, weights, threshold, mistakes``.

    ``models`` holds ``*keys, weights, threshold``, one row per key.  The
    examples of a key are visited once in ``order``, the first one first.  A
    model without examples comes back unchanged; examples without a model are
    left out.
    """
    keys, order = list(keys), list(order)
    models = models.select(*keys, "weights", "threshold")

    def fit(stored: pd.DataFrame, pdf: pd.DataFrame) -> pd.DataFrame:
        _check_size(len(pdf), max_group_rows)
        out = stored.assign(mistakes=0)
        if len(stored) and len(pdf):
            weights, threshold = stored["weights"].iloc[0], stored["threshold"].iloc[0]
            pdf = _group_rows(pdf, order)
            model = OnlinePerceptron(feature_matrix(pdf["features"], len(weights)), pdf["y"].to_numpy(), weights, threshold, alpha)
            mistakes = model.run_pass(0)
            out = stored.assign(weights=[model.weights], threshold=model.t, mistakes=mistakes)
        return out

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in models.schema.fields) + ", mistakes bigint"
    labelled = examples.select(*keys, *order, "y", "features")
    return models.groupBy(*keys).cogroup(labelled.groupBy(*keys)).applyInPandas(fit, schema)


def mistakes_by_epoch(examples: DataFrame, keys: Sequence[str], epochs: int = 1000,
                      alpha: float = ALPHA, order: Sequence[str] = ("ord",),
                      max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Per key and epoch (1-based): mistakes during the pass and the threshold after it."""

    def train(batches: Iterator[pa.RecordBatch]) -> pa.Table:
        packed = _pack(batches, max_group_rows)
        model = OnlinePerceptron(packed, None, [0.0] * packed.f, 0.0, alpha)
        rows = []
        model.train(epochs, on_epoch=lambda e, m: rows.append({"epoch": e, "mistakes": m, "threshold": model.t}))
        return pa.Table.from_pylist(rows, pa.schema([("epoch", pa.int32()), ("mistakes", pa.int64()), ("threshold", pa.float64())]))

    return _apply_in_order(examples, keys, order, [], train, "epoch int, mistakes bigint, threshold double")


def learning_curve(examples: DataFrame, keys: Sequence[str], epochs: int = 1000, every: int = 50,
                   splits: Sequence[str] = ("train", "tune", "test"), alpha: float = ALPHA,
                   order: Sequence[str] = ("ord",), max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Train on the first of ``splits`` of each key and score every split each ``every`` epochs.

    ``examples`` holds ``*keys, split, *order, y, features``.  Returns
    ``*keys, epoch, split, correct, total, accuracy, weights, threshold``, the
    last two being the model the row was scored with.  A split without
    examples has a total of 0 and no accuracy.
    """
    fields = pa.schema([("epoch", pa.int32()), ("split", pa.string()), ("correct", pa.int64()), ("total", pa.int64()),
                        ("accuracy", pa.float64()), ("weights", pa.list_(pa.float64())), ("threshold", pa.float64())])

    def train(batches: Iterator[pa.RecordBatch]) -> pa.Table:
        packed = {split: PackedExamples() for split in splits}
        n_features = 0
        for batch in batches:
            codes, y = _codes(batch)
            n_features = codes.shape[1]
            split_of_row = batch.column("split").to_numpy(zero_copy_only=False)
            for split, own in packed.items():
                rows = split_of_row == split
                if rows.any():
                    own.append(codes[rows], y[rows])
            _check_size(sum(own.n for own in packed.values()), max_group_rows)
        model = OnlinePerceptron(packed[splits[0]], None, [0.0] * n_features, 0.0, alpha)
        rows = []

        def report(epoch: int, _mistakes: int) -> None:
            if epoch % every and epoch != epochs:
                return
            for split, own in packed.items():
                correct = sum(count_correct(codes, y, model.weights, model.t) for codes, y in own)
                rows.append((epoch, split, correct, own.n, correct * 100.0 / own.n if own.n else None, model.weights, model.t))

        model.train(epochs, on_epoch=report)
        return pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields)

    return _apply_in_order(
        examples, keys, order, ["split"], train,
        "epoch int, split string, correct bigint, total bigint, accuracy double, weights array<double>, threshold double")


def train_mixed(examples: DataFrame, n_features: int, shards: int = 4, epochs: int = 5,
                alpha: float = ALPHA, storage: StorageLevel = StorageLevel.MEMORY_AND_DISK
                ) -> list[tuple[int, list[float], float, int]]:
    """Iterative parameter mixing over ``shards`` (McDonald, Hall and Mann, 2010).

    ``examples`` holds ``ord`` (dense from 0), ``y`` and ``features``.  Shard
    ``s`` holds the rows with ``ord mod shards = s`` in ``ord`` order, at
    position ``ord div shards``.  Each epoch every shard runs one online pass,
    starting at ``epoch mod n_s``, from the shared weights; the new shared
    values are the shard results added in shard order and divided by
    ``shards``.  Returns ``(epoch, weights, threshold, correct)`` per epoch,
    where ``correct`` counts rows the shared model then predicts right.

    The examples are partitioned and sorted by shard once and kept; each epoch
    is one job over them (each shard also counts what the incoming shared model
    gets right, which is the previous epoch's score), plus one final scoring
    job.  A task learns from its shard as the rows stream in and holds back only
    the rows before its start, fewer than ``epochs``, to visit them last.  The
    driver holds only ``shards`` weight vectors.
    """
    sharded = (examples.select("ord", F.col("y").cast("int"), F.col("features").cast("array<tinyint>").alias("features"))
               .withColumn("shard", F.pmod(F.col("ord"), F.lit(shards)).cast("int"))
               .repartitionById(shards, "shard")
               .sortWithinPartitions("ord")
               .persist(storage))
    w = [0.0] * n_features
    t = 0.0
    history = []
    starts: dict[int, int] = {}
    try:
        for epoch in range(epochs + 1):
            w_in, t_in, start_of, last = list(w), t, dict(starts), epoch == epochs

            def passes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                model = Weights(w_in, t_in, alpha)
                shard, n, correct, held = None, 0, 0, []
                for batch in batches:
                    if not batch.num_rows:
                        continue
                    shard = batch.column("shard")[0].as_py()
                    codes, y = _codes(batch)
                    correct += count_correct(codes, y, w_in, t_in)
                    if not last:
                        back = max(start_of.get(shard, 0) - n, 0)
                        held.append((codes[:back].copy(), y[:back].tolist()))
                        model.learn(model.terms(codes[back:]), y[back:].tolist())
                    n += len(y)
                for codes, y in held:
                    model.learn(model.terms(codes), y)
                if n:
                    result = {"shard": shard, "weights": model.weights, "threshold": model.t, "correct_in": correct, "n": n}
                    yield pa.RecordBatch.from_pylist([result], _SHARD_RESULT)

            results = {r.shard: r for r in sharded.mapInArrow(
                passes, "shard int, weights array<double>, threshold double, correct_in bigint, n bigint").collect()}
            starts = {s: (epoch + 1) % r.n for s, r in results.items()}
            if epoch:
                history.append((epoch, w_in, t_in, sum(r.correct_in for r in results.values())))
            if last:
                break
            acc_w, acc_t = [0.0] * n_features, 0.0
            for s in range(shards):
                r = results.get(s)
                shard_w, shard_t = (r.weights, r.threshold) if r is not None else (w_in, t_in)
                acc_w = [a + b for a, b in zip(acc_w, shard_w)]
                acc_t = acc_t + shard_t
            w = [a / shards for a in acc_w]
            t = acc_t / shards
    finally:
        sharded.unpersist()
    return history


_SHARD_RESULT = pa.schema([("shard", pa.int32()), ("weights", pa.list_(pa.float64())), ("threshold", pa.float64()),
                           ("correct_in", pa.int64()), ("n", pa.int64())])


def fit_linear_threshold(examples: DataFrame, n_features: int, ridge: float = 1e-9) -> tuple[list[float], float]:
    """Least-squares linear threshold unit: weights and threshold from one aggregate.

    Targets are +1 for ``y = 1`` and -1 for ``y = 0`` (rows with other labels
    are skipped).  The normal equations over the codes plus a constant -1
    input (whose weight is the threshold) are summed in a single global
    aggregation, combined map-side, so the data is read once and only
    ``(F + 1)^2`` sums reach the driver.
    """
    data = examples.filter(F.col("y").isin(0, 1))
    xs = [F.get("features", i).cast("double") for i in range(n_features)] + [F.lit(-1.0)]
    target = F.when(F.col("y") == 1, 1.0).otherwise(-1.0)
    d = n_features + 1
    aggs = []
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"g_{i}_{j}"))
        aggs.append(F.sum(xs[i] * target).alias(f"b_{i}"))
    row = data.agg(*aggs).first()
    gram = np.zeros((d, d))
    rhs = np.zeros(d)
    for i in range(d):
        rhs[i] = row[f"b_{i}"] or 0.0
        for j in range(i, d):
            gram[i, j] = gram[j, i] = row[f"g_{i}_{j}"] or 0.0
    solution = np.linalg.solve(gram + ridge * np.eye(d), rhs)
    return [float(v) for v in solution[:n_features]], float(solution[n_features])

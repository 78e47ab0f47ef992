import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.operators import perceptron as pc
from tallyline.operators.training import OnlinePerceptron, PackedExamples, learning_curve, margins, train_by_key, train_mixed

# Scoring cases for the built-in model: 20 values T (code 0) / F (code 1), margin, prediction.
BUILT_IN_CASES = [
    ("TTTTTTTTTTTTTTTTTTTT", 0.1, 1),
    ("FFFFFFFFFFFFFFFFFFFF", -1.5999999999999999, 0),
    ("TTTTTFTTTTTTTTTTTTTT", 0.0, 1),
    ("FTTTTFTFTFTFTTFTTTTT", -2.7755575615628914e-17, 0),
]


def _codes(values: str) -> list[int]:
    return [0 if v == "T" else 1 if v == "F" else -1 for v in values]


def test_built_in_margins(spark):
    df = spark.createDataFrame([(_codes(v),) for v, _, _ in BUILT_IN_CASES] + [([-1] * 20,)],
                               "features array<int>")
    rows = pc.score(df, pc.BUILT_IN).collect()
    for (values, margin, pred), row in zip(BUILT_IN_CASES, rows):
        assert row.margin == margin and row.prediction == pred, values
    assert abs(rows[-1].margin - 1.8) < 1e-9 and rows[-1].prediction == 1


def _naive_train(x, y, epochs, w0=None, t0=0.0, alpha=0.1, rotate=True):
    """Straightforward statement of the online rule, visiting every code."""
    n, f = x.shape
    w = list(w0) if w0 is not None else [0.0] * f
    t = t0
    history = []
    for e in range(epochs):
        start = e % n if rotate else 0
        mistakes = 0
        for r in list(range(start, n)) + list(range(0, start)):
            m = 0.0
            for i in range(f):
                m = m + int(x[r, i]) * w[i]
            m = m + (-1) * t
            p = 1 if m >= 0 else 0
            if p != y[r]:
                mistakes += 1
                c = alpha * (int(y[r]) - p)
                for i in range(f):
                    w[i] = w[i] + c * int(x[r, i])
                t = t + c * (-1)
        history.append((mistakes, list(w), t))
    return history


def test_logical_and_example():
    x = np.array([[0, 0], [0, 1], [1, 0], [1, 1]], dtype=np.int8)
    y = np.array([0, 0, 0, 1])
    model = OnlinePerceptron(x, y, [0.0, 0.0], 0.0)
    seen = []
    model.train(6, on_epoch=lambda e, m: seen.append((m, list(model.weights), model.t)))
    assert [s[0] for s in seen] == [2, 3, 3, 0, 0, 0]
    assert [s[2] for s in seen[:4]] == [0.0, 0.1, 0.2, 0.2]
    assert seen[-1][1] == [0.1, 0.1]
    plain = _naive_train(x, y, 50, rotate=False)[-1]
    assert plain[1] == [0.2, 0.1] and plain[2] == 0.20000000000000004


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 30), st.integers(1, 6), st.integers(1, 12), st.integers(0, 10_000))
def test_online_matches_naive(n, f, epochs, seed):
    rng = np.random.default_rng(seed)
    x = rng.integers(-1, 2, size=(n, f)).astype(np.int8)
    y = rng.integers(-1, 2, size=n)
    model = OnlinePerceptron(x, y, [0.0] * f, 0.0)
    got = []
    model.train(epochs, on_epoch=lambda e, m: got.append((m, list(model.weights), model.t)))
    assert got == _naive_train(x, y, epochs)


def test_vector_margins_match_row_order():
    rng = np.random.default_rng(1)
    x = rng.integers(-1, 2, size=(200, 20)).astype(np.int8)
    w = list(rng.integers(-10, 11, size=20) / 10)
    m = margins(x, w, -0.1)
    for r in range(200):
        acc = 0.0
        for i in range(20):
            acc = acc + int(x[r, i]) * w[i]
        assert m[r] == acc + (-1) * -0.1


def test_train_by_key_in_spark(spark):
    rows = [("and", i, int(a and b), [a, b]) for i, (a, b) in enumerate([(0, 0), (0, 1), (1, 0), (1, 1)])]
    rows += [("one", 0, 0, [1, 0])]
    df = spark.createDataFrame(rows, "family string, ord long, y int, features array<int>")
    got = {r.family: r for r in train_by_key(df, ["family"], epochs=1000).collect()}
    assert got["and"].weights == [0.1, 0.1] and got["and"].threshold == 0.2
    assert got["and"].n_records == 4
    assert got["one"].weights == [-0.1, 0.0] and got["one"].threshold == 0.1


def test_mixed_one_shard_is_exact_rotation(spark):
    rng = np.random.default_rng(7)
    x = rng.integers(0, 2, size=(40, 5)).astype(np.int8)
    y = rng.integers(0, 2, size=40)
    df = spark.createDataFrame([(i, int(y[i]), [int(v) for v in x[i]]) for i in range(40)],
                               "ord long, y int, features array<int>")
    hist = train_mixed(df, 5, shards=1, epochs=4)
    naive = _naive_train(x, y, 4)
    for (epoch, w, t, _), (_, nw, nt) in zip(hist, naive):
        assert w == nw and t == nt


def test_mixed_shards_average(spark):
    x = np.array([[1, 0], [0, 1], [1, 1], [0, 0]], dtype=np.int8)
    y = np.array([1, 0, 1, 0])
    df = spark.createDataFrame([(i, int(y[i]), [int(v) for v in x[i]]) for i in range(4)],
                               "ord long, y int, features array<int>")
    (epoch, w, t, correct), = train_mixed(df, 2, shards=2, epochs=1)
    s0 = _naive_train(x[[0, 2]], y[[0, 2]], 1)[0]
    s1 = _naive_train(x[[1, 3]], y[[1, 3]], 1)[0]
    assert w == [(a + b) / 2 for a, b in zip(s0[1], s1[1])]
    assert t == (s0[2] + s1[2]) / 2
    pred = (margins(x, w, t) >= 0).astype(int)
    assert correct == int((pred == y).sum())


def test_evaluate_and_corrections(spark):
    df = spark.createDataFrame([(1, 0, [1, 0]), (0, 0, [0, 1]), (-1, 1, [1, -1])],
                               "y int, prediction int, features array<int>")
    ev = pc.evaluate(df).first()
    assert (ev.correct, ev.wrong, ev.total) == (1, 2, 3)
    assert ev.accuracy == pytest.approx(100 / 3)
    empty = pc.evaluate(df.filter(F.lit(False))).first()
    assert empty.total == 0 and empty.accuracy is None
    corr = {r.y: r for r in pc.corrections(df).collect()}
    assert corr[1].d == 1 and corr[1].delta_weights == [0.1, 0.0] and corr[1].delta_threshold == -0.1
    assert corr[-1].d == -2 and corr[-1].delta_weights == [-0.2, 0.2]


def test_oversized_key_fails_with_a_pointer(spark):
    df = spark.createDataFrame([("k", i, i % 2, [1, 0]) for i in range(10)],
                               "family string, ord long, y int, features array<int>")
    with pytest.raises(Exception, match="train_mixed"):
        train_by_key(df, ["family"], epochs=1, max_group_rows=5).collect()


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 40), st.integers(1, 20), st.integers(1, 12), st.integers(0, 10_000))
def test_unpacking_block_by_block_changes_nothing(n, f, epochs, seed):
    rng = np.random.default_rng(seed)
    x, y = rng.integers(-1, 2, size=(n, f)).astype(np.int8), rng.integers(-1, 2, size=n)
    packed = PackedExamples()
    for block in np.array_split(np.arange(n), 1 + n // 7):
        packed.append(x[block], y[block])
    assert packed.nbytes == n * (2 * -(-f // 8) + 1)
    model = OnlinePerceptron(packed, None, [0.0] * f, 0.0)
    model._kept = None
    got = []
    model.train(epochs, on_epoch=lambda e, m: got.append((m, list(model.weights), model.t)))
    assert got == _naive_train(x, y, epochs)


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 700), st.integers(1, 20), st.integers(1, 12), st.integers(0, 10_000), st.sampled_from([0.1, 0.3, 1.0]), st.sampled_from([0.0, 0.7, 1e4]))
def test_fast_passes_match_naive(n, f, epochs, seed, alpha, first):
    rng = np.random.default_rng(seed)
    x = rng.integers(-1, 2, size=(n, f)).astype(np.int8)
    y = np.where(rng.random(n) < 0.1, rng.integers(-1, 2, size=n), x.sum(axis=1) > 0)
    plain, fast = (OnlinePerceptron(x, y, [first] * f, 0.0, alpha) for _ in range(2))
    fast.FEW_ROWS, fast._kept = 0, None
    got, want = [], []
    plain.train(epochs, on_epoch=lambda e, m: want.append((m, list(plain.weights), plain.t)))
    fast.train(epochs, on_epoch=lambda e, m: got.append((m, list(fast.weights), fast.t)))
    assert got == want


def test_many_examples_are_unpacked_once_for_all_later_passes(monkeypatch):
    n, f, unpacked = 140_000, 5, []
    rng = np.random.default_rng(3)
    x, y = rng.integers(-1, 2, size=(n, f)).astype(np.int8), rng.integers(0, 2, size=n)
    read = PackedExamples.__iter__
    monkeypatch.setattr(PackedExamples, "__iter__", lambda self: unpacked.append(1) or read(self))
    model = OnlinePerceptron(x, y, [0.0] * f, 0.0)
    model.train(5)
    assert len(unpacked) <= 2
    assert (model.weights, model.t) == _naive_train(x, y, 5)[-1][1:]


def test_shards_of_many_batches_match_rotation(spark):
    rng = np.random.default_rng(5)
    x, y = rng.integers(-1, 2, size=(90, 4)).astype(np.int8), rng.integers(0, 2, size=90)
    df = spark.createDataFrame([(i, int(y[i]), [int(v) for v in x[i]]) for i in range(90)], "ord long, y int, features array<int>")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        got = train_mixed(df.orderBy(F.desc("ord")), 4, shards=1, epochs=9)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert [(w, t) for _, w, t, _ in got] == [(w, t) for _, w, t in _naive_train(x, y, 9)]


def test_learning_curve_reports_empty_splits(spark):
    df = spark.createDataFrame([("a", "train", 0, 1, [1, 0]), ("b", "test", 0, 0, [1, 0])], "family string, split string, ord long, y int, features array<int>")
    got = {(r.family, r.split): (r.correct, r.total, r.accuracy) for r in learning_curve(df, ["family"], epochs=1).collect()}
    assert got == {("a", "train"): (1, 1, 100.0), ("a", "tune"): (0, 0, None), ("a", "test"): (0, 0, None),
                   ("b", "train"): (0, 0, None), ("b", "tune"): (0, 0, None), ("b", "test"): (0, 1, 0.0)}

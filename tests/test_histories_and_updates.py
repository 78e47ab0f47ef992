"""Total histories, models chosen and trained on, and streams that resume."""

import tempfile
from tallyline.operators import training as tr
from tallyline.operators.wordcount import total_history
from tallyline.plans import training


def test_totals_hold_until_the_batch_before_the_next_change(spark):
    counts = spark.createDataFrame([(3, "a", 1), (5, "b", 1), (9, "a", 2)], "batch_id long, word string, count long")
    assert sorted(map(tuple, total_history(counts).collect())) == [("a", 1, 3, 5), ("a", 3, 9, 9), ("b", 1, 5, 9)]


def test_one_more_pass_from_zeros_is_one_epoch(spark):
    rows = [(k, i, (i * 7 + len(k)) % 3 - 1 if i % 5 == 0 else i % 2, [i % 2, (i // 2) % 2, -1 if i % 7 == 0 else 1]) for k in ("x", "yy") for i in range(40)]
    examples = spark.createDataFrame(rows, "family string, ord long, y int, features array<int>")
    zeros = spark.createDataFrame([(k, [0.0] * 3, 0.0) for k in ("x", "yy", "unseen")], "family string, weights array<double>, threshold double")
    got = {r.family: (r.weights, r.threshold, r.mistakes) for r in tr.continue_by_key(zeros, examples, ["family"]).collect()}
    want = {r.family: (r.weights, r.threshold) for r in tr.train_by_key(examples, ["family"], epochs=1).collect()}
    assert {k: v[:2] for k, v in got.items() if k != "unseen"} == want
    assert got["unseen"] == ([0.0] * 3, 0.0, 0) and got["x"][2] > 0


def test_chosen_models_do_best_on_the_tune_file(spark, sf0001):
    curve = {}
    for r in training.perceptron_training_run(spark, sf0001, epochs=120, every=50).collect():
        curve.setdefault(r.family, {}).setdefault(r.split, {})[r.epoch] = r.correct
    chosen = training.best_model_by_tune_set(spark, sf0001, epochs=120, every=50).collect()
    assert {r.family for r in chosen} == set(curve)
    for r in chosen:
        tune, test = curve[r.family]["tune"], curve[r.family]["test"]
        assert r.epoch == min(tune, key=lambda e: (-tune[e], e))
        assert (r.tune_correct, r.test_correct, r.last_test_correct) == (tune[r.epoch], test[r.epoch], test[120])
    updated = {r.family: r for r in training.update_family_models(spark, sf0001, epochs=120).collect()}
    assert {f: u.correct_before for f, u in updated.items()} == {f: c["test"][120] for f, c in curve.items()}

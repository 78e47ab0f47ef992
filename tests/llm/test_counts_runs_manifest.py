"""Token counts, repeated words and manifests against plain versions, on small invented rows with odd ones among them."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyline.llm import manifest, periodic_runs, token_counts
from tallyline.llm.hashing import hash_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS = [
    None, "", " ", "one", "one", "don't we'LL 'tis", "\n\n  \n x\t  y\x1cz", "é漢字 ½ ٣ 😀😀", "a" * 5000, " " * 100_000,
    "one <|endoftext|> two<|endoftext|><|endoftext", "the lines\nthe lines\n" * 30, "x y " * 40 + "z",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i else None, t, ["en", None, "", "de"][i % 4], None if i % 5 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(TEXTS)]
    rows += [(100 + i, f"text {i}", "en", "s", i) for i in range(70)] + [rows[3]] * 2
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


def test_token_counts_equal_those_of_the_tokenizer(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    public = Tokenizer.from_file(path)
    got = token_counts.count_tokens(docs.withColumn("n_bytes", F.lit("clash")), path).collect()
    texts = [r.text or "" for r in docs.collect()]
    assert sorted((r.n_bytes, r.n_tokens) for r in got) == sorted((len(t.encode()), len(public.encode(t, add_special_tokens=False).ids)) for t in texts)


def test_remembered_words_do_not_change_counts(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.setattr(token_counts, "REMEMBERED", 3)
    text = " ".join(f"word{i % 7} unlikely{i}" for i in range(200))
    assert token_counts.TokenCounter(path).count(text) == len(Tokenizer.from_file(path).encode(text).ids)


def runs_by_period(words: list[str], min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    """Every run, by trying all periods from the shortest."""
    runs, seen = [], set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= 2 * period and (start, end) not in seen:
                seen.add((start, end))
                if end - start >= max(min_length, min_periods * period):
                    runs.append((start, end - start, period))
            start = max(start + 1, end - period)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_runs_equal_those_of_all_periods():
    rng = random.Random(3)
    for limits in [(24, 3), (6, 2), (10, 3)] * 12:
        texts = [[]]
        for _ in range(4):
            texts.append([w for _ in range(rng.randrange(12)) for w in rng.choices("abc", k=rng.randrange(1, 10)) * rng.randrange(1, 12)])
        one, two = ["a"], ["b"]
        for _ in range(9):
            one, two = (one + two, one) if limits[0] == 24 else (one + two, two + one)
        texts += [one, texts[1]]
        want = [(i, *run) for i, words in enumerate(texts) for run in runs_by_period(words, *limits)]
        assert periodic_runs.find_runs(hash_words(pa.array([" ".join(t) for t in texts])), *limits) == want


def test_runs_are_collapsed_to_one_copy(spark):
    rows = [(1, "so " + "a b c " * 9 + "a d", 0), (2, None, 0), (None, "x " * 23, 0), (4, "x\x0b" * 24, 0), (5, "p q " * 12 + "r " + "s " * 30, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert [tuple(map(tuple, got[i].runs)) for i in (1, 2, None, 4, 5)] == [((1, 28, 3),), (), (), ((0, 24, 1),), ((0, 24, 2), (25, 30, 1))]
    assert [got[i].text for i in (1, 2, 4, 5)] == ["so a b c d", "", "x", "p q r s"]
    best = {r.doc_id: tuple(r)[1:6] for r in periodic_runs.describe_runs(periodic_runs.collapse_runs(docs)).collect()}
    assert best == {1: (1, 1, 28, 3, 9333), 2: (0, None, None, None, None), None: (0, None, None, None, None), 4: (1, 0, 24, 1, 24000), 5: (2, 25, 30, 1, 30000)}


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_of(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


@pytest.mark.parametrize("block_levels", [1, 3, 10])
def test_manifest_equals_trees_built_in_one_piece(docs, block_levels):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, n: sha(*map(field, (r.doc_id, r.source, r.lang, n, r.text)))
    docs = docs.withColumn("place", F.when(F.col("doc_id") % 3 == 0, -1).otherwise(F.col("n_chars")))
    rows = sorted(docs.collect(), key=lambda r: (r.lang is not None, r.lang or "", r.doc_id is not None, r.doc_id or 0, leaf(r, r.n_chars)))
    groups = {lang: [r for r in rows if r.lang == lang] for lang in dict.fromkeys(r.lang for r in rows)}
    trees = [levels_of([leaf(r, r.n_chars) for r in group]) for group in groups.values()]
    top = levels_of([tree[-1][0] for tree in trees])
    want = []
    for k, (group, tree) in enumerate(zip(groups.values(), trees, strict=True)):
        for i, row in enumerate(group):
            beside, folded = [], leaf(row, row.place)
            for levels, at in ((tree, i), (top, k)):
                for level in levels[:-1]:
                    pair = level[at & ~1 : (at & ~1) + 2]
                    pair[at & 1] = folded
                    beside += level[at ^ 1 : (at ^ 1) + 1]
                    folded, at = sha(*pair), at >> 1
            want.append((row.doc_id, leaf(row, row.n_chars), tree[-1][0], top[-1][0], sha(*beside), folded, folded == top[-1][0]))
    got = manifest.audit(docs, {"n_chars": "place"}, block_levels=block_levels).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert len({r.verified for r in got}) == 2


def test_changed_leaf_shares_all_nodes_off_its_path():
    tree = manifest.grow([sha(str(i)) for i in range(11)], 4)
    version = tree.with_leaf(4, 5, manifest.Node("changed"))
    assert version.right is tree.right and version.left.left is tree.left.left and version.left.right.right is tree.left.right.right
    assert version.digest == manifest.grow([sha(str(i)) if i != 5 else "changed" for i in range(11)], 4).digest


def test_empty_tables_give_empty_results(docs):
    none = docs.where("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert [d.count() for d in (token_counts.count_tokens(none, path), periodic_runs.collapse_runs(none), manifest.audit(none))] == [0, 0, 0]

"""Learned corpus models against plain versions, and the pipeline on odd tables.  All texts are made up for the tests."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tallyline.llm import jobs, language_id, markov, packing, secrets, toxicity
from tallyline.llm.hashing import letter_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
REVIEWS = "doc_id long, start int, length int, reader string, is_secret boolean, reviewed_at int"


def pieces_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_word_sums_cover_all_segmentations():
    import sentencepiece

    vocab = language_id.vocabulary(pieces_file())
    model = sentencepiece.SentencePieceProcessor(model_file=pieces_file())
    names = sorted({model.id_to_piece(i) for i in range(model.get_piece_size())})
    names = [n for n in names if (letters := n.removeprefix("▁")).isalpha() and letters == letters.lower()]
    chances = np.random.default_rng(0).random((vocab.size, 2))
    weights = dict(zip(names, language_id._weights(chances / chances.sum(axis=0), vocab), strict=True))

    def log_sum(word: str) -> np.ndarray:
        data = word.encode()
        sums = [np.zeros(2)]
        for end in range(1, len(data) + 1):
            terms = [sums[end - 1] + math.log(language_id.UNKNOWN * language_id.PER_BYTE)]
            for start in range(max(0, end - 40), end):
                piece = "▁" * (start == 0) + data[start:end].decode(errors="replace")
                if piece in weights:
                    terms.append(sums[start] + np.log(weights[piece]))
            sums.append(np.logaddexp.reduce(terms))
        return sums[-1]

    words = ["the", "é", "unterscheidung", "internationally", "a" * 3000, "the" * 400, "straße", "x"]
    found = letter_words(pa.array([" ".join(words)]))
    lattice = language_id.Lattice(found, np.arange(len(words)), vocab)
    weights_of_pieces = language_id._weights(chances / chances.sum(axis=0), vocab)
    np.testing.assert_allclose(lattice.logs(*lattice.forward(weights_of_pieces)), [log_sum(w) for w in words], rtol=1e-9)
    uses = lattice.expected(weights_of_pieces, np.ones((len(words), 2)))
    assert np.isfinite(uses).all() and (uses >= 0).all()


def test_long_letter_runs_leave_language_models_intact(spark):
    en, de = "the cat and the dog went over there with them", "der hund und die katze gingen mit ihnen dorthin"
    rows = [(f"{en if i % 2 else de} {i}", "en" if i % 2 else "de") for i in range(60)] + [("a" * 3000, "en"), ("the" * 400, "de")]
    langs, chances = language_id.train(spark.createDataFrame(rows, "text string, lang string"), pieces_file())
    texts = [(1, "the dog over there"), (2, "die katze und der hund"), (3, "a" * 5000), (4, "12 ."), (5, None)]
    got = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(texts, "doc_id long, text string"), langs, chances, pieces_file()).collect()}
    assert [got[i].lang_pred for i in (1, 2, 4, 5)] == ["en", "de", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_long_white_space_is_encoded():
    folder = os.environ["TOKENIZER_DIR"]
    text = "one" + " " * 1_000_000 + "two"
    assert packing.byte_bpe(os.path.join(folder, "byte_bpe_50k.tiktoken"))(text) == Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text).ids


def test_unigram_scores_match_counts(spark):
    rng = random.Random(8)
    vocabulary = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)]
    texts = [None, "", "W1 w1\tW1", "never-seen"] + [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 60))) for _ in range(200)]
    rows = [(i, t, i % 10 != 3) for i, t in enumerate(texts)]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {i: [*WORD.findall((t or "").translate(lower)), None] for i, t, _ in rows}
    counts = Counter(token for i, _, training in rows if training for token in tokens[i])
    n, v = sum(counts.values()), len(counts)
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean").repartition(3)
    for r in markov.score(docs, frequent_words=20, first_texts=50, first_rounds=2, rounds=1).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own))
        assert r.score < 0


def test_labels_are_drawn_one_by_one(spark):
    labels = spark.range(4000).withColumn("toxic", F.lit(1))
    assert toxicity.some_rows(labels, 5000).count() == 4000
    assert 800 < toxicity.some_rows(labels, 1000).count() < 1200


def test_readers_labels_reach_the_candidates(spark, odd_tables):
    got = {r.value: r.label for r in jobs.reviewed_secrets(spark, odd_tables).collect()}
    assert got == {"mo4Xx!": 1.0, "4000000000000001": 0.0}


def test_secrets_that_no_rule_labels_are_found(spark, sf001):
    reviewed = jobs.reviewed_secrets(spark, sf001).checkpoint()
    held_out = F.pmod(F.xxhash64("value"), F.lit(2)) == 0
    forest = secrets.train(reviewed.where(~held_out))
    right = (F.col("probability") >= 0.5) == (F.col("label") == 1)
    assert secrets.judged(reviewed.where(held_out), forest).agg(F.avg(right.cast("double"))).first()[0] > 0.9


def test_proposals_in_addresses_and_sentences():
    # Made-up credentials.
    text = "go to store://ann:Rk3vTq9@db.invalid/main1 as the pass phrase for the safe is four green old boats, ok"
    found = {text[a:b]: how for (a, b), (_, how) in secrets.proposals(text).items()}
    assert found == {"Rk3vTq9": 3, "four green old boats": 4}


@pytest.fixture
def odd_tables(spark, tmp_path):
    rng = random.Random(1)
    words = [a + b for a in ("ta", "ri", "mo", "se", "lu") for b in ("n", "ker", "lo", "vi", "das")]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(40)]
    rows = [(i, t, ["en", "de", None][i % 3], f"s{i % 2}", len(t or "")) for i, t in enumerate([*texts, *texts[:10], None, "", " \n"])]
    docs = spark.createDataFrame([*rows, (None, texts[0], None, None, None)], SCHEMA)
    for i, name in enumerate(("_id", "_row", "domain", "epoch", "n_tokens", "place", "leaf")):
        docs = docs.withColumn(name, F.lit(f"own {i}"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    # A made-up password and a harmless number, each marked by readers; the last two marks lie nowhere.
    reviewed = [(1, 'password: "mo4Xx!"\nrequest 4000000000000001'), (2, ""), (3, None)]
    spark.createDataFrame(reviewed, "doc_id long, text string").write.parquet(f"{tmp_path}/review_texts.parquet")
    marks = [(1, 11, 6, "a", True, 1), (1, 27, 16, "a", False, 1), (2, 0, 3, "b", None, 1), (9, 0, 3, "b", True, 1)]
    spark.createDataFrame(marks, REVIEWS).write.parquet(f"{tmp_path}/finding_reviews.parquet")
    return str(tmp_path)

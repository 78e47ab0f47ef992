"""Corpus operators against brute-force versions, on small invented rows with odd ones among them."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyline.llm import jobs, markov, mixing, near_duplicates, packing, quality_rules, repeated_passages, secrets, toxicity, vector_search
from tallyline.llm.hashing import hash_tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented_texts(n: int = 60) -> list[str | None]:
    """Made-up texts: copies, edited copies, a shared passage, and odd cases."""
    rng = random.Random(4)
    words = [a + b for a in ("ta", "ri", "mo", "se", "lu", "é") for b in ("n", "ker", "lo,", "vi.", "das")]
    line = lambda k: " ".join(rng.choice(words) for _ in range(k))
    passage, texts = line(40), [None, "", " \n\t", "one two", "one  two", "x" * 5000, " a\x1cb c"]
    while len(texts) < n:
        kind = rng.randrange(4)
        if kind == 0 and len(texts) > 10:
            texts.append(texts[rng.randrange(7, len(texts))])
        elif kind == 1 and len(texts) > 10:
            edited = (texts[rng.randrange(7, len(texts))] or "").split(" ")
            edited[len(edited) // 2] = "edited"
            texts.append(" ".join(edited))
        else:
            texts.append(f"{line(rng.randrange(5, 90))}\n{passage if kind == 2 else ''}\n{line(30)}")
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"src{i % 3}", len(t or "")) for i, t in enumerate(invented_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def texts():
    return {i: WORD.findall(t or "") for i, t in enumerate(invented_texts())}


def test_repeated_passages_match_brute_force(docs, texts):
    seen, want = set(), {}
    for i, words in texts.items():
        gone = set()
        for s in range(len(words) - 19):
            window = tuple(words[s : s + 20])
            gone |= set(range(s, s + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    got = {r[0]: tuple(r)[1:] for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == want
    assert sum(w[1] for w in want.values()) > 0


def test_near_duplicates_match_all_pairs(docs, texts):
    first = {}
    for i, words in texts.items():
        first.setdefault(tuple(words) or i, i)
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for w, i in first.items() if isinstance(w, tuple)}
    links, label = Counter(), {i: i for i in first.values()}
    for a, b in combinations(sets, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((label[a], label[b]))
            label = {k: low if v == high else v for k, v in label.items()}
    copies = Counter(first[tuple(w) or i] for i, w in texts.items())
    want = {i: (label[r], links[r], copies[r]) for i, w in texts.items() for r in [first[tuple(w) or i]]}
    assert {r[0]: tuple(r)[1:] for r in near_duplicates.near_duplicates(docs).collect()} == want
    assert sum(links.values()) > 0
    kept = near_duplicates.keep_one_per_class(docs.unionByName(docs))
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == sorted(set(label.values()))


def test_documents_are_split_by_ids_without_sending_the_ids_to_every_task(spark):
    docs = spark.range(3000).selectExpr("nullif(id, 7) doc_id", "string(id) text")
    some, rest = near_duplicates.split_by_ids(docs, spark.range(0, 3000, 3).toDF("doc_id"))
    some, rest = ([r.text for r in part.collect()] for part in (some, rest))
    assert sorted(some + rest, key=int) == [str(i) for i in range(3000)]
    assert {str(i) for i in range(0, 3000, 3)} <= set(some) and len(some) < 1010 and "7" in rest


def test_keeping_one_document_per_class_broadcasts_no_ids(spark, docs, capsys):
    near_duplicates.keep_one_per_class(docs).explain()
    joins = re.findall(r"BroadcastHashJoin \[([^\]]*)\]", capsys.readouterr().out)
    assert joins and not [keys for keys in joins if keys.startswith("doc_id")]


def test_components_of_paths_and_stars(spark):
    edges = spark.range(1, 40).selectExpr("id a", "id - 1 b").union(spark.range(101, 140).selectExpr("100 a", "id b"))
    assert {(r.v, r.c) for r in near_duplicates.components(edges).collect()} == {(v, 0) for v in range(40)} | {(v, 100) for v in range(100, 140)}


def test_packing_round_trip(spark, docs):
    texts = [*invented_texts(), "one <|endoftext|> two  <|endoftext|><|endoftext"]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame([(len(texts) - 1, texts[-1])], "doc_id long, text string"))
    folder = os.environ["TOKENIZER_DIR"]
    public = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    found = {}
    for r in packing.pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), max_length=64).collect():
        assert r.length == len(r.ids) <= 64 and r.length & (r.length - 1) == 0
        found.setdefault(r.doc_id, {})[r.start] = r.ids
    for i, text in enumerate(texts):
        ids = [x for _, piece in sorted(found[i].items()) for x in piece]
        assert ids == [*public.encode(text or "", add_special_tokens=False).ids, 1]


def test_statistics_and_rules(spark, docs, texts):
    got = {r.doc_id: r for r in quality_rules.with_statistics(docs).collect()}
    for i, words in texts.items():
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        many = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if many[w] > 1 for j in range(5)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    rows = [tuple([float(i % 50)] * 2 + [0.2 if i % 5 == 0 else 0.01] + [0.0] * 4 + [i % 5 == 0, i % 3 == 0]) for i in range(600)]
    labelled = spark.createDataFrame(rows, ", ".join(f"{f} double" for f in quality_rules.FEATURES) + ", bad boolean, prune boolean")
    rules = quality_rules.learn_rules(labelled)
    assert [c.feature for rule in rules for c in rule] == ["symbol_share"] and rules[0][0].at_least
    assert quality_rules.learn_rules(labelled.where("not bad")) == []


def test_shortage_goes_to_siblings_first():
    tokens = {("a", "en", "x"): 10, ("a", "en", "y"): 1000, ("b", "en", "x"): 1000}
    budgets = mixing.leaf_budgets(tokens, 400, {}, epochs=2)
    assert budgets == {("a", "en", "x"): 20, ("a", "en", "y"): 180, ("b", "en", "x"): 200}


def test_mixture_meets_budgets_with_whole_documents(spark):
    rows = [(i, 1 + i % 7, "prose", "en" if i % 4 else None, f"s{i % 2}") for i in range(400)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, n_tokens long, domain string, lang string, source string"), budget=1000).collect()
    assert len({(r.doc_id, r.epoch) for r in mixed}) == len(mixed)
    total = sum(r.n_tokens for r in mixed)
    assert 1000 <= total < 1000 + 4 * 7


def test_secrets_are_masked_and_other_strings_stay(spark):
    # Made-up credentials and look-alikes.
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f"then token = \"{digest(i)}\" ends" if i % 2 else f"order number {4000000000000000 + i} was sent", "en", "a", 0) for i in range(80)]
    masked = {r.doc_id: r.text for r in secrets.mask(spark.createDataFrame([*rows, (None, None, None, None, None)], SCHEMA)).collect()}
    assert masked[None] is None and masked[1] == f'then token = "{secrets.MASK}" ends'
    assert all(masked[i] == text for i, text, *_ in rows if i % 2 == 0)


def test_short_and_unusual_credentials_are_masked(spark):
    # Made-up credentials and look-alikes.
    forms = ['password = "{}&3"', "pwd: {}", 'secret = "correct-horse-{}"', 'PGPASSWORD={}', '{{"apiKey": "two words {}"}}']
    plain = ["the key: patience, they said", "password = None", "a monkey: small", "call 4000000000000{} now"]
    rows = [(i, f"so {(forms + plain)[i % 9].format(100 + i)} and patience", "en", "a", 0) for i in range(270)]
    rows += [(900, 'password = "Tr0ub4dor&3"', "en", "a", 0), (901, "pwd: hunter2hunter2", "en", "a", 0), (902, 'secret = "correct-horse-battery-staple"', "en", "a", 0)]
    masked = {r.doc_id: r.text for r in secrets.mask(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [masked[i] for i in (900, 901, 902)] == [f'password = "{secrets.MASK}"', f"pwd: {secrets.MASK}", f'secret = "{secrets.MASK}"']
    for i, text, *_ in rows[:270]:
        assert (masked[i] == text) == (i % 9 >= len(forms)), masked[i]


def test_overlapping_secrets_share_a_mark(spark):
    # A made-up key inside a longer made-up value.
    rows = [(1, 'a password = "&&ghp_0123456789abcdef0123456789&&" b', "en", "a", 0)]
    assert secrets.mask(spark.createDataFrame(rows, SCHEMA)).first().text == f'a password = "{secrets.MASK}" b'


def test_search_matches_brute_force(spark):
    m = np.random.default_rng(2).integers(-300, 300, (400, 24))
    m[7] = m[3]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "vec_id long, v array<long>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.top_k(rows.where("vec_id % 20 = 0"), rows, block_rows=90).collect()}
    for q in range(0, 400, 20):
        scores = m @ m[q]
        best = [k for k in np.lexsort((np.arange(400), -scores)) if k != q][:5]
        assert [got[q, r + 1] for r in range(5)] == [(k, scores[k]) for k in best]


def test_forward_recursion_sums_all_state_paths():
    rng = np.random.default_rng(1)
    model = markov.Model(*(x / x.sum(-1, keepdims=True) for x in (rng.random(2), rng.random((2, 2)))), rng.random((3, 2)))
    symbols = [2, 0, 1]
    paths = np.ndindex(2, 2, 2)
    want = sum(model.start[p[0]] * model.moves[p[0], p[1]] * model.moves[p[1], p[2]] * np.prod(model.emits[symbols, p]) for p in paths)
    got = markov.forward(model, markov.Symbols(np.array([0]), np.array([1, 1, 1]), np.array(symbols)))
    assert got == pytest.approx([np.log(want)])


def test_frequent_words_come_from_all_texts(spark):
    rows = [(f"all {f'own{i} ' * 9}",) for i in range(300)]
    frequent, model, occurrences = markov.train(spark.createDataFrame(rows, "text string"), frequent_words=1, first_texts=3, first_rounds=1, rounds=1)
    size = int(sum(len(text) for text, in rows) ** 0.5)
    assert frequent.hashes[0] == hash_tokens(["all"])[0] and occurrences[0] == 300
    assert len(frequent.hashes) - 1 == size and len(model.emits) == size + markov.CLASSES + 1


def test_segments_are_maximal():
    assert toxicity.segments([3, 4, 30], [2.0, 1.0, 4.0]) == [(3, 4, 3.0), (30, 30, 4.0)]
    assert toxicity.segments([0, 2], [2.0, 3.0]) == [(0, 2, 4.75)]


def test_lexicon_keeps_every_word_that_passes(spark):
    # Made-up words stand for toxic ones.
    words = "concat_ws(' ', transform(sequence(1, 21000), i -> translate(cast(i as string), '0123456789', 'abcdefghij')))"
    labelled = spark.range(120).selectExpr(f"if(id % 2 = 0, {words}, 'fine') text", "cast(id % 2 = 0 as int) toxic")
    assert len(toxicity.train(labelled).scores) == 21000


def test_held_out_accuracy(spark, sf001):
    langs = jobs.document_languages(spark, sf001).where("held_out").join(jobs.table(spark, sf001, "documents").select("doc_id", "lang"), "doc_id")
    assert langs.selectExpr("avg(cast(lang = lang_pred as double))").first()[0] > 0.97
    toxic = jobs.toxic_documents(spark, sf001).where("held_out").join(jobs.table(spark, sf001, "labels"), "doc_id")
    assert toxic.selectExpr("avg(cast(toxic = predicted as double))").first()[0] > 0.9


def test_near_duplicates_build_no_table_in_the_driver(spark, capsys):
    docs = spark.createDataFrame([(i, f"one two three four five six {i // 2}") for i in range(20)], "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs)
    assert found.count() == 20
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

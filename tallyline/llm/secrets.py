"""Find credentials in texts: wide patterns propose strings, and a random forest removes the false ones.

Proposed are long runs of key characters, passwords in addresses, and every value that a text assigns to a
credential's name, be it in a sentence.  The forest judges a string by its length, its character transitions, how much
of it the corpus's own words cover, whether and how it is assigned, the path of the document, and the words beside it.
It learns from passages that readers labelled, and from strings of the documents whose format or name settles the case.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.hashing import slices

CANDIDATE = re.compile(r"[A-Za-z0-9+/_\-.@]{16,}")
TRANSITION = re.compile(r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])|[+/_\-.@]")
PATH_WORDS = ("test", "example", "sample", "doc", "fixture", "mock")
NEIGHBOURS = 32
# Public formats of keys, and names that credentials are assigned to.
KEY_FORMATS = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abprs]-|^AIza[A-Za-z0-9_-]{35}$|^sk_live_"
CREDENTIAL_NAMES = ("password", "passwd", "pwd", "secret", "token", "apikey", "key", "credential")
# A name (alone, or the end of PGPASSWORD or apiKey, but not of monkey), perhaps a type, and a value: quoted, or up to a space.
ASSIGNED = re.compile(
    rf"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z])|(?!(?i:key)))((?i:{'|'.join(CREDENTIAL_NAMES)}))s?[\"'`\]]*[ \t]*(?::[ \t]*[A-Za-z_.\[\]|]+[ \t]*=|[:=]+>?)[ \t]*"
    r"""(?:(["'`])((?:\\.|(?!\2)[^\\\n])+)\2|["'`]*(<[^<>\n]+>|\S*[^\s,;"'`]))"""
)
# scheme://user:password@host, and "the phrase for the safe is some words, ..."
ADDRESS = re.compile(r"://[^\s:/@]*:([^\s/@]+)@")
SPOKEN = re.compile(r"\b((?i:pass ?phrase|phrase|code|pin|password|secret))\b[^\n.,;:=]{0,40}? is ([^\n.,;:=]*[^\s.,;:=])")
# Values that stand for something else: constants, variables, calls, and marks to be filled in.
REFERENCE = r"^(?i:none|null|nil|true|false|undefined|str|string|x+|\*+|\.+)$|^[$%<{]|^[A-Za-z_][\w.]*[(\[]"
MASK = "[secret]"


def common_words(docs: DataFrame, words: int = 5000) -> list[str]:
    """The most frequent words of four to ten letters in all documents."""
    word = F.explode(F.split(F.lower(F.col("text").cast("string")), "[^a-z]+")).alias("word")
    top = docs.select(word).where(F.length("word").between(4, 10)).groupBy("word").count().orderBy(F.desc("count"), "word").limit(words)
    return [r.word for r in top.collect()]


def coverage(value: str, words: frozenset[str]) -> float:
    """Share of a string that words cover, the longest word first at each place."""
    value, at, covered = value.lower(), 0, 0
    while at < len(value):
        size = next((n for n in range(min(10, len(value) - at), 3, -1) if value[at : at + n] in words), 0)
        covered, at = covered + size, at + max(1, size)
    return covered / max(1, len(value))


def features(value: str, before: str, after: str, path: str, words: frozenset[str], assigned: int = 0) -> list[float]:
    """What the forest sees of a candidate, first how it is ``assigned``; ``before`` and ``after`` are the texts beside it."""
    n = len(value)
    beside = [0.0] * NEIGHBOURS
    for word in re.findall("[a-z]+", before.lower())[-2:] + re.findall("[a-z]+", after.lower())[:1]:
        beside[zlib.crc32(word.encode()) % NEIGHBOURS] += 1.0
    shares = [sum(map(test, value)) / n for test in (str.isdigit, str.isupper)]
    path = path.lower()
    return [float(assigned), float(n), len(TRANSITION.findall(value)) / n, *shares, coverage(value, words), float(path.count("/")), float(any(w in path for w in PATH_WORDS)), len(set(value)) / n, *beside]


def proposals(text: str) -> dict[tuple[int, int], tuple[str, int]]:
    """(start, end) of each candidate, with the name it is given to and how.

    This is 0 if it is not assigned, 1 if bare, 2 if quoted, 3 in an address and 4 in a sentence.  A run of key
    characters inside a longer assigned value is a candidate of its own.
    """
    found = {m.span(1): ("", 3) for m in ADDRESS.finditer(text)} if "://" in text else {}
    in_address = {start for start, _ in found}
    for m in SPOKEN.finditer(text) if " is " in text else ():
        found[m.span(2)] = (m[1].lower(), 4)
    for m in CANDIDATE.finditer(text):
        if m.start() not in in_address and re.search("[0-9]", m.group()):
            found[m.span()] = ((re.findall("[A-Za-z]+", text[max(0, m.start() - 32) : m.start()])[-1:] or [""])[0].lower(), 0)
    lower = text.lower()
    for m in ASSIGNED.finditer(text) if any(name in lower for name in CREDENTIAL_NAMES) else ():
        found[m.span(3 if m[2] else 4)] = (m[1].lower(), 2 if m[2] else 1)
    return found


def candidates(docs: DataFrame, words: list[str], path: str = "source") -> DataFrame:
    """(doc_id, text_hash, start, value, name, features) of every string that may be a credential.

    These are runs of 16 or more key characters with a digit, and values of any length assigned to one of
    ``CREDENTIAL_NAMES``.  ``start`` counts characters from 0; ``name`` is the word just before the string, or the
    name it is assigned to.  Null texts have none.
    """
    known = docs.sparkSession.sparkContext.broadcast(frozenset(words))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text_hash, text, where in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_hash", "text", "path")), strict=True):
                for (a, b), (name, assigned) in proposals(text or "").items():
                    seen = features(text[a:b], text[max(0, a - 32) : a], text[b : b + 32], where or "", known.value, assigned)
                    rows.append((doc_id, text_hash, a, text[a:b], name, seen))
            kinds = {"doc_id": pa.int64(), "text_hash": pa.int64(), "start": pa.int64(), "value": pa.string(), "name": pa.string(), "features": pa.list_(pa.float64())}
            columns = list(zip(*rows, strict=True)) or [[] for _ in kinds]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"), F.col(path).cast("string").alias("path"))
    return texts.mapInArrow(find, "doc_id long, text_hash long, start long, value string, name string, features array<double>")


def seed_label() -> Column:
    """Label of strings that need no reader: a public key format, or a value given to a credential's name, is a secret.

    References and bare words of the corpus, as in "the key: patience", are none.  Other words and phrases given to
    such a name have no label.
    """
    value, assigned, covered = F.col("value"), F.col("features")[0], F.col("features")[5]
    word = value.rlike(r"^\p{L}+\p{Punct}*$")
    named = (
        F.when((assigned > 0) & (value.rlike(REFERENCE) | (word & (assigned == 1) & (covered * F.length("value") >= F.length(F.regexp_replace("value", r"\P{L}", ""))))), 0.0)
        .when((assigned > 0) & (word | value.rlike(r"\s")), None)
        .otherwise(1.0)
    )
    return F.when(value.rlike(KEY_FORMATS), 1.0).when(F.col("name").isin(*CREDENTIAL_NAMES), named).otherwise(0.0)


def reviewed_candidates(texts: DataFrame, findings: DataFrame) -> DataFrame:
    """Candidates in ``texts`` (doc_id, text) that readers judged, with their label: 1 a secret, 0 harmless.

    ``findings`` holds doc_id, start, length and is_secret, which is null where the readers disagree.
    """
    found = candidates(texts.select("doc_id", "text", F.lit(None).alias("path")), common_words(texts), "path").withColumn("length", F.length("value"))
    settled = findings.where(F.col("is_secret").isNotNull()).select("doc_id", "start", "length", F.col("is_secret").cast("double").alias("label"))
    return found.join(settled, ["doc_id", "start", "length"]).select("value", "features", "label")


def some_of_each_label(findings: DataFrame, per_label: int = 5000) -> DataFrame:
    """At most about ``per_label`` findings (value, features, label) of each label, chosen by hash."""
    findings = findings.where(F.col("label").isNotNull())
    share = F.lit(0.0)
    for row in findings.groupBy("label").count().collect():
        share = F.when(F.col("label") == row.label, min(1.0, per_label / row["count"])).otherwise(share)
    return findings.where(F.pmod(F.xxhash64("value", "features"), F.lit(1 << 20)) < share * (1 << 20)).select("label", "features")


def train(findings: DataFrame, trees: int = 20, depth: int = 8) -> RandomForestClassificationModel | None:
    """Fit on all ``findings`` (features, label); without both labels there is nothing to tell apart, and no model."""
    rows = findings.select("label", array_to_vector("features").alias("vector")).repartition(6).checkpoint()
    if rows.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(featuresCol="vector", numTrees=trees, maxDepth=depth, seed=3).fit(rows)


def judged(found: DataFrame, model: RandomForestClassificationModel | None) -> DataFrame:
    """Add ``probability`` that a candidate is a secret; without a model every candidate counts as one."""
    if model is None:
        return found.withColumn("probability", F.lit(1.0))
    scored = model.setProbabilityCol("chance").transform(found.withColumn("vector", array_to_vector("features")))
    return scored.withColumn("probability", vector_to_array("chance")[1]).select(*found.columns, "probability")


def scan(docs: DataFrame, path: str = "source", reviewed: DataFrame | None = None) -> DataFrame:
    """(doc_id, text_hash, start, length, name, probability) of every secret in the texts, without the secret itself.

    A secret may lie within a longer one.  ``reviewed`` holds candidates that readers judged (``reviewed_candidates``).
    """
    found = candidates(docs, common_words(docs), path).checkpoint()
    labelled = some_of_each_label(found.withColumn("label", seed_label()))
    model = train(labelled if reviewed is None else labelled.union(some_of_each_label(reviewed.checkpoint())))
    return judged(found, model).where("probability >= 0.5").select("doc_id", "text_hash", "start", F.length("value").alias("length"), "name", "probability")


def mask(docs: DataFrame, path: str = "source", reviewed: DataFrame | None = None) -> DataFrame:
    """The documents with every secret in ``text`` replaced by a mark; no row goes, other columns stay.

    Secrets go back to their rows by doc_id and text, so repeated and null ids are safe.
    """
    spans = scan(docs, path, reviewed).groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("_spans"))
    text = F.col("row.text").cast("string")
    pieces = F.aggregate(
        "_spans",
        F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at")),
        # What overlaps the secret before it shares its mark.
        lambda a, s: F.struct(
            F.when(s.start < a["at"], a.done)
            .otherwise(F.concat(a.done, F.substring(text, (a["at"] + 1).cast("int"), (s.start - a["at"]).cast("int")), F.lit(MASK))).alias("done"),
            F.greatest(a["at"], s.start + s.length).alias("at"),
        ),
        lambda a: F.concat(a.done, F.substring(text, (a["at"] + 1).cast("int"), F.length(text))),
    )
    # Columns of the documents stay inside a struct, where no name can clash.
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    masked = F.when(F.col("_spans").isNull(), text).otherwise(pieces)
    return rows.join(spans, same, "left").select(F.col("row").withField("text", masked).alias("row")).select("row.*")

"""Quality rules learned from labelled documents as an ordered list of threshold conjunctions.

Sequential covering: grow one conjunction over two thirds of the labelled documents, prune it on the rest, keep it
if it is precise there, take the documents it covers away, and go on.  The learner only sees counts: each step is
one aggregation over binned statistics.  The rules come out as one Spark conditional expression.
"""

from __future__ import annotations

from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "\\x20\\x09-\\x0D"
WINDOW = 5
FEATURES = ("n_words", "word_length", "symbol_share", "upper_share", "mark_share", "dup_line_share", "repeat_share")


class Condition(NamedTuple):
    feature: str
    at_least: bool
    cut: float

    def column(self) -> Column:
        return F.col(self.feature) >= self.cut if self.at_least else F.col(self.feature) < self.cut

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.cut:.6g}"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _count(pattern: str) -> Column:
    """Characters of the text that match a character class."""
    return F.length(F.regexp_replace("_text", f"[^{pattern}]+", "")).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found twice or more in the array."""
    windows = F.when(
        F.size(words) >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW))),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(placed, lambda s: F.filter(s, lambda x, i: (x.h == F.get(s, i - 1).h) | (x.h == F.get(s, i + 1).h)))
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda x: x.i)),
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda a, i: F.struct((a.n + F.least(F.lit(WINDOW), i - a.last)).alias("n"), i.alias("last")),
            lambda a: a.n,
        )

    return _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add counts and shares of each whole text; a null text has no words.  Clashing input columns are replaced.

    Counts: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.  Shares, between 0 and 1 but for
    word_length: ``FEATURES``.  Windows of words are compared by 64-bit hash within one text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return (
        docs.withColumns({"_text": text, "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))})
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": _count("#*$%&|<>"),
            "_upper": _count("\\p{Lu}"),
            "_marks": _count("!?"),
            "_lines": lines,
            "n_repeat_words": _repeated_words(F.col("_words")).cast("long"),
        })
        .withColumns({"_n_lines": F.size("_lines"), "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")})
        .withColumns({
            "word_length": share("word_chars", "n_words"),
            "symbol_share": share("n_symbols", "word_chars"),
            "upper_share": share("_upper", "word_chars"),
            "mark_share": share("_marks", "word_chars"),
            "dup_line_share": share("n_dup_lines", "_n_lines"),
            "repeat_share": share("n_repeat_words", "n_words"),
        })
        .drop("_text", "_words", "_upper", "_marks", "_lines", "_n_lines")
    )


def base_failed() -> Column:
    """Too short, or more than a fifth of the words repeat; no learning involved."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _gain(bad: float, good: float, all_bad: float, all_good: float) -> float:
    """Information gained about the covered bad documents."""
    return bad * (log2(bad / (bad + good)) - log2(all_bad / (all_bad + all_good))) if bad else 0.0


def _bin(feature: str, cuts: list[float]) -> Column:
    """How many of the cuts the feature reaches."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: F.col(feature) >= cut)) if cuts else F.lit(0)


def learn_rules(
    labelled: DataFrame, max_rules: int = 8, max_conditions: int = 4, min_precision: float = 0.9, min_bad: int = 5, bins: int = 32
) -> list[list[Condition]]:
    """Rules that tell bad documents from good ones, the first to be tried first.

    ``labelled`` holds ``FEATURES``, a boolean ``bad`` and a boolean ``prune`` (the part that judges the rules).
    Rows whose ``bad`` is null are left out.  All labelled rows count.  Without bad rows there are no rules.
    """
    labelled = labelled.where(F.col("bad").isNotNull()).select(*FEATURES, "bad", "prune").checkpoint()
    steps = [i / bins for i in range(1, bins)]
    every, bad_only = labelled.approxQuantile(list(FEATURES), steps, 0.002), labelled.where("bad").approxQuantile(list(FEATURES), steps, 0.002)
    cuts = {f: sorted({*a, *b}) for f, a, b in zip(FEATURES, every, bad_only, strict=True)}
    binned = labelled.select(
        "bad", "prune", *FEATURES,
        F.array(*[_bin(f, cuts[f]) for f in FEATURES]).alias("bins"),
    ).checkpoint()
    counts = [F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")]
    rules: list[list[Condition]] = []
    left = binned
    while len(rules) < max_rules:
        rule: list[Condition] = []
        covered = left.where(~F.col("prune"))
        while len(rule) < max_conditions:
            table = covered.select("bad", F.posexplode("bins").alias("feature", "bin")).groupBy("feature", "bin").agg(*counts).collect()
            found = {(r.feature, r.bin): (r.bad, r.good) for r in table}
            all_bad, all_good = (sum(v[i] for (f, _), v in found.items() if f == 0) for i in (0, 1))
            if not all_bad or not all_good:
                break
            best, choice = 0.0, None
            for f, name in enumerate(FEATURES):
                bad = good = 0
                for b, cut in enumerate(cuts[name]):
                    bad, good = bad + found.get((f, b), (0, 0))[0], good + found.get((f, b), (0, 0))[1]
                    for at_least, x, y in ((False, bad, good), (True, all_bad - bad, all_good - good)):
                        if (gain := _gain(x, y, all_bad, all_good)) > best:
                            best, choice = gain, Condition(name, at_least, cut)
            if choice is None or best < 0.01 * all_bad:
                break
            rule.append(choice)
            covered = covered.where(choice.column())
        if not rule:
            break
        prefixes = [matches(rule[: i + 1]) for i in range(len(rule))]
        judged = left.where("prune").agg(*[F.struct(F.count_if(p & F.col("bad")), F.count_if(p & ~F.col("bad"))) for p in prefixes]).first()
        worth = [((bad - good) / (bad + good) if bad >= min_bad and bad >= min_precision * (bad + good) else -1.0, bad, i + 1) for i, (bad, good) in enumerate(judged)]
        value, _, length = max(worth)
        if value < 0:
            break
        rules.append(rule[:length])
        left = left.where(~matches(rules[-1]))
    return rules


def matches(rule: list[Condition]) -> Column:
    found = F.lit(True)
    for condition in rule:
        found = found & condition.column()
    return found


def first_rule(rules: list[list[Condition]]) -> Column:
    """The text of the first rule that a document matches, or null."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        found = F.when(matches(rule), F.lit(" and ".join(map(str, rule)))).otherwise(found)
    return found


def with_bad_label(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    """Join quality labels (1 good, 0 bad; the lowest counts if a document has several); a third judges the rules."""
    marks = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    return statistics.drop("bad").join(marks, "doc_id").withColumn("prune", F.crc32(F.col("doc_id").cast("string")) % 3 == 0)


def with_verdict(statistics: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """Add base_failed, rule (the one that rejects the document, if any) and kept."""
    return statistics.withColumns({"base_failed": base_failed(), "rule": first_rule(rules)}).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull()
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that pass the base limits and the rules learned from their labelled part, with their own columns.

    Rows are judged one by one, so repeated rows, null ids and null columns stay as they are; a null text fails.
    """
    labelled = docs.select("doc_id", "text").join(labels.where(F.col("quality").isNotNull()).select("doc_id").distinct(), "doc_id", "left_semi")
    rules = learn_rules(with_bad_label(with_statistics(labelled), labels))
    judged = with_verdict(with_statistics(docs.select(F.struct("*").alias("_row"), "text")), rules)
    # A filter on a generated column stays above the counts; a plain one would be merged with them and repeat their work.
    return judged.select("_row", F.explode(F.array("kept")).alias("_keep")).where("_keep").select("_row.*")

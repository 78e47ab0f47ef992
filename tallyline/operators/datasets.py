"""Self-describing labelled dataset files, parsed from their lines.

A file, counting only significant lines (trimmed of characters up to U+0020,
not blank, not a comment: longer than two characters and starting with
``//``), holds:

1. ``F``, the number of features (first token);
2. ``F`` lines ``name dash first second``;
3. two lines whose first tokens are the label values;
4. ``N``, the number of records (first token);
5. ``N`` records ``name label v1 ... vF``; extra tokens and later lines are ignored.

Fields are runs of non-whitespace.  Files are validated as a whole: a bad
header, a short record among the first ``N`` or fewer than ``N`` records make
the file invalid, and an invalid file yields no examples.

The per-file tables (header facts, spec arrays) have one row per file; the
line-level work is joined against them, so data never passes through the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import java_trim, whitespace_tokens
from tallyline.operators.ordering import number_rows

LINE_BLOCK = 1 << 20  # lines numbered per block: larger files are split across tasks
NON_NEGATIVE_INT = r"^[0-9]+$"


def significant_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` of the significant lines, trimmed."""
    t = java_trim(F.col("line"))
    comment = (F.length(t) > 2) & t.startswith("//")
    return (lines.select("file_name", "line_no", t.alias("line"))
            .filter((F.length("line") > 0) & ~F.when(comment, True).otherwise(False)))


def _parse_count(token: Column) -> Column:
    """The count as declared; sums with it need ``bigint``, as it may be any ``int``."""
    return F.when(token.rlike(NON_NEGATIVE_INT), token.try_cast("int"))


def numbered_tokens(lines: DataFrame, materialize: bool = True) -> DataFrame:
    """Significant lines with ``k`` (1-based ordinal in the file), ``tokens``, ``n_tokens``.

    Header facts, specs and examples all read this table, so by default it is
    written once to the checkpoint folder (which also cuts its lineage)
    instead of being re-tokenized and re-numbered by each of them.
    """
    sig = significant_lines(lines)
    numbered = number_rows(sig, ["file_name"], ["line_no"],
                           F.floor(F.col("line_no") / LINE_BLOCK), name="k")
    tok = whitespace_tokens(F.col("line"))
    out = numbered.select("file_name", "k", tok.alias("tokens"), F.size(tok).alias("n_tokens"))
    return out.checkpoint() if materialize else out


def header_facts(lines: DataFrame, numbered: DataFrame | None = None) -> DataFrame:
    """One row per file: ``F``, ``N`` and the verdict.

    Columns: ``file_name, n_features, declared, header_ok, n_sig, first_short_k, valid, reason, records``.
    """
    tok = numbered if numbered is not None else numbered_tokens(lines)
    files = lines.select("file_name").distinct()
    f_rows = tok.filter(F.col("k") == 1).select("file_name", _parse_count(F.get("tokens", 0)).alias("F"))
    joined = tok.join(f_rows.filter(F.col("F").isNotNull()), "file_name")
    k, f, n_tok = F.col("k"), F.col("F").cast("bigint"), F.col("n_tokens")
    per_file = joined.groupBy("file_name", "F").agg(
        F.count(F.lit(1)).alias("n_sig"),
        F.count_if((k >= 2) & (k <= f + 1) & (n_tok < 4)).alias("bad_features"),
        F.max(F.when(k == f + 4, F.get("tokens", 0))).alias("n_token"),
        F.min(F.when((k >= f + 5) & (n_tok < f + 2), k)).alias("first_short_k"),
    )
    facts = files.join(f_rows, "file_name", "left").join(per_file.drop("F"), "file_name", "left")
    n = _parse_count(F.col("n_token"))
    header_ok = (f.isNotNull() & (F.col("n_sig") >= f + 4)
                 & (F.col("bad_features") == 0) & n.isNotNull())
    short = F.col("first_short_k").isNotNull() & (F.col("first_short_k") <= f + 4 + n)
    missing = (F.col("n_sig") - f - 4) < n
    reason = (F.when(~F.coalesce(header_ok, F.lit(False)), F.lit("bad_header"))
              .when(short, F.lit("short_record"))
              .when(missing, F.lit("missing_records")))
    return facts.select(
        "file_name",
        F.col("F").alias("n_features"),
        n.alias("declared"),
        F.coalesce(header_ok, F.lit(False)).alias("header_ok"),
        "n_sig", "first_short_k",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.when(reason.isNull(), n.cast("bigint")).alias("records"),
    )


def validation(lines: DataFrame) -> DataFrame:
    """One verdict per file: ``file_name, valid, reason, n_features, declared, records``."""
    return header_facts(lines).select("file_name", "valid", "reason", "n_features", "declared", "records")


def feature_specs(numbered: DataFrame, facts: DataFrame) -> DataFrame:
    """Header rows of files with a good header: ``file_name, pos, feature, first, second``.

    ``pos`` 0..F-1 are the features; ``pos`` F is the label domain named ``output``.
    """
    good = facts.filter("header_ok").select("file_name", F.col("n_features").cast("bigint").alias("F"))
    head = numbered.join(good, "file_name").filter(F.col("k") <= F.col("F") + 3).filter(F.col("k") >= 2)
    feats = head.filter(F.col("k") <= F.col("F") + 1).select(
        "file_name", (F.col("k") - 2).cast("int").alias("pos"),
        F.get("tokens", 0).alias("feature"), F.get("tokens", 2).alias("first"),
        F.get("tokens", 3).alias("second"))
    labels = (head.filter(F.col("k") >= F.col("F") + 2)
              .groupBy("file_name", "F")
              .agg(F.max(F.when(F.col("k") == F.col("F") + 2, F.get("tokens", 0))).alias("first"),
                   F.max(F.when(F.col("k") == F.col("F") + 3, F.get("tokens", 0))).alias("second"))
              .select("file_name", F.col("F").cast("int").alias("pos"), F.lit("output").alias("feature"),
                      "first", "second"))
    return feats.unionByName(labels)


def spec_arrays(specs: DataFrame) -> DataFrame:
    """One row per file: feature names, first and second values in position order,
    the label pair and a comparable ``spec`` struct (header-sized per file)."""
    entries = specs.groupBy("file_name").agg(
        F.array_sort(F.collect_list(F.struct("pos", "feature", "first", "second"))).alias("entries"))
    body = F.slice("entries", 1, F.size("entries") - 1)
    last = F.element_at("entries", -1)
    return entries.select(
        "file_name",
        (F.size("entries") - 1).alias("F"),
        F.transform(body, lambda e: e["feature"]).alias("names"),
        F.transform(body, lambda e: e["first"]).alias("firsts"),
        F.transform(body, lambda e: e["second"]).alias("seconds"),
        last["first"].alias("label_first"),
        last["second"].alias("label_second"),
        F.transform("entries", lambda e: F.struct(e["feature"], e["first"], e["second"])).alias("spec"),
    )


def parse_examples(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Parse every file.

    Returns ``(examples, facts, specs, arrays)``: the coded examples of valid
    files (``file_name, ord, name, label, y, features``), the per-file verdicts,
    the header rows and the per-file spec arrays.
    """
    tok = numbered_tokens(lines)
    # Per-file tables (one row per file) are read by every consumer of the
    # parse; they are small, so they are materialized once.
    facts = header_facts(lines, tok).checkpoint()
    specs = feature_specs(tok, facts)
    arrays = spec_arrays(specs).checkpoint()
    valid = facts.filter("valid").select("file_name", F.col("declared").cast("bigint").alias("N")).join(arrays, "file_name")
    rec = tok.join(valid, "file_name").filter(
        (F.col("k") >= F.col("F") + 5) & (F.col("k") <= F.col("F") + 4 + F.col("N")))
    values = F.slice("tokens", 3, F.col("F"))
    features = F.transform(values, lambda v, i: F.when(v == F.get("firsts", i), 0)
                           .when(v == F.get("seconds", i), 1).otherwise(-1))
    label = F.get("tokens", 1)
    examples = rec.select(
        "file_name",
        (F.col("k") - F.col("F") - 5).cast("bigint").alias("ord"),
        F.get("tokens", 0).alias("name"),
        label.alias("label"),
        F.when(label == F.col("label_first"), 0).when(label == F.col("label_second"), 1)
        .otherwise(-1).alias("y"),
        features.alias("features"),
    )
    return examples, facts, specs, arrays


def family_of(file_name: Column) -> Column:
    return F.regexp_extract(file_name, r"^(.*)/[^/]*$", 1)


def split_of(file_name: Column) -> Column:
    return F.regexp_extract(file_name, r"/(train|tune|test)\.txt$", 1)


def family_consistency(facts: DataFrame, arrays: DataFrame) -> DataFrame:
    """Per family: valid split files and whether their specs agree (``usable``)."""
    files = (facts.select("file_name", "valid")
             .join(arrays.select("file_name", "spec"), "file_name", "left")
             .withColumn("family", family_of(F.col("file_name")))
             .withColumn("split", split_of(F.col("file_name"))))
    split_valid = (F.col("split") != "") & F.col("valid")
    per_family = files.groupBy("family").agg(
        F.count_distinct(F.when(split_valid, F.col("split"))).cast("int").alias("valid_splits"),
        F.count_distinct(F.when(split_valid, F.col("spec"))).alias("n_specs"),
    )
    return per_family.select(
        "family", "valid_splits",
        ((F.col("valid_splits") == 3) & (F.col("n_specs") == 1)).alias("specs_match"),
    ).withColumn("usable", F.col("specs_match"))


def format_values(features: Column, firsts: Column, seconds: Column, encoded: bool) -> Column:
    """Record values as declared tokens (``?`` for unknown) or as code text."""
    if encoded:
        return F.transform(features, lambda c: c.cast("string"))
    return F.transform(features, lambda c, i: F.when(c == 0, F.get(firsts, i))
                       .when(c == 1, F.get(seconds, i)).otherwise(F.lit("?")))


def record_line(encoded: bool = False) -> Column:
    """``'name label v1 ... vF'`` of an example joined with its file's spec arrays."""
    vals = format_values(F.col("features"), F.col("firsts"), F.col("seconds"), encoded)
    return F.array_join(F.concat(F.array(F.col("name"), F.col("label")), vals), " ")

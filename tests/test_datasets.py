import os
import random
import tempfile

import pytest

from tallyline.operators import datasets as ds

AND_FILE = """// logical AND
2
left - off on
right - off on

no
yes
4
e0 no off off
e1 no off on
e2 no on off
e3 yes on on"""


def _lines(spark, files: dict[str, str]):
    rows = [(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def _parse(spark, files):
    examples, facts, specs, arrays = ds.parse_examples(_lines(spark, files))
    verdicts = {r.file_name: r for r in facts.collect()}
    ex = {}
    for r in examples.orderBy("file_name", "ord").collect():
        ex.setdefault(r.file_name, []).append((r.ord, r.name, r.label, r.y, r.features))
    return verdicts, ex, specs


def test_and_file(spark):
    verdicts, ex, specs = _parse(spark, {"f/train.txt": AND_FILE})
    assert verdicts["f/train.txt"].valid
    assert ex["f/train.txt"] == [(0, "e0", "no", 0, [0, 0]), (1, "e1", "no", 0, [0, 1]),
                                 (2, "e2", "no", 0, [1, 0]), (3, "e3", "yes", 1, [1, 1])]
    rows = sorted((r.pos, r.feature, r.first, r.second) for r in specs.collect())
    assert rows == [(0, "left", "off", "on"), (1, "right", "off", "on"), (2, "output", "no", "yes")]


@pytest.mark.parametrize("variant,reason,n", [
    (AND_FILE + "\ne4 yes on on", None, 4),                       # surplus record ignored
    (AND_FILE.replace("e3 yes on on", ""), "missing_records", None),
    (AND_FILE.replace("e1 no off on", "//"), "short_record", None),   # bare // is data
    (AND_FILE.replace("e1 no off on", "e1 no off on extra"), None, 4),
    (AND_FILE.replace("e1 no off on", "e1 no off"), "short_record", None),
    (AND_FILE.replace("\n4\n", "\n4.0\n"), "bad_header", None),
    (AND_FILE.replace("right - off on", "right off on"), "bad_header", None),
    (AND_FILE.replace("e2 no on off", "e2\tno \ton\toff\r"), None, 4),
    (AND_FILE.replace("e2 no on off", "// e2 no on off\ne2 no on off"), None, 4),
])
def test_variants(spark, variant, reason, n):
    verdicts, ex, _ = _parse(spark, {"f/test.txt": variant})
    v = verdicts["f/test.txt"]
    assert v.reason == reason
    assert (len(ex.get("f/test.txt", [])) or None) == n


def test_unknown_values_and_labels(spark):
    text = AND_FILE.replace("e1 no off on", "e1 maybe ? on")
    _, ex, _ = _parse(spark, {"f/train.txt": text})
    assert ex["f/train.txt"][1] == (1, "e1", "maybe", -1, [-1, 1])


def test_family_consistency(spark):
    swapped = AND_FILE.replace("right - off on", "right - on off")
    files = {"a/train.txt": AND_FILE, "a/tune.txt": AND_FILE, "a/test.txt": AND_FILE,
             "b/train.txt": AND_FILE, "b/tune.txt": AND_FILE, "b/test.txt": swapped,
             "c/train.txt": AND_FILE, "c/test.txt": AND_FILE}
    _, facts, _, arrays = ds.parse_examples(_lines(spark, files))
    got = {r.family: (r.valid_splits, r.specs_match, r.usable)
           for r in ds.family_consistency(facts, arrays).collect()}
    assert got == {"a": (3, True, True), "b": (3, False, False), "c": (2, False, False)}


def test_significant_lines(spark):
    lines = _lines(spark, {"x": "  // comment\n//\n\t\n a b \r\n/"})
    got = [(r.line_no, r.line) for r in ds.significant_lines(lines).orderBy("line_no").collect()]
    assert got == [(2, "//"), (4, "a b"), (5, "/")]


def test_format_round_trip(spark):
    examples, _, _, arrays = ds.parse_examples(_lines(spark, {"f/train.txt": AND_FILE}))
    lines = examples.join(arrays, "file_name").select("ord", ds.record_line().alias("v"),
                                                        ds.record_line(True).alias("c"))
    got = [(r.v, r.c) for r in lines.orderBy("ord").collect()]
    assert got[3] == ("e3 yes on on", "e3 yes 1 1")
    assert [g[0] for g in got] == AND_FILE.split("\n")[-4:]


@pytest.fixture
def small_splits(spark):
    """Text files are read in pieces of 2,000 bytes."""
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_huge_counts_make_only_their_own_file_invalid(spark):
    huge = {f"f{i}/test.txt": AND_FILE.replace(f"\n{old}\n", f"\n{2**31 - 1}\n", 1) for i, old in enumerate(("2", "4"))}
    verdicts, ex, _ = _parse(spark, huge | {"f/test.txt": AND_FILE})
    assert [verdicts[f"f{i}/test.txt"].reason for i in (0, 1)] == ["bad_header", "missing_records"]
    assert list(ex) == ["f/test.txt"] and len(ex["f/test.txt"]) == 4

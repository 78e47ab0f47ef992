from pyspark.sql import functions as F

from tallyline.functions.text import decode_utf8, java_trim, single_space_tokens, whitespace_tokens

# Tokenizer cases: line -> expected tokens (single-space split semantics).
SPACE_CASES = [
    ("a b a", ["a", "b", "a"]),
    ("A a,", ["A", "a,"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("a\tb", ["a\tb"]),
    ("", [""]),
    ("  ", []),
    ("x\r", ["x\r"]),
    ("  a ", ["", "", "a"]),
]


def test_single_space_tokens(spark):
    df = spark.createDataFrame([(l,) for l, _ in SPACE_CASES] + [(None,)], "line string")
    got = [r.t for r in df.select(single_space_tokens(F.col("line")).alias("t")).collect()]
    assert got[:-1] == [t for _, t in SPACE_CASES]
    assert got[-1] is None


def _java_split(line: str) -> list[str]:
    """The splitting rule written out plainly: split on ' ', drop trailing empties."""
    parts = line.split(" ")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and line != "":
        return []
    return parts


def test_single_space_tokens_exhaustive(spark):
    import itertools
    lines = ["".join(p) for n in range(0, 6) for p in itertools.product("a \t", repeat=n)]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = {r.line: r.t for r in df.select("line", single_space_tokens(F.col("line")).alias("t")).collect()}
    for line in lines:
        assert got[line] == _java_split(line), repr(line)


def test_whitespace_tokens(spark):
    line = "n1  good\tT F\u001cT x y 　z "
    got = spark.range(1).select(whitespace_tokens(F.lit(line)).alias("t")).first().t
    assert got == ["n1", "good", "T", "F", "T x y", "z"]


def test_java_trim(spark):
    cases = {"\t x \r": "x", " x ": " x ", "x  ": "x  ", "  ": "",
             "\x01a\x1f": "a", "a": "a"}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.t for r in df.select("line", java_trim(F.col("line")).alias("t")).collect()}
    assert got == cases


def test_decode_utf8_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"\xe9abc d"),), (bytearray(b"ok"),), (None,)], "v binary")
    got = [r.s for r in df.select(decode_utf8(F.col("v")).alias("s")).collect()]
    assert got == ["�abc d", "ok", None]

"""Labels settled from reviews.  All passages and opinions are made up for the tests."""

from tallyline.operators.reviews import locate_findings, settle_reviews

REVIEWS = "doc_id long, start int, length int, reader string, is_secret boolean, reviewed_at int"


def test_latest_opinion_of_each_reader_counts(spark):
    rows = [(1, 0, 3, "a", True, 1), (1, 0, 3, "a", None, 2), (1, 0, 3, "b", False, 1), (1, 0, 3, "b", False, 1),
            (2, 0, 3, "a", True, 1), (2, 0, 3, "b", False, 1), (3, 1, 2, "a", False, 1), (3, 1, 2, "a", True, 5)]
    got = {r.doc_id: (r.n_secret, r.n_harmless, r.is_secret) for r in settle_reviews(spark.createDataFrame(rows, REVIEWS)).collect()}
    assert got == {1: (0, 1, False), 2: (1, 1, None), 3: (1, 0, True)}


def test_passages_outside_their_text_have_a_reason(spark):
    texts = spark.createDataFrame([(1, "a🔑bc"), (2, "")], "doc_id long, text string")
    spans = [(1, 1, 2), (1, 3, 1), (1, 3, 2), (1, -1, 2), (1, 0, 0), (2, 0, 1), (3, 0, 1), (1, 2**31 - 1, 2**31 - 1)]
    got = {tuple(r)[:3]: (r.found, r.reason) for r in locate_findings(spark.createDataFrame(spans, "doc_id long, start int, length int"), texts).collect()}
    assert [got[s] for s in spans] == [
        ("🔑b", None), ("c", None), (None, "beyond_end"), (None, "bad_start"), (None, "bad_length"), (None, "beyond_end"), (None, "no_text"), (None, "beyond_end")]

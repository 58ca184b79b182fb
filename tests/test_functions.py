import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bidscope.functions import columns as C


def _eval(spark, values, expr_fn, typ="double"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r["o"] for r in df.select("i", expr_fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_py_round_matches_python_on_ties_and_random(spark):
    rnd = random.Random(7)
    vals = [2.675, 0.125, 0.375, -2.5, 2.5, 1.005, 36.00005, -0.00005, 0.0, -0.0, 1e-9, 123456.78945]
    vals += [round(rnd.uniform(-1000, 1000), rnd.randint(1, 6)) for _ in range(3000)]
    vals += [rnd.randint(-10**6, 10**6) / 2 ** rnd.randint(1, 12) for _ in range(2000)]
    for n in (1, 2, 3, 4):
        got = _eval(spark, vals, lambda c: C.py_round(c, n))
        want = [round(v, n) for v in vals]
        bad = [(v, g, w) for v, g, w in zip(vals, got, want) if g != w]
        assert not bad, bad[:5]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40))
def test_py_round_property(spark, xs):
    got = _eval(spark, xs, lambda c: C.py_round(c, 4))
    assert got == [round(x, 4) for x in xs]


def test_number_parsing(spark):
    vals = ["1,000원", "1234.5", "", None, "-12", "abc", " 7 "]
    assert _eval(spark, vals, C.loose_int, "string") == [1000, 12345, None, None, -12, None, 7]
    assert _eval(spark, vals, C.strict_int, "string") == [None, None, None, None, -12, None, 7]
    assert _eval(spark, ["1d", "84.97", "0", "1,200.5", None], C.strict_float, "string") == [None, 84.97, 0.0, 1200.5, None]
    assert _eval(spark, ["3", "1,200", "", "0.5"], C.loose_float, "string") == [3.0, 1200.0, None, 0.5]


def test_krw_format(spark):
    got = _eval(spark, [0, 300000000, 150000000, None, 1234], C.fmt_krw, "bigint")
    assert got == ["0억", "3억", "150,000,000원", "-", "1,234원"]


def test_clean_text_unicode_spaces(spark):
    # Made-up strings with ideographic space, tab, newline and an information separator.
    got = _eval(spark, ["　해들채 ", "a\t\nb\x1cc", None], C.clean_text, "string")
    assert got == ["해들채", "a b c", ""]


def test_sha1_prefix(spark):
    import hashlib
    df = spark.createDataFrame([("부산세관", "2026-03-05", "체화물품 공매")], "a string, b string, c string")
    got = df.select(C.sha1_prefix16("a", "b", "c").alias("h")).first()["h"]
    assert got == hashlib.sha1("부산세관|2026-03-05|체화물품 공매".encode()).hexdigest()[:16]

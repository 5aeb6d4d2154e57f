"""Property checks of the scalar helpers against plain Python."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from pitchside.functions.columns import fold_name, text_to_int

NAMES = st.text(alphabet=st.sampled_from(list("abcXYZ éñÖçÅ-.'\t 1")), max_size=12)


def _python_fold(s: str) -> str:
    base = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.category(c).startswith("M"))
    return base.strip().lower()


@settings(max_examples=25, deadline=None)
@given(st.lists(NAMES, min_size=1, max_size=20))
def test_fold_matches_python_and_is_idempotent(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    rows = df.select("n", fold_name("n").alias("f")).select("n", "f", fold_name("f").alias("ff")).collect()
    for r in rows:
        assert r["f"] == _python_fold(r["n"])
        assert r["ff"] == r["f"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.integers(-10**6, 10**6).map(str),
                          st.integers(-10**6, 10**6).map(lambda i: f" {i}.0 "),
                          st.floats(-1e6, 1e6, allow_nan=False).map(repr),
                          st.sampled_from(["start", "--", "", "x1", None])), min_size=1, max_size=20))
def test_text_to_int_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", text_to_int("t").alias("v")).collect():
        try:
            d = float(r["t"].strip())
            expected = int(d) if d == int(d) else None
        except (AttributeError, ValueError):
            expected = None
        assert r["v"] == expected

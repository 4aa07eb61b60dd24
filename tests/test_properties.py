"""Property tests: the lenient number rule against a plain-Python statement of it."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.functions import film_number, parse_number, parse_truncated_int

RULE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_parse(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not RULE.fullmatch(t):
        return None
    return float(t)


def python_trunc_int(s):
    v = python_parse(s)
    if v is None or v != v or v in (float("inf"), float("-inf")):
        return None
    t = int(v)
    return t if -2 ** 31 <= t < 2 ** 31 else None


def python_film_number(s):
    if s is None:
        return None
    t = s.strip(" ")
    return int(t) if re.fullmatch(r"[0-9]{1,18}", t) else None


texts = st.lists(
    st.one_of(
        st.none(),
        st.text(alphabet=" +-.eE0123456789aN,\t٣x", max_size=12),
        st.from_regex(RULE, fullmatch=True).map(lambda s: s[:20]),
    ),
    min_size=1, max_size=300,
)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_lenient_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(parse_number("s").alias("d"), parse_truncated_int("s").alias("i"),
                    film_number("s").alias("f")).collect()
    for v, r in zip(values, got):
        want = python_parse(v)
        if want is None or r.d is None:
            assert r.d == want, v
        else:
            assert r.d == want or abs(r.d - want) <= 1e-12 * abs(want), v
        assert r.i == python_trunc_int(v), v
        assert r.f == python_film_number(v), v

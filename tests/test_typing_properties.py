"""Typing rules, stated again in plain Python, against Spark's typing of generated field texts."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions.typing import as_double, as_flag, as_int, as_text

INT = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")

# Field texts as dumps carry them: no tabs or line breaks, but signs, spaces, dots,
# markers, letters and non-ASCII digits.
texts = st.one_of(
    st.none(),
    st.sampled_from(["", "\\N", "0", "1", "true", "FALSE", " 1", "2147483647", "2147483648", "-2147483648", "7,5", ".5", "5.", "+"]),
    st.text(alphabet="0123456789+-. eE\\NtrufalsTRUEx٣", max_size=12),
    st.integers(min_value=-(2**40), max_value=2**40).map(str),
)


def want_int(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not INT.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def want_double(s):
    if s is None:
        return None
    t = s.strip(" ")
    return float(t) if DECIMAL.fullmatch(t) else None


def want_flag(s):
    if s is None:
        return None
    low = s.lower()
    return True if low in ("1", "true") else False if low in ("0", "false") else None


def want_text(s):
    return None if s in (None, "", "\\N") else s


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(texts, min_size=1, max_size=60))
def test_typing_follows_the_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    c = F.col("t")
    rows = df.select("i", as_int(c).alias("n"), as_double(c).alias("d"), as_flag(c).alias("b"), as_text(c).alias("s")).collect()
    for r in rows:
        v = values[r["i"]]
        assert (r["n"], r["d"], r["b"], r["s"]) == (want_int(v), want_double(v), want_flag(v), want_text(v)), v

"""Property-based checks of the page-prefix rule and the coordinate grammar."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.functions.coordinates import DECIMAL_PATTERN, coordinate_is_valid, parse_coordinate


# White space as surrounding padding: ASCII and Unicode spaces (no-break space, NEL, ideographic).
SPACE = " \t\n\r\x0b\x0c\x85\xa0\u2000\u3000"
coordinate_text = st.one_of(
    st.from_regex(r"\A[" + SPACE + r"]{0,2}[+-]?[0-9]{0,4}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,2})?[" + SPACE + r"]{0,2}\Z"),
    st.text(alphabet="0123456789.,eE+- NA/x" + SPACE, max_size=8),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(coordinate_text, min_size=1, max_size=40))
def test_coordinate_grammar_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.ok, r.v) for r in df.select("t", coordinate_is_valid("t").alias("ok"), parse_coordinate("t").alias("v")).collect()}
    for t in texts:
        stripped = t.strip(SPACE)
        ok = re.fullmatch(DECIMAL_PATTERN.strip("^$"), stripped) is not None
        assert got[t][0] == ok, t
        if ok:
            assert got[t][1] == float(stripped), t
        else:
            assert got[t][1] is None, t

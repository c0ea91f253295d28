"""Laws of the cell functions, checked on generated text against plain Python."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from fjordfolio.functions import clean_cell
from fjordfolio.functions.text import UNICODE_WHITESPACE

# Letters, digits, punctuation, Hangul, an emoji, zero-width and joiner characters
# (which are not whitespace) and every whitespace character.
ALPHABET = "aZ09.-/,\"' 가나다😀​⁠﻿\u001f" + UNICODE_WHITESPACE
cells = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)),
                 min_size=20, max_size=120)


def python_clean(value):
    if value is None:
        return None
    stripped = value.strip(UNICODE_WHITESPACE)
    return stripped or None


@settings(max_examples=8, deadline=None)
@given(cells)
def test_cleaning_laws(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(clean_cell("v").alias("c"))
    twice = once.select(clean_cell("c").alias("c2"), "c")
    rows = twice.collect()
    assert [r["c"] for r in rows] == [python_clean(v) for v in values]
    assert all(r["c"] == r["c2"] for r in rows)


numbers = st.lists(st.decimals(min_value=Decimal("-1e12"), max_value=Decimal("1e12"),
                               allow_nan=False, allow_infinity=False, places=3),
                   min_size=20, max_size=80)

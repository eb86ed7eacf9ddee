"""Properties of the text functions against plain-Python statements of the same rules."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailstar.functions.text import DECIMAL_TEXT, WHITE_SPACE, number_from_text, strip, title, whole_number_from_text

NAME_CHARS = st.sampled_from(list("abcxyzABCXYZéÉüÜñÑøØçÇ' -.,0123456789") + ["\t", "\n", " ", "　"])
NUMBER_TEXT = st.one_of(
    st.decimals(allow_nan=False, allow_infinity=False, places=3, min_value=-10**9, max_value=10**9).map(str),
    st.integers(-10**12, 10**12).map(str),
    st.sampled_from(["1e3", "2.5E-1", ".5", "5.", "+7", "-0", "12,50", "$1", "N/A", "abc", "1.2.3", "", " 4 ", "\t9\n",
                     "1e400", "0x10", "NaN", "inf", "99999999.995", "-99999999.994"]),
)


def ref_title(s: str) -> str:
    out, prev_letter = [], False
    for ch in s:
        if ch.isalpha():
            out.append(ch.lower() if prev_letter else ch.upper())
            prev_letter = True
        else:
            out.append(ch)
            prev_letter = False
    return "".join(out)


def ref_number(s: str, places: int = 2, digits: int = 10):
    t = s.strip(WHITE_SPACE)
    if not re.fullmatch(DECIMAL_TEXT.strip("^$"), t):
        return None
    try:
        d = Decimal(t).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** (digits - places) else None


def ref_whole(s: str):
    t = s.strip(WHITE_SPACE)
    if not re.fullmatch(DECIMAL_TEXT.strip("^$"), t):
        return None
    d = Decimal(t)
    if d != d.to_integral_value() or not (-2**31 <= d < 2**31):
        return None
    return int(d)


def spark_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.x for r in df.select("i", expr(F.col("s")).alias("x")).orderBy("i").collect()]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(NAME_CHARS, min_size=0, max_size=12), min_size=50, max_size=200))
def test_strip_and_title_agree_with_python(spark, words):
    assert spark_values(spark, words, strip) == [w.strip(WHITE_SPACE) for w in words]
    assert spark_values(spark, words, lambda c: title(strip(c))) == [ref_title(w.strip(WHITE_SPACE)) for w in words]


@settings(max_examples=4, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=50, max_size=200))
def test_numbers_agree_with_python(spark, texts):
    assert spark_values(spark, texts, lambda c: number_from_text(c, "decimal(10,2)")) == [ref_number(t) for t in texts]
    assert spark_values(spark, texts, whole_number_from_text) == [ref_whole(t) for t in texts]

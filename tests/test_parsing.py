"""The integer and date rules of order validation."""

import datetime as dt
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplane.functions.parsing import parse_integer, parse_order_date

INT64 = (-(2**63), 2**63 - 1)


def python_rule(text):
    """The rule written out in plain Python, for comparison."""
    if text is None:
        return None
    s = text.strip()
    if s[:1] in "+-" and s:
        sign, body = s[0], s[1:]
    else:
        sign, body = "", s
    if not body or body[0] == "_" or body[-1] == "_" or "__" in body:
        return None
    digits = body.replace("_", "")
    if not digits or not all(unicodedata.category(c) == "Nd" for c in digits):
        return None
    value = int(sign + "".join(str(unicodedata.decimal(c)) for c in digits))
    return value if INT64[0] <= value <= INT64[1] else None


CASES = [
    ("1", 1), (" 7 ", 7), ("+3", 3), ("-1", -1), ("0", 0), ("-0", 0), ("1_000", 1000),
    ("1__0", None), ("_1", None), ("1_", None), ("2.0", None), ("", None), ("   ", None),
    ("abc", None), ("SKU-1", None), ("1.0e5", None), ("٣", 3), ("١٢", 12),
    ("\U0001D7D9", 1), ("9223372036854775807", 2**63 - 1), ("9223372036854775808", None),
    ("-9223372036854775808", -(2**63)), ("99999999999999999999", None), ("+ 1", None),
    (" 5 ", 5), (None, None),
]


def test_integer_cases(spark):
    df = spark.createDataFrame([(c,) for c, _ in CASES], "s string")
    got = [r[0] for r in df.select(parse_integer("s")).collect()]
    assert got == [want for _, want in CASES]


alphabet = st.sampled_from(list("0123456789_+- ") + ["٣", "१", "a", "."])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=alphabet, min_size=0, max_size=24), min_size=1, max_size=40))
def test_integer_rule_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_integer("s")).collect()]
    assert got == [python_rule(t) for t in texts]


DATES = [
    ("'2024-12-01'", dt.date(2024, 12, 1)), ("2024-7-4", dt.date(2024, 7, 4)),
    ("'2024-7-4", dt.date(2024, 7, 4)), ("2024-02-29", dt.date(2024, 2, 29)),
    ("2024-02-30", None), ("2024-03", None), ("05/03/2024", None), (" '2025-06-11' ", None),
    ("''", None), ("", None), (None, None), ("20240-01-01", None), ("2024-001-01", None),
]


def test_date_cases(spark):
    df = spark.createDataFrame([(c,) for c, _ in DATES], "s string")
    got = [r[0] for r in df.select(parse_order_date("s")).collect()]
    assert got == [want for _, want in DATES]


def test_no_python_in_parsing_plan(spark):
    df = spark.createDataFrame([("1",)], "s string").select(parse_integer("s"), parse_order_date(F.col("s")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan

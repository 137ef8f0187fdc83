"""Row rules: the truth table of the four rules, ANSI on and off, typed columns, and a
property test of the numeric rules against plain-Python recognisers."""

from __future__ import annotations

import re
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedqa.functions import rules
from feedqa.operators import row_rules

# Values and whether each rule fails them: (not_null, mandatory, numeric_cast, is_numeric).
TRUTH = [
    (None, True, True, True, False),
    ("", False, True, True, True),
    ("42", False, False, False, False),
    ("-7", False, False, False, False),
    ("3.14", False, False, False, False),
    ("007", False, False, False, False),
    ("42.0", False, False, False, False),
    ("+5", False, False, False, True),
    (".5", False, False, False, True),
    ("5.", False, False, False, True),
    ("1e3", False, False, False, True),
    ("1e999", False, False, False, True),
    (" 12 ", False, False, False, True),
    ("12\n", False, False, False, True),
    ("\t33", False, False, False, True),
    ("NaN", False, False, False, True),
    ("Infinity", False, False, False, True),
    ("-inf", False, False, False, True),
    ("1d", False, False, False, True),
    (" ", False, False, True, True),
    ("abc", False, False, True, True),
    ("1,000", False, False, True, True),
    ("0x10", False, False, True, True),
    ("1_000", False, False, True, True),
    ("N/A", False, False, True, True),
    ("4 2", False, False, True, True),
    ("-", False, False, True, True),
    ("١٢", False, False, True, True),
    ("２５", False, False, True, True),
    ("null", False, False, True, True),
]
RULES = (rules.NOT_NULL, rules.MANDATORY, rules.NUMERIC_CAST, rules.NUMERIC_PATTERN)


@pytest.fixture(scope="module")
def values(spark):
    return spark.createDataFrame([(i, v) for i, (v, *_) in enumerate(TRUTH)], "id int, value string")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_truth_table(spark, values, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        flags = values.select("id", *[rules.rule_fails(r, F.col("value")).alias(r) for r in RULES])
        got = {r["id"]: tuple(r[x] for x in RULES) for r in flags.collect()}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    for i, (value, *expected) in enumerate(TRUTH):
        assert got[i] == tuple(expected), (value, got[i], expected)


def test_failing_rows_keep_all_columns_and_repeats(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (2, "", "y"), (3, "a", "z")],
                               "id int, Name string, other string")
    out = row_rules.check_not_null(df, "name")
    assert out.columns == df.columns
    assert sorted(tuple(r) for r in out.collect()) == [(1, None, "x"), (1, None, "x")]
    assert row_rules.check_mandatory(df, "NAME").count() == 3


def test_unknown_column_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "id int")
    with pytest.raises(row_rules.UnknownColumnError):
        row_rules.check_not_null(df, "Name")


def test_column_names_are_never_parsed(spark):
    # A name with a dot and a blank resolves as one column; an expression is not run.
    df = spark.createDataFrame([(None,), ("v",)], "`a.b c` string")
    assert row_rules.check_not_null(df, "a.b c").count() == 1
    with pytest.raises(row_rules.UnknownColumnError):
        row_rules.check_not_null(df, "1=1 OR a")


def test_typed_columns(spark):
    df = spark.createDataFrame(
        [(1, 1.5, float("nan"), True, "2023-08-31"), (None, None, float("inf"), None, None)],
        "i int, d double, special double, b boolean, s string").withColumn("dt", F.to_date("s"))
    schema = {f.name: f.dataType for f in df.schema.fields}
    out = df.select(
        rules.numeric_cast_fails(F.col("i"), schema["i"]).alias("i_cast"),
        rules.numeric_pattern_fails(F.col("d"), schema["d"]).alias("d_pattern"),
        rules.numeric_pattern_fails(F.col("special"), schema["special"]).alias("s_pattern"),
        rules.numeric_cast_fails(F.col("b"), schema["b"]).alias("b_cast"),
        rules.numeric_cast_fails(F.col("dt"), schema["dt"]).alias("dt_cast"),
        rules.mandatory_fails(F.col("i"), schema["i"]).alias("i_mand")).collect()
    assert [tuple(r) for r in out] == [(False, False, True, True, True, False),
                                       (True, False, True, True, True, True)]


_DECIMAL = re.compile(r"-?[0-9]+(\.[0-9]+)?")
_NUMBER = re.compile(
    r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[dDfF]?|(?:nan|inf|infinity))",
    re.IGNORECASE)
_EDGE = "\u0000\u001f\u007f\u0085\u00a0\u2003\u3000"


def _ignorable(ch: str) -> bool:
    return unicodedata.category(ch) in ("Cc", "Zs", "Zl", "Zp")


def reads_as_number(text: str) -> bool:
    """Plain-Python statement of the cast rule, for comparison."""
    start, end = 0, len(text)
    while start < end and _ignorable(text[start]):
        start += 1
    while end > start and _ignorable(text[end - 1]):
        end -= 1
    core = text[start:end]
    return core.isascii() and _NUMBER.fullmatch(core) is not None


texts = st.text(alphabet=st.sampled_from(list("0123456789+-.eEdDfFnaNAiItyx ,_\t\n") + list(_EDGE)),
                max_size=8)


@settings(max_examples=200, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_numeric_rules_match_python(spark, batch):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(batch)], "id int, v string")
    got = df.select("id", rules.numeric_cast_fails(F.col("v")).alias("c"),
                    rules.numeric_pattern_fails(F.col("v")).alias("p")).collect()
    for r in got:
        v = batch[r["id"]]
        assert r["c"] == (not reads_as_number(v)), repr(v)
        assert r["p"] == (_DECIMAL.fullmatch(v) is None), repr(v)


def test_blank_text(spark):
    df = spark.createDataFrame([(" ",), ("　\t",), ("",), (None,), (" a ",)], "v string")
    assert [r[0] for r in df.select(rules.blank_text(F.col("v"))).collect()] == [
        True, True, False, False, False]

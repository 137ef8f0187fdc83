"""Row rules as failure predicates.

Each rule is a Spark ``Column`` that is true exactly when a row *fails*. Keeping the
rules as plain JVM expressions lets one aggregate evaluate every rule of a suite in a
single scan, inside whole-stage code generation, with no Python in the hot path.

Rule names are the ones users write in rule configs:

* ``not_null``          -- fails on NULL.
* ``mandatory_values``  -- fails on NULL or the empty string; blanks pass.
* ``numeric_values``    -- fails unless the text reads as a number; NULL fails.
* ``is_numeric``        -- fails unless the text is plain signed decimal; NULL passes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A number as a double literal reads it: optional sign, digits with an optional point and
# fraction or a point and digits, an optional exponent, an optional d/D/f/F suffix, or
# NaN / Inf / Infinity in any case. Leading and trailing whitespace and control
# characters are ignored; overflow (1e999) still reads as a number.
NUMERIC_LITERAL = (
    r"\A[\p{Cc}\p{Z}]*[+-]?"
    r"(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[dDfF]?|(?i:nan|inf|infinity))"
    r"[\p{Cc}\p{Z}]*\z"
)

# Plain signed decimal text: an optional minus, ASCII digits, optionally a point and
# more digits, and nothing else (not even a trailing line break).
PLAIN_DECIMAL = r"\A-?[0-9]+(?:\.[0-9]+)?\z"

# Characters with the Unicode White_Space property, used to tell blank values apart.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}]"
)
BLANK_TEXT = r"\A" + WHITE_SPACE_CLASS + r"+\z"

NOT_NULL = "not_null"
MANDATORY = "mandatory_values"
NUMERIC_CAST = "numeric_values"
NUMERIC_PATTERN = "is_numeric"

ROW_RULES = (NOT_NULL, MANDATORY, NUMERIC_CAST, NUMERIC_PATTERN)


def _as_text(c: Column, dtype: T.DataType | None) -> Column:
    if dtype is None or isinstance(dtype, T.StringType):
        return c
    return c.cast("string")


def not_null_fails(c: Column) -> Column:
    """True when the value is NULL."""
    return c.isNull()


def mandatory_fails(c: Column, dtype: T.DataType | None = None) -> Column:
    """True when the value is NULL or exactly the empty string.

    Non-string columns are compared through their text form, so the check never raises
    under ANSI mode.
    """
    return c.isNull() | (_as_text(c, dtype) == F.lit(""))


def numeric_cast_fails(c: Column, dtype: T.DataType | None = None) -> Column:
    """True when the value does not read as a number. NULL fails.

    Numeric columns pass unless NULL. Booleans, dates and timestamps are judged by their
    text form and therefore fail.
    """
    if isinstance(dtype, T.NumericType):
        return c.isNull()
    return ~F.coalesce(_as_text(c, dtype).rlike(NUMERIC_LITERAL), F.lit(False))


def numeric_pattern_fails(c: Column, dtype: T.DataType | None = None) -> Column:
    """True when a non-NULL value is not plain signed decimal text. NULL passes.

    Integral columns always pass; fractional columns fail only for NaN and infinity,
    whose text forms are not decimals.
    """
    if isinstance(dtype, T.IntegralType):
        return F.lit(False)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.coalesce(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(False))
    if isinstance(dtype, T.DecimalType):
        return F.lit(False)
    return ~F.coalesce(_as_text(c, dtype).rlike(PLAIN_DECIMAL), F.lit(True))


def blank_text(c: Column) -> Column:
    """True for non-empty text made only of Unicode whitespace."""
    return F.coalesce(c.rlike(BLANK_TEXT), F.lit(False))


def rule_fails(rule: str, c: Column, dtype: T.DataType | None = None) -> Column:
    """The failure predicate of a named row rule."""
    if rule == NOT_NULL:
        return not_null_fails(c)
    if rule == MANDATORY:
        return mandatory_fails(c, dtype)
    if rule == NUMERIC_CAST:
        return numeric_cast_fails(c, dtype)
    if rule == NUMERIC_PATTERN:
        return numeric_pattern_fails(c, dtype)
    raise ValueError(f"unknown row rule {rule!r}; known rules are {', '.join(ROW_RULES)}")


# The same predicates as SQL text over a column ``{c}``, for engines that share the
# regular-expression syntax (used to cross-check results).
NOT_NULL_FAILS_SQL = "({c} IS NULL)"
MANDATORY_FAILS_SQL = "({c} IS NULL OR {c} = '')"
NUMERIC_CAST_FAILS_SQL = "(NOT coalesce(regexp_matches({c}, '" + NUMERIC_LITERAL + "'), false))"
NUMERIC_PATTERN_FAILS_SQL = "(NOT coalesce(regexp_matches({c}, '" + PLAIN_DECIMAL + "'), true))"
BLANK_TEXT_SQL = "coalesce(regexp_matches({c}, '" + BLANK_TEXT + "'), false)"

RULE_FAILS_SQL = {
    NOT_NULL: NOT_NULL_FAILS_SQL,
    MANDATORY: MANDATORY_FAILS_SQL,
    NUMERIC_CAST: NUMERIC_CAST_FAILS_SQL,
    NUMERIC_PATTERN: NUMERIC_PATTERN_FAILS_SQL,
}


def rule_fails_sql(rule: str, column: str) -> str:
    """SQL text of a rule's failure predicate on a quoted column."""
    return fill_sql(RULE_FAILS_SQL[rule], '"' + column + '"')


def fill_sql(template: str, column_sql: str) -> str:
    """Put a column into one of the predicate templates above."""
    return template.replace("{c}", column_sql)

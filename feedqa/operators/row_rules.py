"""Row rules applied to a table: the failing rows, with all their columns.

Column names given by users are matched ignoring case, as Spark resolves names, and are
always quoted, so names with blanks or dots resolve as one column and are never parsed
as SQL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedqa.functions import rules


class UnknownColumnError(ValueError):
    """A rule names a column the table does not have."""


def find_column(columns: list[str] | tuple[str, ...], name: str) -> str | None:
    """The table column ``name`` refers to: an exact match, else the only match ignoring
    case; ``None`` when nothing matches."""
    if name in columns:
        return name
    folded = [c for c in columns if c.casefold() == name.casefold()]
    if len(folded) == 1:
        return folded[0]
    if len(folded) > 1:
        raise UnknownColumnError(f"column {name!r} is ambiguous: {folded}")
    return None


def resolve_column(df: DataFrame, name: str) -> str:
    found = find_column(df.columns, name)
    if found is None:
        raise UnknownColumnError(f"no column {name!r} in {df.columns}")
    return found


def col(name: str) -> Column:
    """A column reference that never parses its name."""
    return F.col("`" + name.replace("`", "``") + "`")


@dataclass(frozen=True)
class Check:
    """One row rule on one column.

    ``label`` is the column as the user wrote it and names the check
    (``<label>_<rule>``); ``column`` is the table column it resolved to.
    """

    rule: str
    column: str
    label: str

    @property
    def check_id(self) -> str:
        return f"{self.label}_{self.rule}"

    def fails(self, df: DataFrame) -> Column:
        return rules.rule_fails(self.rule, col(self.column), df.schema[self.column].dataType)


def make_check(df: DataFrame, rule: str, column: str) -> Check:
    if rule not in rules.ROW_RULES:
        raise ValueError(f"unknown row rule {rule!r}")
    return Check(rule, resolve_column(df, column), column)


def failing_rows(df: DataFrame, rule: str, column: str) -> DataFrame:
    """Rows of ``df`` failing ``rule`` on ``column``; all columns and repeats kept."""
    return df.filter(make_check(df, rule, column).fails(df))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return failing_rows(df, rules.NOT_NULL, column)


def check_mandatory(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL or empty; blanks pass."""
    return failing_rows(df, rules.MANDATORY, column)


def check_numeric_cast(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` does not read as a number; NULL fails."""
    return failing_rows(df, rules.NUMERIC_CAST, column)


def check_numeric_pattern(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is not plain signed decimal text; NULL passes."""
    return failing_rows(df, rules.NUMERIC_PATTERN, column)


def has_failure(df: DataFrame, rule: str, column: str) -> bool:
    """Whether any row fails; stops at the first failing row."""
    return len(failing_rows(df, rule, column).limit(1).take(1)) > 0


def probe_each(values, probe, parallelism: int = 8) -> list:
    """Run ``probe(value)`` for every value, several Spark jobs at a time.

    Each probe is a small job that stops early (``take``); running them from a few
    threads keeps the cluster busy while each one scans only what it needs.
    """
    from concurrent.futures import ThreadPoolExecutor
    values = list(values)
    if not values:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(values)))) as pool:
        return list(pool.map(probe, values))

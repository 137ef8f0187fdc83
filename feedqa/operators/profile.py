"""Column profiles and value-level views of rule failures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedqa.functions import rules
from feedqa.operators.row_rules import col
from feedqa.tables import PEOPLE_COLUMNS


def column_value_profile(records: DataFrame, columns: Sequence[str] = PEOPLE_COLUMNS,
                         by: str = "dataset_name") -> DataFrame:
    """Nulls, empties, blanks, non-numeric and distinct values per group and column.

    One scan: the records are unpivoted to (group, column, value) and counted per
    distinct value (partial aggregation before the shuffle, so repeated values are
    combined on the map side and a hot group is spread over many reducers by its
    values). The value checks then run once per distinct value, and a second, small
    aggregate sums the per-value counts into the profile.
    """
    values = records.select(col(by), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), col(c).alias("value")) for c in columns])))
    per_value = values.groupBy(col(by), "column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    n = F.col("n")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    return per_value.groupBy(col(by), "column_name").agg(
        F.sum(n).cast("bigint").alias("rows"),
        total(v.isNull()).alias("nulls"),
        total(v == F.lit("")).alias("empties"),
        total(rules.blank_text(v)).alias("blanks"),
        total(v.isNotNull() & rules.numeric_cast_fails(v)).alias("non_numeric"),
        F.count(v).cast("bigint").alias("distinct_values"))


def top_bad_values(records: DataFrame, column: str = "Age", k: int = 5,
                   by: str = "dataset_name") -> DataFrame:
    """The ``k`` most frequent non-NULL values failing the numeric rule, per group.

    Values are counted with a grouped aggregate first; only the per-value counts are
    ranked, with a group limit applied before the final shuffle.
    """
    v = col(column)
    counted = (records.filter(v.isNotNull() & rules.numeric_cast_fails(v))
               .groupBy(col(by), v.alias("value")).agg(F.count(F.lit(1)).alias("occurrences")))
    w = Window.partitionBy(col(by)).orderBy(F.col("occurrences").desc(), F.col("value").asc())
    return (counted.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(col(by), F.col("rank").cast("int"), "value", "occurrences"))


def numeric_rule_disagreement(records: DataFrame, column: str = "Age") -> DataFrame:
    """Lines whose value passes exactly one of the cast rule and the pattern rule."""
    v = col(column)
    cast_pass = ~rules.numeric_cast_fails(v)
    pattern_pass = ~rules.numeric_pattern_fails(v)
    return (records.select("file_id", "line_no", v.alias(column),
                           cast_pass.alias("cast_pass"), pattern_pass.alias("pattern_pass"))
            .filter(F.col("cast_pass") != F.col("pattern_pass"))
            .dropDuplicates(["file_id", "line_no"]))

"""Operators that compare the months of a feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedqa.functions import calendar

_EARLIER = Window.unboundedPreceding


def distribution_drift(values: DataFrame, group: str, period: str, value: str) -> DataFrame:
    """How far the numbers of each period moved from those of the group's period before (the two-sample
    Kolmogorov-Smirnov distance, from 0 for equal distributions to 1).

    Rows are counted for each number before anything is compared, so a period costs as much as it has
    different numbers. Each count is used twice: for its own period and, as the earlier side, for the next one.
    """
    named = values.select(F.col(group).alias("group"), F.col(period).alias("period"), F.col(value).alias("value"))
    counted = named.groupBy("group", "period", "value").agg(F.count("*").alias("n"))
    by_period = Window.partitionBy("group").orderBy("period")
    periods = counted.select("group", "period").distinct().select("*", F.lead("period").over(by_period).alias("next"))
    none = F.lit(0).cast("long")
    sides = counted.join(periods, ["group", "period"]).select("group", "value", F.inline(F.array(
        F.struct(F.col("period"), F.lit(None).alias("before"), F.col("n").alias("new"), none.alias("old")),
        F.struct(F.col("next").alias("period"), F.col("period").alias("before"), none.alias("new"), F.col("n").alias("old")))))
    steps = sides.where("period IS NOT NULL").groupBy("group", "period", "value").agg(
        F.max("before").alias("before"), F.sum("new").alias("new"), F.sum("old").alias("old"))
    whole = Window.partitionBy("group", "period")
    upto = whole.orderBy("value").rowsBetween(_EARLIER, 0)
    # Shares are taken from whole numbers, so that repeating every row changes nothing.
    shares = steps.select(
        "group", "period", "before", F.sum("new").over(whole).alias("rows"), F.sum("old").over(whole).alias("rows_before"),
        F.sum("new").over(upto).alias("new"), F.sum("old").over(upto).alias("old"))
    apart = F.abs(F.col("new") / F.col("rows") - F.try_divide("old", "rows_before"))
    return shares.groupBy(F.col("group").alias(group), "period").agg(
        F.max("before").alias("before"), F.max("rows").alias("rows"), F.max(apart).alias("drift")).where("before IS NOT NULL")


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def month_end_versions(versions: DataFrame, landed: str, last_month: Column, key: str, group: str, faulty: Column,
                       order: tuple[str, ...] = ("updated_at", "file_id", "line_no"),
                       line: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    """For each month's last workday up to ``last_month`` (a date in it) and each ``group``: the current versions
    known then, the faulty ones among them, and those that were not current a month before.

    A version is known from the first last workday on or after the date ``landed``. A record is kept only for the
    months in which its current version changes. What it adds to one group and takes from another is summed
    over the months, so the work does not grow with months in which nothing changes.
    """
    month = _month_number(F.col(landed))
    known = month + F.when(F.col(landed) > calendar.last_workday_of_month(F.col(landed)), 1).otherwise(0)
    end = _month_number(last_month)
    best = F.max(F.struct(*order, F.col(group).alias("owner"), faulty.cast("long").alias("faulty"))).alias("best")
    monthly = versions.select("*", known.alias("month")).where(F.col("month") <= end).groupBy(key, "month").agg(best)
    by_month = Window.partitionBy(key).orderBy("month")
    current = monthly.select(key, "month", F.max("best").over(by_month.rowsBetween(_EARLIER, 0)).alias("now"),
                             F.max("best").over(by_month.rowsBetween(_EARLIER, -1)).alias("was"))
    same = F.lit(True)
    for column in line:
        same = same & F.col(f"now.{column}").eqNullSafe(F.col(f"was.{column}"))
    one = F.lit(1).cast("long")
    moves = current.where(F.col("was").isNull() | ~same).select("month", F.inline(F.array(
        F.struct(F.col("now.owner").alias(group), one.alias("records"), F.col("now.faulty").alias("faulty"), one.alias("changed")),
        F.struct(F.col("was.owner").alias(group), (-F.when(F.col("was").isNotNull(), one)).alias("records"),
                 (-F.col("was.faulty")).alias("faulty"), F.lit(0).cast("long").alias("changed")))))
    sums = moves.where("records IS NOT NULL").groupBy(group, "month").agg(
        *(F.sum(c).alias(c) for c in ("records", "faulty", "changed")))
    by_group = Window.partitionBy(group).orderBy("month")
    held = sums.select(
        group, "month", *(F.sum(c).over(by_group.rowsBetween(_EARLIER, 0)).alias(c) for c in ("records", "faulty")), "changed",
        (F.coalesce(F.lead("month").over(by_group), end + 1) - 1).alias("until"))
    dated = held.where("records > 0").select("*", F.explode(F.sequence("month", "until")).alias("at"))
    return dated.select(
        calendar.last_workday_of(F.floor(F.col("at") / 12).cast("int"), (F.col("at") % 12 + 1).cast("int")).alias("status_date"),
        group, "records", "faulty", F.when(F.col("at") == F.col("month"), F.col("changed")).otherwise(0).alias("changed"))

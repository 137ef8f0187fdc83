"""Record-level operators: quarantine split and the current version of each record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedqa.functions import rules
from feedqa.operators.row_rules import col

# Labels of the example rules, in the order failing rows list them.
EXAMPLE_RULE_LABELS = ("mandatory_values:Name", "numeric_values:Age")


def example_failed_rules(name: Column | None = None, age: Column | None = None) -> Column:
    """Labels of the example rules a row breaks, in rule order (empty when clean)."""
    name = F.col("Name") if name is None else name
    age = F.col("Age") if age is None else age
    first, second = rules.mandatory_fails(name), rules.numeric_cast_fails(age)
    a, b = (F.lit(label) for label in EXAMPLE_RULE_LABELS)
    # Spelled out case by case so the expression stays in generated code.
    return (F.when(first & second, F.array(a, b)).when(first, F.array(a))
            .when(second, F.array(b)).otherwise(F.array().cast("array<string>")))


def breaks_example_rules(name: Column | None = None, age: Column | None = None) -> Column:
    name = F.col("Name") if name is None else name
    age = F.col("Age") if age is None else age
    return rules.mandatory_fails(name) | rules.numeric_cast_fails(age)


def failing_rows_with_rules(records: DataFrame) -> DataFrame:
    """Rows breaking an example rule, with ``failed_rules`` listing the labels."""
    return (records.filter(breaks_example_rules())
            .select(*[col(c) for c in records.columns],
                    example_failed_rules().alias("failed_rules")))


def clean_rows(records: DataFrame) -> DataFrame:
    """Rows passing both example rules; with ``failing_rows_with_rules`` a partition of
    the input."""
    return records.filter(~breaks_example_rules())


def latest_versions(records: DataFrame, key: str = "record_id",
                    order: tuple[str, ...] = ("updated_at", "file_id", "line_no")) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULL oldest), all columns kept.

    ``max`` over a struct whose leading fields are the order columns is an aggregate
    with partial aggregation before the shuffle, so a key with many versions
    is reduced on the map side instead of being gathered into one task.
    """
    rest = [c for c in records.columns if c not in (key, *order)]
    latest = F.max(F.struct(*[col(c) for c in (*order, *rest)])).alias("__latest")
    return (records.groupBy(col(key)).agg(latest)
            .select(col(key), *[F.col("__latest").getField(c).alias(c) for c in (*order, *rest)])
            .select(*[col(c) for c in records.columns]))


def change_log(records: DataFrame, compared: tuple[str, ...], key: str = "record_id",
               order: tuple[str, ...] = ("updated_at", "file_id", "line_no"), line: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    """Every version of each key, numbered from 1 in the order that ``latest_versions`` goes by, with the ``compared`` columns
    that differ from the version before.

    Rows that agree in key and ``line`` are copies of one version. One shuffle by key serves all steps. A key's
    versions are read in order by one task, which holds only the one before.
    """
    versions = Window.partitionBy(key).orderBy(*(F.col(c).asc_nulls_first() for c in order))
    once = records.repartition(col(key)).dropDuplicates([key, *line])
    number = F.row_number().over(versions)
    changed = F.array_compact(F.array(*(
        F.when((F.col("version") > 1) & ~col(c).eqNullSafe(F.col(f"before_{k}")), F.lit(c)) for k, c in enumerate(compared))))
    numbered = once.select("*", number.alias("version"), *(
        F.lag(col(c)).over(versions).alias(f"before_{k}") for k, c in enumerate(compared)))
    return numbered.withColumn("changed_fields", changed).drop(*(f"before_{k}" for k in range(len(compared))))


def faulty_runs(versions: DataFrame, faulty: Column, key: str = "record_id", place: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    """The longest unbroken runs of faulty versions of each key (see ``change_log``): the first one's columns,
    ``faulty_versions`` and, as ``fixed_<column>`` for each of ``place``, the version that came after the run."""
    ordered = Window.partitionBy(key).orderBy("version")
    marked = versions.withColumn("is_faulty", faulty).withColumn("next", F.lead(F.struct(*place)).over(ordered))
    bad = marked.where("is_faulty").withColumn("run", F.col("version") - F.row_number().over(ordered))
    first = F.min_by(F.struct(*versions.columns), "version").alias("first")
    runs = bad.groupBy(key, "run").agg(first, F.count("*").alias("faulty_versions"), F.max(F.struct("version", "next")).alias("last"))
    return runs.select("first.*", "faulty_versions", *(F.col(f"last.next.{c}").alias(f"fixed_{c}") for c in place))


def merge_latest(current: DataFrame | None, updates: DataFrame, key: str = "record_id"
                 ) -> DataFrame:
    """Upsert ``updates`` into ``current``: the latest version of every key of either."""
    combined = updates if current is None else current.unionByName(updates)
    return latest_versions(combined, key)


def upsert_current(spark, updates: DataFrame, table: str, key: str = "record_id") -> DataFrame:
    """Merge ``updates`` into the current table stored under ``table`` by ``key``.

    Every merge writes a complete new version (``table/version=<n>``) next to the
    previous ones. Only versions that finished writing count as current, so a merge that was
    cut off loses nothing; what it left behind keeps its number and is never read. Returns
    the new version, read back.
    """
    from feedqa.sinks import storage
    versions = sorted(int(d.base_name.split("=", 1)[1]) for d in storage.list_dirs(table)
                      if d.base_name.startswith("version=")) if storage.exists(table) else []
    complete = [v for v in versions if storage.exists(f"{table}/version={v}/_SUCCESS")]
    current = spark.read.parquet(f"{table}/version={complete[-1]}") if complete else None
    merged = merge_latest(current, updates.select(*[col(c) for c in updates.columns]), key)
    target = f"{table}/version={(versions[-1] + 1) if versions else 1}"
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)

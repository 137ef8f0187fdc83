"""Jobs over landed CSV objects whose bytes lie in a table (or in files, read as one).

Every object is parsed once. Its records are kept in columns for the run, so that rules, samples and
converted files all come from built-in expressions over them.
"""

from __future__ import annotations

import datetime as dt
import hmac
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedqa import session as sess
from feedqa.functions import names, rules
from feedqa.jobs.delivery import EXAMPLE_RUN_DATE
from feedqa.operators.joins import written
from feedqa.operators.row_rules import col
from feedqa.plans import config as cfg
from feedqa.plans.dataset_suite import EXAMPLE_CONFIG, EXPECTED_COLUMNS, MANDATORY, MIN_ROWS, NUMERIC
from feedqa.plans.report import ERROR, FAIL, PASS
from feedqa.sinks import storage
from feedqa.sinks.files import csv_writer
from feedqa.sinks.objects import csv_bytes, write_objects, write_records
from feedqa.sources.objects import object_records, parse_records, read_landed_files
from feedqa.tables import PEOPLE_COLUMNS, read_table

EXAMPLE_COLUMN_RULES = {"Name": ["not_null", "column_count"], "Age": ["not_null", "is_numeric", "min_row_count"]}
WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
TEXT, WHOLE, DECIMAL = "string", "bigint", "double"


def landed_objects(spark: SparkSession, path: str) -> DataFrame:
    """Objects from a Parquet table of them, or from the CSV files under a path."""
    return spark.read.parquet(path) if path.rstrip("/").endswith(".parquet") else read_landed_files(spark, path)


def _key(path: Column) -> Column:
    """An object's address without its scheme and bucket."""
    return F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:/*(?:[^/]*/)?", "")


def _is_data() -> Column:
    return F.col("record_no") > 0


def _types(columns: list[str]) -> Column:
    """The type that suits all values of each column of an object; text for a column without values."""
    found = []
    for c in columns:
        whole = F.bool_and(col(c).isNull() | (col(c).rlike(WHOLE_NUMBER) & col(c).try_cast("bigint").isNotNull()))
        number = F.bool_and(F.coalesce(col(c).rlike(rules.NUMERIC_LITERAL), F.lit(True)))
        found.append(F.when(F.count(col(c)) == 0, F.lit(TEXT)).when(whole, F.lit(WHOLE)).when(number, F.lit(DECIMAL))
                     .otherwise(F.lit(TEXT)))
    return F.array(*found)


def validate_and_convert(spark: SparkSession, objects: DataFrame, entry: dict, folder: str, run_date: dt.date,
                         infer_types: bool = False) -> DataFrame:
    """Validate each object by one config entry, and convert those that pass.

    A passing object becomes one pipe-delimited file without a header, named like the object with the run date before
    every ``.csv``, in the folders that its own address has. Its columns are those that the entry expects. Other
    objects get no file. A missing column stops an object's other rules. With ``infer_types``, values take the type
    of their whole column first, so that ``007`` becomes ``7`` where all are whole numbers.

    Returns ``object_id``, ``rows`` (NULL where a column is missing), ``failed_rules`` and ``delivered``; with
    ``infer_types`` also ``types``.
    """
    expected = list(entry.get("expected_columns") or [])
    checks = [(rule, c) for rule in (MANDATORY, NUMERIC) for c in entry.get(rule) or []]
    columns = list(dict.fromkeys([*expected, *(c for _, c in checks)]))
    records = written(object_records(objects, columns), "object-records")
    failing = {rule: [F.count_if(_is_data() & rules.rule_fails(rule, col(c))) > 0 for r, c in checks if r == rule]
               for rule in (MANDATORY, NUMERIC)}
    sums = records.groupBy("object_id").agg(
        F.first("header", ignorenulls=True).alias("header"), F.count_if(_is_data()).alias("rows"),
        *(F.greatest(F.lit(False), F.lit(False), *found).alias(rule) for rule, found in failing.items()),
        *([_types(columns).alias("types")] if infer_types else []))
    lacking = F.size(F.array_except(F.array(*map(F.lit, expected)).cast("array<string>"), "header")) > 0
    least = entry.get("min_rows")
    broken = F.array_compact(F.array(
        F.when(F.lit(least is not None) & (F.col("rows") < (least or 0)), F.lit(MIN_ROWS)),
        *(F.when(F.col(rule), F.lit(rule)) for rule in failing)))
    failed = F.when(lacking, F.array(F.lit(EXPECTED_COLUMNS))).otherwise(broken)
    verdict = written(sums.select("object_id", F.when(~lacking, F.col("rows")).alias("rows"), failed.alias("failed_rules"),
                                  (F.size(failed) == 0).alias("delivered"), *(["types"] if infer_types else [])), "verdicts")

    target = F.concat(F.regexp_replace(_key(F.col("path")), r"[^/]*$", ""), names.stamp_every_csv(names.last_segment(F.col("path")), run_date))
    passing = verdict.where("delivered").join(objects.select("object_id", target.alias("target_name")), "object_id")
    rows = records.join(passing.drop("rows"), "object_id")
    if infer_types:
        for k, c in enumerate(columns):
            kind = F.col("types")[k]
            rows = rows.withColumn(c, F.when(kind == WHOLE, col(c).try_cast("bigint").cast("string"))
                                   .when(kind == DECIMAL, col(c).try_cast("double").cast("string")).otherwise(col(c)))
    write_records(rows, expected or columns, folder)
    return verdict


def validate_and_convert_objects(spark: SparkSession, root: str, folder: str | None = None,
                                 run_date: dt.date = EXAMPLE_RUN_DATE, entry: dict | None = None) -> DataFrame:
    """Validate every landed object by the example rules (or ``entry``) and convert those that pass."""
    objects = read_table(spark, root, "landed_objects")
    found = validate_and_convert(spark, objects, entry or EXAMPLE_CONFIG, folder or sess.new_work_dir(spark, "converted"), run_date)
    return objects.select("object_id", "dataset_name").join(found, "object_id")


def validate_and_convert_inferred(spark: SparkSession, root: str, folder: str | None = None,
                                  run_date: dt.date = EXAMPLE_RUN_DATE, entry: dict | None = None) -> DataFrame:
    """The same with column types inferred for each object; ``types`` names those of the expected columns."""
    objects = read_table(spark, root, "landed_objects")
    found = validate_and_convert(spark, objects, entry or EXAMPLE_CONFIG, folder or sess.new_work_dir(spark, "converted"),
                                 run_date, infer_types=True)
    return objects.select("object_id", "dataset_name").join(found, "object_id")


def check_objects(spark: SparkSession, objects: DataFrame, spec: str | dict, expected_count: int, samples: str,
                  min_count: int | None = None) -> DataFrame:
    """Apply column-form rules to every object: ``object_id``, ``rule``, ``column_name``, ``status``, ``observed`` and ``expected``.

    A column is found by its name, in whatever case the header has it. Rows that fail a row rule are saved as headerless CSV
    in a new folder ``samples``, one folder for each rule, after their object and record number. Unknown rule names stop
    the job before anything is read.
    """
    spec = cfg.require_known_rules(spec)
    least = cfg.DEFAULT_MIN_COUNT if min_count is None else min_count
    listed = dict.fromkeys((rule, None if rule in cfg.COLUMN_TABLE_RULES else c) for c, own in spec.items() for rule in own)
    row_rules = [(rule, c) for rule, c in listed if c is not None]
    columns = list(dict.fromkeys([*PEOPLE_COLUMNS, *(c for _, c in row_rules)]))
    records = written(object_records(objects, columns), "object-records")
    fails = {(rule, c): _is_data() & rules.rule_fails(rule, col(c)) for rule, c in row_rules}
    sums = records.groupBy("object_id").agg(
        F.first("header", ignorenulls=True).alias("header"), F.count_if(_is_data()).alias("rows"),
        *(F.count_if(failing).alias(f"failing_{k}") for k, failing in enumerate(fails.values())))

    def known(c: str) -> Column:
        return F.exists("header", lambda name: F.lower(name) == F.lower(F.lit(c)))

    def outcome(rule: str, c: str | None) -> Column:
        if rule == "column_count":
            observed, expected = F.size("header"), expected_count
            passed = observed == expected
        elif rule == "min_row_count":
            observed, expected = F.least("rows", F.lit(least + 1)), least
            passed = observed > least
        else:
            observed, expected = F.when(known(c), F.col(f"failing_{list(fails).index((rule, c))}")), 0
            passed = observed == 0
        status = F.when(observed.isNull(), ERROR).when(passed, PASS).otherwise(FAIL)
        return F.struct(F.lit(rule).alias("rule"), F.lit(c).cast("string").alias("column_name"), status.alias("status"),
                        observed.cast("bigint").alias("observed"), F.lit(expected).cast("bigint").alias("expected"))

    report = written(sums.select("object_id", F.inline(F.array(*(outcome(*one) for one in listed)))), "object-report")
    if row_rules:
        checks = F.array_compact(F.array(*(F.when(failing, F.lit(f"{c}_{rule}")) for (rule, c), failing in fails.items())))
        failed = report.where(F.col("column_name").isNotNull() & (F.col("status") == FAIL)).select(
            "object_id", F.concat_ws("_", "column_name", "rule").alias("check_id"))
        rows = records.select("object_id", "record_no", *map(col, columns), F.explode(checks).alias("check_id"))
        kept = rows.join(failed, ["object_id", "check_id"], "left_semi")
        csv_writer(kept, sep=",").partitionBy("check_id").mode("errorifexists").csv(samples)
    return report


def column_rules_on_objects(spark: SparkSession, root: str, samples: str | None = None) -> DataFrame:
    """The example column rules on every landed object."""
    return check_objects(spark, read_table(spark, root, "landed_objects"), EXAMPLE_COLUMN_RULES, len(PEOPLE_COLUMNS),
                         samples or sess.new_work_dir(spark, "object-samples"))


def load_objects(spark: SparkSession, objects: DataFrame, table: str) -> DataFrame:
    """Load objects into a typed people table and set aside what can't be used; returns what was set aside.

    An object without one of the people columns is set aside whole (``record_no`` 0), a record without a name or with an age
    that is no number alone; ``reason`` says why. Fields may be separated by semicolons. Each load adds files under
    ``table`` and then the list of its objects, so that a load that was cut off is not seen. An object's latest load
    replaces its earlier ones; see ``read_loaded``.
    """
    lacking = F.array_except(F.array(*map(F.lit, PEOPLE_COLUMNS)), "header")
    records = written(object_records(objects, PEOPLE_COLUMNS, sep=None).withColumn("missing", lacking), "object-records")
    unusable = records.where("record_no = 0 and size(missing) > 0").select("object_id", "record_no", F.concat(
        F.lit("missing columns: "), F.array_join("missing", ", ")).alias("reason"))
    usable = records.join(unusable.select("object_id"), "object_id", "left_anti").where(_is_data())
    judged = usable.withColumn("reason", F.when(rules.not_null_fails(F.col("Name")), "no name")
                               .when(rules.numeric_cast_fails(F.col("Age")), "age is no number"))
    number = F.regexp_replace("Age", r"\A[\p{Cc}\p{Z}]+|[\p{Cc}\p{Z}]+\z", "").try_cast("double")
    loaded = judged.where("reason is null").join(objects.select("object_id", "dataset_name"), "object_id").select(
        "object_id", "record_no", "dataset_name", "Name", number.alias("Age"), "Address")
    aside = judged.where("reason is not null").select("object_id", "record_no", "reason", *PEOPLE_COLUMNS).unionByName(
        unusable, allowMissingColumns=True)
    table = table.rstrip("/")
    number_of = [int(d.base_name.split("=")[1]) for d in storage.list_dirs(f"{table}/people")] if storage.exists(
        f"{table}/people") else []
    load = max(number_of, default=0) + 1
    for rows, name in ((loaded, "people"), (aside, "set_aside"), (objects.select("object_id"), "objects")):
        rows.write.mode("errorifexists").parquet(f"{table}/{name}/load={load}")
    return spark.read.parquet(f"{table}/set_aside/load={load}")


def read_loaded(spark: SparkSession, table: str, name: str = "people") -> DataFrame:
    """The rows of ``people`` or ``set_aside`` that each object's latest complete load gave."""
    table = table.rstrip("/")
    done = [f"{table}/objects/{d.base_name}" for d in storage.list_dirs(f"{table}/objects")
            if storage.exists(f"{table}/objects/{d.base_name}/_SUCCESS")]
    latest = spark.read.option("basePath", f"{table}/objects").parquet(*done).groupBy("object_id").agg(F.max("load").alias("load"))
    return spark.read.parquet(f"{table}/{name}").join(latest, ["object_id", "load"], "left_semi").drop("load")


def load_people_table(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Load all landed objects; returns the people table."""
    table = table or sess.new_work_dir(spark, "people-table")
    load_objects(spark, read_table(spark, root, "landed_objects"), table)
    return read_loaded(spark, table)


MASKED = ("name", "address", "email")


def mask_objects(objects: DataFrame, key: bytes) -> DataFrame:
    """``object_id`` and ``content`` with people's names and addresses replaced, so that validation finds the same.

    Replaced are non-empty fields under a header name of ``MASKED``, in any case, and those beyond the header. Equal values get equal
    stand-ins everywhere, which follow from the value only with ``key``; it is sent to the tasks and stored nowhere.
    """
    sess.ship_self(objects.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masked = []
            for content in batch.column("content").to_pylist():
                records, sep = parse_records(content, None)
                hidden = [name.lower() in MASKED for name in records[0]] if records else []
                rows = records[:1] + [[
                    hmac.digest(key, value.encode(), "sha256").hex() if value and (k >= len(hidden) or hidden[k]) else value
                    for k, value in enumerate(record)] for record in records[1:]]
                masked.append(csv_bytes(rows, sep))
            yield pa.RecordBatch.from_arrays([batch.column("object_id"), pa.array(masked, pa.binary())], ["object_id", "content"])

    kind = objects.schema["object_id"].dataType.simpleString()
    return objects.select("object_id", "content").mapInArrow(run, f"object_id {kind}, content binary")


def write_masked(objects: DataFrame, key: bytes, folder: str) -> DataFrame:
    """Write every masked object to ``folder`` under its own address; returns ``object_id`` and ``target_name``."""
    masked = written(mask_objects(objects, key), "masked-objects")
    named = masked.join(objects.select("object_id", _key(F.col("path")).alias("target_name")), "object_id")
    return write_objects(named, folder)

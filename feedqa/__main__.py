"""Run a job from the command line.

    python -m feedqa <job> <tables-folder>
    python -m feedqa validate_dataset <dataset> --configs FILE
    python -m feedqa check_columns <csv-path> --rules JSON --samples FOLDER --expected-count N
    python -m feedqa convert_objects <objects> --configs FILE --dataset NAME --folder FOLDER --run-date DATE
    python -m feedqa check_objects <objects> --rules JSON --samples FOLDER --expected-count N
    python -m feedqa load_objects <objects> --table FOLDER

``<job>`` is a function of ``feedqa.jobs`` taking a session and the folder holding the
feed tables, for example ``validate_all_datasets`` or ``violation_counts``. The next two read
CSV files: those of a dataset in a config file, or those under a path. The last three treat each
landed file by itself; ``<objects>`` is a folder of CSV files or a ``.parquet`` table with their contents.

All print their result, or write it as Parquet with ``--out PATH``. With ``--fail`` the command ends with
status 1 if a rule did not pass, a file was not delivered or something was set aside.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from feedqa.jobs import archives, delivery, feeds, history, landing, objects, record_checks, validation
from feedqa.operators.joins import written
from feedqa.plans import config
from feedqa.plans.dataset_suite import config_entry
from feedqa.plans.report import failures
from feedqa.session import build_session

MODULES = (validation, record_checks, landing, delivery, archives, history, objects)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def validate_dataset(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    text = spark.read.text(args.configs, wholetext=True).first()[0]
    old, new = args.path_prefix

    def locate(uri: str) -> str:
        return new + uri[len(old):] if uri.startswith(old) else uri

    return feeds.validate_named_dataset(spark, config.dataset_configs_from_json(spark, text), args.dataset, locate,
                                        args.gated, args.infer_schema)


def check_columns(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return feeds.run_column_rules(spark, args.path, args.rules, args.samples, args.expected_count, args.min_count,
                                  infer_schema=args.infer_schema)


def convert_objects(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    text = spark.read.text(args.configs, wholetext=True).first()[0]
    entry = config_entry(config.dataset_configs_from_json(spark, text), args.dataset)
    landed = objects.landed_objects(spark, args.objects)
    if "dataset_name" in landed.columns:
        landed = landed.where(F.col("dataset_name") == F.lit(args.dataset))
    return objects.validate_and_convert(spark, landed, entry.asDict(), args.folder, args.run_date, args.infer_schema)


def check_objects(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    config.require_known_rules(args.rules)
    return objects.check_objects(spark, objects.landed_objects(spark, args.objects), args.rules, args.expected_count,
                                 args.samples, args.min_count)


def load_objects(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    landed = objects.landed_objects(spark, args.objects)
    if "dataset_name" not in landed.columns:
        landed = landed.withColumn("dataset_name", F.lit(args.dataset))
    return objects.load_objects(spark, landed, args.table)


def failed(result: DataFrame, job: str) -> bool:
    """Whether a result tells of anything that did not pass."""
    if "status" in result.columns:
        return not failures(result).isEmpty()
    if "delivered" in result.columns:
        return not result.where("not delivered").isEmpty()
    if job == "load_objects":
        return not result.isEmpty()
    raise SystemExit(f"--fail has no meaning for {job}: its result has neither status nor delivered")


def run_tables_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return find_job(args.job)(spark, args.tables)


def parse(argv: list[str]) -> argparse.Namespace:
    job = argv[0] if argv else ""
    parser = argparse.ArgumentParser(prog="python -m feedqa", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    if job == "validate_dataset":
        parser.set_defaults(run=validate_dataset)
        parser.add_argument("dataset")
        parser.add_argument("--configs", required=True, help="JSON file with the dataset configs")
        parser.add_argument("--gated", action="store_true", help="stop at a missing required column")
        parser.add_argument("--path-prefix", nargs=2, default=("", ""), metavar=("OLD", "NEW"),
                            help="read paths that start with OLD from NEW, such as s3:// from s3a://")
    elif job == "check_columns":
        parser.set_defaults(run=check_columns)
        parser.add_argument("path")
        parser.add_argument("--rules", required=True, help="JSON object of rule names by column")
        parser.add_argument("--samples", required=True, help="folder for failing rows; earlier samples there go")
        parser.add_argument("--expected-count", type=int, required=True, help="number of columns")
        parser.add_argument("--min-count", type=int, help="least number of rows")
    elif job in ("convert_objects", "check_objects", "load_objects"):
        parser.set_defaults(run={"convert_objects": convert_objects, "check_objects": check_objects, "load_objects": load_objects}[job])
        parser.add_argument("objects")
        if job == "convert_objects":
            parser.add_argument("--configs", required=True, help="JSON file with the dataset configs")
            parser.add_argument("--folder", required=True, help="folder for the converted files")
            parser.add_argument("--run-date", type=dt.date.fromisoformat, default=dt.date.today(), help="date in the file names")
        elif job == "check_objects":
            parser.add_argument("--rules", required=True, help="JSON object of rule names by column")
            parser.add_argument("--samples", required=True, help="new folder for failing rows")
            parser.add_argument("--expected-count", type=int, required=True, help="number of columns")
            parser.add_argument("--min-count", type=int, help="least number of rows")
        else:
            parser.add_argument("--table", required=True, help="folder of the people table")
        if job != "check_objects":
            parser.add_argument("--dataset", required=job == "convert_objects", help="dataset that the objects belong to")
    else:
        parser.set_defaults(run=run_tables_job)
        parser.add_argument("tables")
    if job in ("validate_dataset", "check_columns", "convert_objects"):
        parser.add_argument("--infer-schema", action="store_true", help="type the columns before checking them")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing")
    parser.add_argument("--fail", action="store_true", help="end with status 1 if anything did not pass")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    result = args.run(build_session(f"feedqa-{args.job}"), args)
    if args.fail:
        result = written(result, "result")
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return int(args.fail and failed(result, args.job))


if __name__ == "__main__":
    sys.exit(main())

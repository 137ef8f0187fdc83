"""Streaming jobs over landing folders.

Every stream reads a folder of Parquet files with a fixed schema (no inference), keeps
its progress and state in a checkpoint folder, and writes to sinks that tolerate a
replayed micro-batch, so a job stopped at any point and started again with the same
checkpoint neither loses nor repeats rows.

* ``quarantine_stream``     -- splits records into clean and quarantined rows; one file
                               sink partitioned by outcome (exactly-once by the sink's
                               commit log).
* ``landing_counts_stream`` -- running per-dataset row and failure counts; stateful
                               aggregation, each batch's full result stored under its
                               batch id.
* ``archive_stream``        -- copies each landed object under its dated name as it
                               arrives; copies are idempotent and the per-batch manifest
                               is stored under its batch id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedqa.operators import records as rec
from feedqa.operators.joins import written
from feedqa.session import ship_self
from feedqa.sinks import archive, storage
from feedqa.tables import FILES_SCHEMA, RECORDS_SCHEMA

QUARANTINE, CLEAN = "quarantine", "clean"


def _source(spark: SparkSession, folder: str, schema: T.StructType,
            max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")


def quarantine_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Route every arriving record to ``output/outcome=clean`` or
    ``output/outcome=quarantine`` (with ``failed_rules``)."""
    records = _source(spark, source, RECORDS_SCHEMA, max_files_per_trigger)
    routed = records.select(
        *RECORDS_SCHEMA.fieldNames(),
        rec.example_failed_rules().alias("failed_rules"),
        F.when(rec.breaks_example_rules(), F.lit(QUARANTINE)).otherwise(F.lit(CLEAN))
        .alias("outcome"))
    writer = (routed.writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).partitionBy("outcome")
              .outputMode("append"))
    return _trigger(writer, available_now).start()


def read_routed(spark: SparkSession, output: str, outcome: str) -> DataFrame:
    """Rows a quarantine stream committed to one outcome (reads the sink's commit log,
    so files of an unfinished batch are never seen)."""
    rows = spark.read.parquet(output).filter(F.col("outcome") == F.lit(outcome)).drop("outcome")
    if outcome == CLEAN:
        rows = rows.drop("failed_rules")
    return rows


def landing_counts_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Keep running per-dataset counts of rows, NULL-or-empty Names and non-numeric
    Ages; each micro-batch stores the full table under ``output/batch_id=<id>``."""
    from feedqa.functions import rules
    records = _source(spark, source, RECORDS_SCHEMA, max_files_per_trigger)
    running = records.groupBy("dataset_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(rules.mandatory_fails(F.col("Name"))).alias("name_missing"),
        F.count_if(rules.numeric_cast_fails(F.col("Age"))).alias("age_not_numeric"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = (running.writeStream.outputMode("complete").foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def read_latest_counts(spark: SparkSession, output: str) -> DataFrame:
    """The counts stored by the latest micro-batch whose write completed (its folder
    has the commit marker), so a batch cut short by a failure is never read."""
    done = _completed_batches(output)
    if not done:
        raise FileNotFoundError(f"no completed batch under {output}")
    return spark.read.parquet(max(done, key=lambda p: int(p.rsplit("=", 1)[1])))


def archive_stream(spark: SparkSession, source: str, archive_folder: str, run_date: dt.date,
                   checkpoint: str, manifests: str, locate,
                   max_files_per_trigger: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Copy each landed object (manifest rows arriving in ``source``) into the archive
    under its dated name. Within a batch the latest landing of a path wins; a later
    batch's landing replaces the earlier copy. ``locate`` maps an object URI column to a
    readable location column."""
    ship_self(spark)
    landings = _source(spark, source, FILES_SCHEMA, max_files_per_trigger)

    def copy_batch(batch: DataFrame, batch_id: int) -> None:
        latest = (batch.filter(~F.col("path").endswith("/"))
                  .groupBy("path").agg(F.max(F.struct("landed_at", "file_id")).alias("__l"))
                  .select(F.col("path").alias("source_path"), F.col("__l.landed_at").alias("landed_at")))
        objects = latest.select("source_path", "landed_at",
                                locate(F.col("source_path")).alias("location"))
        planned = archive.archive_targets(objects, archive_folder, run_date).withColumn(
            "target_location", locate(F.col("target_path")))
        planned = written(planned, "archive-plan")
        archive.claim_targets(planned, f"{manifests.rstrip('/')}/_claims")
        scratch = archive.scratch_for(spark, archive_folder, locate)
        copied = (planned.select("source_path", "location", "target_path", "target_location",
                                 F.lit(scratch).alias("scratch"))
                  .repartition(archive.copy_tasks(spark, planned.count()))
                  .mapInPandas(archive.copy_objects, archive.MANIFEST_SCHEMA))
        try:
            (copied.join(planned.select("source_path", "landed_at"), "source_path")
             .write.mode("overwrite").parquet(f"{manifests}/batch_id={batch_id}"))
        finally:
            storage.remove_own_dir(scratch)

    writer = landings.writeStream.foreachBatch(copy_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def _completed_batches(folder: str) -> list[str]:
    return [f"{folder.rstrip('/')}/{d.base_name}" for d in storage.list_dirs(folder)
            if d.base_name.startswith("batch_id=")
            and storage.exists(f"{folder.rstrip('/')}/{d.base_name}/_SUCCESS")]


def read_archive_manifest(spark: SparkSession, manifests: str) -> DataFrame:
    """One row per archived path: its latest copy (completed batches only)."""
    stored = spark.read.option("basePath", manifests).parquet(*_completed_batches(manifests))
    latest = F.max(F.struct("landed_at", "batch_id", "target_path", "bytes")).alias("__l")
    return (stored.groupBy("source_path").agg(latest)
            .select("source_path", "__l.target_path", "__l.bytes"))

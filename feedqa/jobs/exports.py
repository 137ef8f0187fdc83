"""Database-table exports: a table (usually a partitioned JDBC read, see
``feedqa.sources.jdbc``) extracted through SQL over a view into one named file, and
incremental exports that deliver each change once by advancing a stored watermark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedqa.sinks.files import write_single_file
from feedqa.sources import jdbc, views
from feedqa.sources.csv import read_lossless

PIPE = "|"


def export_table(spark: SparkSession, table: DataFrame, folder: str, file_name: str,
                 view: str = "export_source", query: str | None = None) -> DataFrame:
    """Register ``table`` as ``view``, run ``query`` (all rows and columns by default)
    and deliver the result as exactly one headerless pipe-delimited file
    ``folder/file_name``, written to a staging folder first so only that file is
    replaced. Returns the file read back with the result's schema."""
    result = views.sql_over_view(spark, table, view, query or f"SELECT * FROM {view}")
    schema = result.schema
    path = write_single_file(result, folder, file_name, sep=PIPE)
    return read_lossless(spark, path, schema, sep=PIPE)


def export_database_table(spark: SparkSession, url: str, table: str, user: str, password: str,
                          partition_column: str, num_partitions: int, folder: str, file_name: str,
                          query: str | None = None, read=jdbc.read_table_in_ranges, **options: str) -> DataFrame:
    """Read a database table in key ranges and deliver it with ``export_table``.

    ``query`` may select from the view ``export_source``. ``read`` is called with the connection
    parameters and ``options``, which go to the JDBC source.
    """
    rows = read(spark, url, table, user, password, partition_column, num_partitions, **options)
    return export_table(spark, rows, folder, file_name, query=query)


def change_time(updated: str = "updated_at", created: str = "created_at"):
    """A row's change time: its last update, or its creation when never updated."""
    return F.coalesce(F.col(updated), F.col(created))


def stored_watermark(spark: SparkSession, state_dir: str) -> dt.datetime | None:
    """The latest committed watermark, or None before the first run."""
    from feedqa.sinks import storage
    if not storage.exists(state_dir):
        return None
    row = spark.read.parquet(state_dir).agg(F.max("watermark").alias("w")).collect()[0]
    return row["w"]


def _stamp(ts: dt.datetime) -> str:
    return ts.strftime("%Y%m%dT%H%M%S%f")


def deliver_changes(spark: SparkSession, table: DataFrame, state_dir: str, delivery_dir: str,
                    cutoff: dt.datetime, initial_watermark: dt.datetime) -> str:
    """Write the rows changed after the stored watermark and up to ``cutoff`` as one file.

    The file is named after the watermark the run starts from, so a run repeated after
    a stop replaces its own earlier file instead of delivering the rows twice.
    """
    start = stored_watermark(spark, state_dir) or initial_watermark
    # The same condition as "start < change_time <= cutoff", spelled with plain
    # comparisons so that a database source evaluates it (JDBC pushes these down).
    upd, cre = F.col("updated_at"), F.col("created_at")
    window = (((upd > F.lit(start)) & (upd <= F.lit(cutoff)))
              | (upd.isNull() & (cre > F.lit(start)) & (cre <= F.lit(cutoff))))
    changes = table.filter(window).withColumn("change_time", change_time().cast("timestamp"))
    return write_single_file(changes, delivery_dir, f"changes_from_{_stamp(start)}.csv", sep=PIPE)


def commit_watermark(spark: SparkSession, state_dir: str, cutoff: dt.datetime) -> None:
    """Store ``cutoff`` as the new watermark (an appended, committed row)."""
    spark.createDataFrame([(cutoff,)], "watermark timestamp").write.mode("append").parquet(state_dir)


def export_changes(spark: SparkSession, table: DataFrame, state_dir: str, delivery_dir: str,
                   cutoff: dt.datetime, initial_watermark: dt.datetime) -> str:
    """One incremental run: deliver the changes, then advance the watermark.

    The watermark is stored only after the run's file is complete; a run that stops in
    between is simply run again.
    """
    path = deliver_changes(spark, table, state_dir, delivery_dir, cutoff, initial_watermark)
    commit_watermark(spark, state_dir, cutoff)
    return path


def read_deliveries(spark: SparkSession, delivery_dir: str, table_schema) -> DataFrame:
    """All delivered change files read back (the table's columns plus ``change_time``)."""
    from pyspark.sql import types as T
    schema = T.StructType([*table_schema.fields, T.StructField("change_time", T.TimestampType())])
    return read_lossless(spark, f"{delivery_dir.rstrip('/')}/changes_from_*.csv", schema, sep=PIPE)

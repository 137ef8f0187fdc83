"""SQL over a registered view: a table is registered under a session-scoped name and the
job's SQL text runs over it, planned by Spark like any DataFrame query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, query: str) -> DataFrame:
    """Register ``df`` as ``view`` (replacing an earlier view of that name) and run
    ``query``."""
    df.createOrReplaceTempView(view)
    return spark.sql(query)

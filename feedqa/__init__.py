"""feedqa: validate and deliver tabular data feeds with Spark.

Rules are Spark column expressions evaluated in one aggregate per suite; deliveries,
archives and streams are Spark jobs. See the README for the job catalogue.
"""

__version__ = "0.1.0"

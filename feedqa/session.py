"""Session helpers: the shared work folder and a session builder for command-line use.

Jobs that write intermediate or output files without an explicit destination put them
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never under a
machine-local temporary folder, so that every executor sees them and a lost executor
does not lose them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` (or the checkpoint folder set on the
    context); fails when neither is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder name under the shared root for one run of a job."""
    return f"{shared_root(spark)}/feedqa/{label}-{uuid.uuid4().hex}"


def build_session(app_name: str = "feedqa", master: str | None = None,
                  ui: bool = False) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UTC times). The web
    UI stays off unless asked for."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", str(ui).lower())
    if master:
        builder = builder.master(master)
    return (builder
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .getOrCreate())


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package) -> None:
    """Make ``package`` importable in the Python workers of this application.

    Jobs that run Python on the executors (Arrow-batched ``mapInPandas`` copies and
    file sniffing) need the package there. It is zipped once per application into the
    shared folder and added with ``addPyFile``; clusters that already ship it with
    ``--py-files`` lose nothing.
    """
    import io
    import os
    import zipfile

    from feedqa.sinks import storage

    app = spark.sparkContext.applicationId
    name = package.__name__
    if (app, name) in _SHIPPED:
        return
    submitted = spark.sparkContext.getConf().get("spark.submit.pyFiles", "") or ""
    if any(part.rsplit("/", 1)[-1].startswith(name) for part in submitted.split(",") if part):
        _SHIPPED.add((app, name))
        return
    base = os.path.dirname(os.path.abspath(package.__file__))
    parent = os.path.dirname(base)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(base):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, parent))
    target = f"{new_work_dir(spark, 'pyfiles')}/{name}.zip"
    fs, path = storage.filesystem(target)
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(path, compression=None) as out:
        out.write(buf.getvalue())
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add((app, name))


def ship_self(spark: SparkSession) -> None:
    import feedqa
    ship_package(spark, feedqa)

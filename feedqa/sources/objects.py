"""CSV files whose bytes lie in a table, one row for each landed object.

Fields are taken by header name. The first record is the header; a byte order mark before it is no data.
Records end in LF or CRLF, and empty lines are none. Quoted fields may hold separators, line breaks and
doubled quotes; a backslash is text. An empty field is NULL, quoted or not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedqa.session import ship_self
from feedqa.sinks import storage

RECORDS_AT_ONCE = 50_000


def _field_pattern(sep: str) -> re.Pattern:
    end = rf"(?:{re.escape(sep)}|\r?\n|\Z)"
    return re.compile(rf'("[^"]*+(?:""[^"]*+)*+"(?={end})|[^{re.escape(sep)}\n]*?)({end})')


_FIELDS = {sep: _field_pattern(sep) for sep in ",;"}


def parse_records(content: bytes | None, sep: str | None = ",") -> tuple[list[list[str]], str]:
    """All records of a file, the header first, and the separator. Without ``sep`` that is a semicolon if the
    header has one and no comma. Bytes that are not UTF-8 become replacement characters."""
    text = (content or b"").decode("utf-8", "replace").removeprefix("﻿")
    records: list[list[str]] = []
    record: list[str] = []
    own = sep or ","
    for field, end in _FIELDS[own].findall(text):
        quoted = len(field) > 1 and field[0] == field[-1] == '"'
        record.append(field[1:-1].replace('""', '"') if quoted else field)
        if end != own:
            if record != [""] or quoted:
                records.append(record)
                if sep is None and len(records) == 1 and len(record) == 1 and ";" in record[0]:
                    return parse_records(content, ";")
            record = []
    return records, own


def header_places(header: Sequence[str], columns: Sequence[str]) -> list[int | None]:
    """Where each column stands in a header: under its exact name, or else under the first that differs in case only."""
    folded = [name.lower() for name in header]
    return [header.index(c) if c in header else folded.index(c.lower()) if c.lower() in folded else None for c in columns]


def object_records(objects: DataFrame, columns: Sequence[str], sep: str | None = ",") -> DataFrame:
    """The records of all objects (``object_id``, ``content``), one row each.

    ``record_no`` counts an object's data records from 1. Row 0 is the header: it has the ``header`` names, none for an
    object without bytes, and NULL in all ``columns``. A column that the header lacks is NULL, and so is a
    field that its record lacks. Surplus fields are dropped.
    """
    ship_self(objects.sparkSession)
    kind = objects.schema["object_id"].dataType.simpleString()
    fields = [f"field_{k}" for k in range(len(columns))]
    names = ["object_id", "record_no", "header", *fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for object_id, content in zip(batch.column("object_id"), batch.column("content")):
                records, _ = parse_records(content.as_py(), sep)
                header = records[0] if records else []
                places = header_places(header, columns)
                for start in range(0, max(len(records), 1), RECORDS_AT_ONCE):
                    some = [[], *records[1:RECORDS_AT_ONCE]] if not start else records[start:start + RECORDS_AT_ONCE]
                    values = [[(r[p] or None) if p is not None and p < len(r) else None for r in some] for p in places]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([object_id.as_py()] * len(some), batch.schema.field("object_id").type),
                        pa.array(range(start, start + len(some)), pa.int32()),
                        pa.array([header if not start and not k else None for k in range(len(some))], pa.list_(pa.string())),
                        *(pa.array(v, pa.string()) for v in values)], names)

    found = objects.select("object_id", "content").mapInArrow(
        run, f"object_id {kind}, record_no int, header array<string>" + "".join(f", {f} string" for f in fields))
    return found.toDF("object_id", "record_no", "header", *columns)


def read_landed_files(spark: SparkSession, path: str, suffix: str = ".csv") -> DataFrame:
    """The files under a path as objects: ``object_id`` and ``path`` are the file's address, ``content`` its bytes."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    found = files.where(F.lower("path").endswith(suffix)).select(F.col("path").alias("object_id"), "path", "content")
    # Spark leaves out files without bytes.
    fs, root = storage.filesystem(path)
    empty = [(one.path,) for one in fs.get_file_info(pafs.FileSelector(root, recursive=True, allow_not_found=True))
             if one.size == 0 and one.path.lower().endswith(suffix)] if storage.is_dir(path) else []
    if not empty:
        return found
    return found.unionByName(spark.createDataFrame(empty, "path string").select(
        F.col("path").alias("object_id"), "path", F.lit(b"").alias("content")))

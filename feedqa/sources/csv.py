"""CSV feed readers.

* ``read_csv_text``      -- header names, every value as text, no inference pass.
* ``read_csv_inferred``  -- header names and types inferred from all values.
* ``read_by_header_name``-- files whose headers differ in order, case or extra columns,
                            aligned by header name instead of position.
* ``read_per_delimiter`` -- a landing whose files use different separators, each read
                            with the separator its manifest entry states.

``LOSSLESS`` is a dialect that round-trips NULL, the empty string, blanks, quotes,
separators, line breaks and microsecond timestamps; the sinks write with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Options shared by writer and reader of the lossless dialect. NULL is written as \N, the
# usual bulk-load marker, so that it stays apart from the empty string.
LOSSLESS = {
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
LOSSLESS_WRITE = {**LOSSLESS, "ignoreLeadingWhiteSpace": "false",
                  "ignoreTrailingWhiteSpace": "false"}
LOSSLESS_READ = {**LOSSLESS, "multiLine": "true", "mode": "FAILFAST"}

# Bytes of a file in the lossless dialect that one task reads, and that it holds at once.
PART = 64 << 20
HELD = 4 << 20

# Reader options for feed files as delivered: RFC 4180 quoting, fields may span lines.
FEED_READ = {"quote": '"', "escape": '"', "multiLine": "true"}


def _text_columns(df: DataFrame, changed: Callable[[Column], Column]) -> DataFrame:
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    names = {name: F.col("`" + name.replace("`", "``") + "`") for name in df.columns}
    return df.select(*[changed(c).alias(n) if n in texts else c for n, c in names.items()])


def quote_null_marker(df: DataFrame) -> DataFrame:
    """Add a backslash to texts that are backslashes and an ``N``, so that none reads as NULL."""
    return _text_columns(df, lambda c: F.when(c.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c))


def unquote_null_marker(df: DataFrame) -> DataFrame:
    """Take the added backslash away again."""
    return _text_columns(df, lambda c: F.when(c.rlike(r"\A\\\\+N\z"), F.substr(c, F.lit(2))).otherwise(c))


def literal_path(path: str) -> str:
    """A path Spark reads as exactly that file, with glob characters escaped."""
    for ch in "\\[]{}*?":
        path = path.replace(ch, "\\" + ch)
    return path


def text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_csv_text(spark: SparkSession, path: str | Sequence[str], sep: str = ",",
                  columns: Sequence[str] | None = None, recursive: bool = True,
                  multi_line: bool = True, **options: str) -> DataFrame:
    """Read CSV with a header, keeping every value as text.

    With ``columns`` the schema is given; without, the first header found names the
    columns. Either way every file's header must match (``enforceSchema`` off), so a
    file whose header differs fails the read instead of being misread by position (use
    ``read_by_header_name`` for landings with mixed headers). Empty fields read as NULL,
    as Spark's reader does by default.

    Quoted fields may span lines (``multi_line``), which makes each file one task; feeds
    known to have no embedded line breaks can turn it off so large files are split.
    """
    reader = (spark.read.options(**FEED_READ).option("header", "true").option("sep", sep)
              .option("multiLine", str(multi_line).lower()).option("enforceSchema", "false")
              .option("recursiveFileLookup", str(recursive).lower()).options(**options))
    if columns is not None:
        reader = reader.schema(text_schema(columns))
    return reader.csv(list(path) if not isinstance(path, str) else path)


def read_csv_inferred(spark: SparkSession, path: str | Sequence[str], sep: str = ",",
                      **options: str) -> DataFrame:
    """Read CSV with a header and infer each column's type from all values.

    Inference costs a full extra pass over the files; prefer ``read_csv_text`` or a
    schema for large inputs.
    """
    return (spark.read.options(**FEED_READ).option("header", "true").option("sep", sep)
            .option("inferSchema", "true").options(**options)
            .csv(list(path) if not isinstance(path, str) else path))


def read_lossless(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
                  sep: str = ",", header: bool = False, file_name: str | None = None) -> DataFrame:
    """Read files written by the lossless dialect with their schema; ``file_name`` names a column for each row's file.

    Large files are read in parts, though fields may span lines: a first pass finds where records start.
    """
    from feedqa.session import ship_self
    ship_self(spark)
    parts = _record_parts(spark, path)
    texts = spark.range(0, len(parts), 1, max(len(parts), 1)).mapInArrow(
        partial(_record_texts, parts, header), "record string, file string")
    fields = ", ".join("`" + f.name.replace("`", "``") + "` " + f.dataType.simpleString() for f in schema.fields)
    rows = texts.select(F.from_csv("record", fields, {**LOSSLESS_READ, "sep": sep}).alias("row"), "file")
    return unquote_null_marker(rows.select("row.*", *([F.col("file").alias(file_name)] if file_name else [])))


def _record_parts(spark: SparkSession, path: str | Sequence[str]) -> list[tuple[str, int, int]]:
    """File, start and end of parts of about ``PART`` bytes that hold whole records."""
    found = spark.read.format("binaryFile").load(path if isinstance(path, str) else list(path))
    files = [(r["path"].removeprefix("file:"), r["length"]) for r in found.select("path", "length").collect()]
    spans = [(file, start, min(start + PART, size)) for file, size in sorted(files) for start in range(0, size, PART)]
    # A file's first record starts at 0, so only further spans ask where one starts.
    if all(start == 0 for _, start, _ in spans):
        return spans
    seen = {r["id"]: r for r in spark.range(0, len(spans), 1, len(spans)).mapInPandas(
        partial(_record_starts, spans), "id long, odd boolean, closed long, open long").collect()}
    sizes, parts, within = dict(files), [], False
    for i, (file, start, _) in enumerate(spans):
        if start == 0:
            within, first = False, 0
        else:
            first = seen[i]["open" if within else "closed"]
        within ^= seen[i]["odd"]
        if first is not None and first < sizes[file]:
            if parts and parts[-1][0] == file:
                parts[-1] = (file, parts[-1][1], first)
            parts.append((file, first, sizes[file]))
    return parts


def _line_ends(data: bytes, within: bool = False):
    """Positions of the line breaks outside and inside quotes, and whether a quoted field is open at the end."""
    import numpy as np
    chars = np.frombuffer(data, np.uint8)
    marks = np.flatnonzero((chars == ord('"')) | (chars == ord("\n")))
    quotes = chars[marks] == ord('"')
    inside = (np.cumsum(quotes) + within) % 2 == 1
    return marks[~quotes & ~inside], marks[~quotes & inside], bool((quotes.sum() + within) % 2)


def _record_starts(spans: list[tuple[str, int, int]], batches) -> Iterator:
    """For each span, whether its number of quotes is odd, and where its first record starts if no quoted field is
    open at its start, or if one is."""
    import pandas as pd

    from feedqa.sinks.storage import filesystem
    for pdf in batches:
        rows = []
        for i in pdf["id"]:
            file, at, end = spans[i]
            fs, name = filesystem(file)
            odd, first = False, [None, None]
            with fs.open_input_file(name) as source:
                source.seek(at)
                while at < end:
                    data = source.read(min(HELD, end - at))
                    *breaks, odd = _line_ends(data, odd)
                    first = [at + int(b[0]) + 1 if f is None and len(b) else f for f, b in zip(first, breaks)]
                    at += len(data)
            rows.append((i, odd, *first))
        yield pd.DataFrame(rows, columns=["id", "odd", "closed", "open"]).astype({"closed": "Int64", "open": "Int64"})


def _record_texts(parts: list[tuple[str, int, int]], header: bool, batches) -> Iterator:
    """The text of every record of the parts and the name of its file, without headers and blank lines."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    from feedqa.sinks.storage import filesystem
    for batch in batches:
        for i in batch.column(0).to_pylist():
            file, at, end = parts[i]
            fs, name = filesystem(file)
            skip, rest = int(header and at == 0), b""
            with fs.open_input_file(name) as source:
                source.seek(at)
                while at < end:
                    # A long record doubles what is read, so that its start is not searched over and over.
                    data = source.read(min(max(HELD, len(rest)), end - at))
                    at += len(data)
                    data = rest + data
                    if at == end and not data.endswith(b"\n"):
                        data += b"\n"
                    ends = _line_ends(data)[0] + 1
                    if at == end and (not len(ends) or ends[-1] < len(data)):
                        ends = np.append(ends, len(data))
                    if not len(ends):
                        rest = data
                        continue
                    rest = data[ends[-1]:]
                    offsets = np.concatenate([[0], ends - np.arange(1, len(ends) + 1)]).astype(np.int32)
                    chars = np.delete(np.frombuffer(data, np.uint8, ends[-1]), ends - 1)
                    texts = pa.StringArray.from_buffers(len(ends), pa.py_buffer(offsets), pa.py_buffer(chars))[skip:]
                    skip = 0
                    texts = texts.filter(pc.not_equal(texts, ""))
                    yield pa.RecordBatch.from_arrays([texts, pa.repeat(file.rsplit("/", 1)[-1], len(texts))], ["record", "file"])


def _paths_by(files: DataFrame, column: str) -> list[tuple]:
    """Each value of ``column`` with the paths of its files in order. Paths come row by row; Spark's list of
    the files that it reads takes more memory than they do."""
    paths: dict = {}
    for value, location in files.select(column, "location").toLocalIterator():
        paths.setdefault(tuple(value) if isinstance(value, list) else value, []).append(literal_path(location))
    return [(value, sorted(found)) for value, found in paths.items()]


def _header_positions(header: Sequence[str], wanted: Sequence[str]) -> dict[str, int | None]:
    folded = [h.casefold() for h in header]
    return {w: (folded.index(w.casefold()) if w.casefold() in folded else None) for w in wanted}


def read_by_header_name(spark: SparkSession, files: DataFrame, wanted: Sequence[str],
                        sep: str = ",", **options: str) -> DataFrame:
    """Read files whose headers differ, taking ``wanted`` columns by header name.

    ``files`` has a ``location`` column (one file each) and the ``header`` each file
    starts with, as detected by ``sniff_headers``. Files are grouped by header; each
    group is read with Spark's CSV reader, fields are picked by position within that
    header (names compared ignoring case), and the groups are unioned. Columns a file
    lacks are NULL; other columns are dropped.
    """
    parts = []
    for header, paths in _paths_by(files, "header"):
        if not header:
            continue
        positional = [f"_c{i}" for i in range(len(header))]
        df = (spark.read.options(**FEED_READ).option("header", "true").option("sep", sep)
              .options(**options).schema(text_schema(positional))
              .csv(paths))
        pos = _header_positions(header, wanted)
        parts.append(df.select(*[
            (F.col(positional[p]) if p is not None else F.lit(None).cast("string")).alias(w)
            for w, p in pos.items()]))
    if not parts:
        return spark.createDataFrame([], text_schema(wanted))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sniff_headers(spark: SparkSession, files: DataFrame, sep: str = ",") -> DataFrame:
    """Detect each file's header (its first CSV record) on the executors.

    ``files`` has a ``location`` column. Only the first record of each file is read.
    """
    import pandas as pd

    from feedqa.session import ship_self
    ship_self(spark)

    def first_records(batches):
        import csv
        import io

        import pyarrow.fs as pafs
        for pdf in batches:
            headers = []
            for location in pdf["location"]:
                fs, p = pafs.FileSystem.from_uri(location)
                with fs.open_input_stream(p) as stream:
                    text = io.TextIOWrapper(stream, encoding="utf-8-sig", newline="")
                    record = next(csv.reader(text, delimiter=sep), [])
                headers.append(record)
            yield pd.DataFrame({"location": pdf["location"], "header": headers})

    # A stated number of partitions is not merged again, however short the list is.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.select("location").repartition(tasks).mapInPandas(first_records, "location string, header array<string>")


def read_per_delimiter(spark: SparkSession, files: DataFrame, columns: Sequence[str],
                       **options: str) -> DataFrame:
    """Read a landing whose files use different separators, each with its own.

    ``files`` has ``file_id``, ``location`` and ``delimiter``. Files are grouped by
    separator (a handful of groups) and each group is one parallel CSV read; the file
    each row came from is matched back to its ``file_id`` through the reader's file
    metadata. The separator always comes from the manifest, never from guessing.
    """
    manifest = files.select("file_id", "location", "delimiter")
    parts = []
    for delimiter, paths in _paths_by(manifest, "delimiter"):
        df = (spark.read.options(**FEED_READ).option("header", "true").option("sep", delimiter)
              .option("enforceSchema", "false").options(**options)
              .schema(text_schema(columns)).csv(paths)
              .select("*", F.col("_metadata.file_path").alias("__file")))
        parts.append(df)
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField("file_id", T.LongType()),
                                                       *text_schema(columns).fields]))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    ids = manifest.select("file_id", file_uri(F.col("location")).alias("__file"))
    return rows.join(ids, "__file").select("file_id", *columns)


# Characters a file URI path quotes, as Spark's file metadata shows paths ("%" first).
_URI_QUOTED = ("%", " ", '"', "#", "<", ">", "?", "[", "\\", "]", "^", "`", "{", "|", "}")


def file_uri(location):
    """The form Spark's file metadata gives a path: a ``file:`` URI for local paths, with
    the characters URIs do not allow in a path percent-encoded (non-ASCII kept)."""
    uri = F.when(location.startswith("/"), F.concat(F.lit("file:"), location)).otherwise(location)
    uri = F.replace(uri, F.lit("file:///"), F.lit("file:/"))
    for ch in _URI_QUOTED:
        uri = F.replace(uri, F.lit(ch), F.lit("%{:02X}".format(ord(ch))))
    return uri

"""Delivery sinks: file names and bytes, replacement rules, and lossless round trips of
awkward values."""

from __future__ import annotations

import os

import pytest

from feedqa.jobs import exports

# Made-up values chosen to break naive CSV handling.
ODD = [(1, None, ""), (2, " p ", "a|b"), (3, 'say "hi"', "line\nbreak"), (4, "crlf\r\nend", "tab\tx"),
       (5, "back\\slash", "émoji ✓"), (6, "", None)]
SCHEMA = "id int, a string, b string"


def test_export_table_through_view(spark, scratch):
    df = spark.createDataFrame(ODD, SCHEMA)
    back = exports.export_table(spark, df, f"{scratch}/d", "table.csv", view="odd_rows",
                                query="SELECT * FROM odd_rows WHERE id > 1")
    assert sorted(map(tuple, back.collect())) == sorted(r for r in ODD if r[0] > 1)


def test_incremental_export_delivers_each_change_once(spark, scratch):
    import datetime as dt
    utc = dt.timezone.utc
    rows = [(i, dt.datetime(2023, 1, 1 + i, tzinfo=utc), None if i % 2 else dt.datetime(2023, 2, i + 1, tzinfo=utc))
            for i in range(10)]
    table = spark.createDataFrame(rows, "id int, created_at timestamp, updated_at timestamp")
    state, out = f"{scratch}/state", f"{scratch}/out"
    w0 = dt.datetime(2023, 1, 3, tzinfo=utc)
    cutoffs = [dt.datetime(2023, 1, 8, tzinfo=utc), dt.datetime(2023, 2, 3, tzinfo=utc),
               dt.datetime(2030, 1, 1, tzinfo=utc)]
    exports.export_changes(spark, table, state, out, cutoffs[0], w0)
    exports.deliver_changes(spark, table, state, out, cutoffs[1], w0)  # stopped before commit
    exports.export_changes(spark, table, state, out, cutoffs[1], w0)
    exports.export_changes(spark, table, state, out, cutoffs[2], w0)
    got = sorted(r["id"] for r in exports.read_deliveries(spark, out, table.schema).collect())
    expected = sorted(i for i, c, u in rows if (u or c) > w0)
    assert got == expected
    assert len([n for n in os.listdir(out) if n.endswith(".csv")]) == 3

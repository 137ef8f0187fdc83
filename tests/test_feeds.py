"""Jobs over landed files, on files written here: named-dataset validation from CSV,
one-file and many-file delimiter conversion."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from feedqa.jobs import exports
from feedqa.sources import jdbc

RUN = dt.date(2023, 8, 31)


def write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_export_database_table(spark, scratch):
    asked = []

    def read(session, *connection, **options):  # stands in for a database
        asked.append((connection, options))
        return session.createDataFrame([(1, "a"), (2, None)], "id long, name string")

    out = exports.export_database_table(
        spark, "jdbc:x://host/db", "accounts", "reader", "made-up", "id", 4, f"{scratch}/out", "accounts.csv",
        query="SELECT * FROM export_source WHERE id > 0", read=read, fetchsize="5")
    assert sorted(map(tuple, out.collect())) == [(1, "a"), (2, None)]
    assert asked == [(("jdbc:x://host/db", "accounts", "reader", "made-up", "id", 4), {"fetchsize": "5"})]
    assert os.listdir(f"{scratch}/out") == ["accounts.csv"]


def test_empty_database_table_is_read_over_one_connection(spark, scratch, monkeypatch):
    empty = spark.createDataFrame([], "id long, name string")
    monkeypatch.setattr(jdbc, "key_bounds", lambda *args, **options: None)  # what a database says of no rows
    monkeypatch.setattr(jdbc, "read_table", lambda *args, **options: empty)
    out = exports.export_database_table(spark, "jdbc:x://host/db", "accounts", "reader", "made-up", "id", 4, f"{scratch}/out",
                                        "accounts.csv")
    assert out.collect() == [] and os.path.getsize(f"{scratch}/out/accounts.csv") == 0

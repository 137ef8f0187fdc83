"""Jobs over landed CSV objects, against plain Python over the same bytes."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import os
import re

import pytest
from hypothesis import strategies as st

from feedqa.functions import rules
from feedqa.jobs import objects
from feedqa.sources.objects import parse_records
from feedqa.tables import read_table
from tests.conftest import data_root

DAY = dt.date(2024, 2, 29)
NUMBER = re.compile(rules.NUMERIC_LITERAL.replace(r"\p{Cc}\p{Z}", r"\x00-\x20\x7f-\xa0").replace(r"\z", r"\Z").replace("(?i:nan|inf|infinity)", "[nN][aA][nN]|[iI][nN][fF](?:inity)?"))
SCHEMA = "object_id long, dataset_name string, path string, content binary"

# Made-up objects: line ends, quotes, a byte order mark, headers of all kinds, and nothing at all.
MADE = [
    b"Name,Age,Address\nAnn,42,x\nBob,7,\n",
    b'\xef\xbb\xbfAddress,Name,Age,More\r\n"a\r\nb, ""c""",Ann,42,1\r\n\r\nd\\,Bob,007',
    b"Name,Age,Address\nAnn,42,x\n,1,x\nBob,x,y\n",
    b"name,Age,Address\nAnn,42,x\nBob,7,\n",
    b"Name;Age;Address\nAnn;42;x\nBob;7;y\n",
    b"Name,Age,Address\nAnn,42,x\nBob\n",
    b"Name,Age,Address\nAnn,42,x,more,fields\nBob,7.5,|\n",
    b"Name,Age,Address",
    b"",
]


@pytest.fixture()
def made(spark):
    return spark.createDataFrame([(k, "d", f"s3://b/in/f{k}.csv", c) for k, c in enumerate(MADE)], SCHEMA).repartition(3)


def plain(content):
    """The records of well-formed CSV by the standard library, without empty lines."""
    text = content.decode().removeprefix("﻿")
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def test_parser_survives_faulty_quotes():
    assert parse_records(b'Name,Age\n"a"b,1\nc"d,"2\n')[0] == [["Name", "Age"], ['"a"b', "1"], ['c"d', '"2']]


def test_landed_files_without_bytes_are_objects_too(spark, scratch):
    for name, content in (("a.csv", MADE[0]), ("b.csv", b""), ("c.txt", b"x")):
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(content)
    found = objects.landed_objects(spark, scratch)
    assert sorted((r.path.rsplit("/", 1)[1], bytes(r.content)) for r in found.collect()) == [("a.csv", MADE[0]), ("b.csv", b"")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_example_rules_on_all_objects(spark, scale):
    root = os.path.join(data_root(), scale)
    expected = {}
    for row in read_table(spark, root, "landed_objects").collect():
        header, *data = plain(bytes(row.content)) or [[]]
        if not {"Name", "Age", "Address"} <= set(header):
            expected[row.object_id] = (row.dataset_name, None, ["expected_columns"], False)
            continue
        name, age = ([r[header.index(c)] if header.index(c) < len(r) else "" for r in data] for c in ("Name", "Age"))
        failed = [rule for rule, bad in (("min_rows", len(data) < 2), ("mandatory_values", "" in name),
                                         ("numeric_values", not all(map(NUMBER.match, age)))) if bad]
        expected[row.object_id] = (row.dataset_name, len(data), failed, not failed)
    found = objects.validate_and_convert_objects(spark, root).collect()
    assert {r.object_id: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)


def test_loading_again_changes_nothing(spark, made, scratch):
    def rows(table, name="people"):
        return sorted(map(repr, objects.read_loaded(spark, f"{scratch}/{table}", name).collect()))

    aside = objects.load_objects(spark, made, f"{scratch}/once")
    assert {(r.object_id, r.record_no, r.reason) for r in aside.collect()} == {
        (2, 2, "no name"), (2, 3, "age is no number"), (5, 2, "age is no number"), (3, 0, "missing columns: Name"),
        (8, 0, "missing columns: Name, Age, Address")}
    for k in (1, 0, 1):
        objects.load_objects(spark, made.where(f"object_id % 2 = {k}"), f"{scratch}/twice")
    assert rows("once") == rows("twice") and rows("once", "set_aside") == rows("twice", "set_aside")
    assert (4, 1, "d", "Ann", 42.0, "x") in {tuple(r) for r in objects.read_loaded(spark, f"{scratch}/once").collect()}

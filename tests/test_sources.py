"""CSV readers on files written here: headers in any order and case, separators per
file, inference, and the header check that refuses misaligned files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feedqa.sources import csv as csv_source


def write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_read_by_header_name(spark, scratch):
    # Made-up people rows; headers differ in order, case and extra columns.
    a = write(f"{scratch}/in/a.csv", 'Name,Age,Address\nAnn,42,"1 Road, Town"\n')
    b = write(f"{scratch}/in/b.csv", 'age,NAME,Extra\n7,Bob,zzz\n"",,\n')
    c = write(f"{scratch}/in/c.csv", 'Address,Name,Age,\n"multi\nline",Cy,"3"\n')
    files = spark.createDataFrame([(a,), (b,), (c,)], "location string")
    sniffed = csv_source.sniff_headers(spark, files)
    headers = {r["location"]: r["header"] for r in sniffed.collect()}
    assert headers[b] == ["age", "NAME", "Extra"] and headers[c] == ["Address", "Name", "Age", ""]
    got = sorted(map(tuple, csv_source.read_by_header_name(spark, sniffed, ["Name", "Age", "Address"]).collect()),
                 key=repr)
    assert got == sorted([("Ann", "42", "1 Road, Town"), ("Bob", "7", None), (None, None, None),
                          ("Cy", "3", "multi\nline")], key=repr)


def test_read_per_delimiter(spark, scratch):
    a = write(f"{scratch}/d/1.csv", "Name,Age,Address\nA,1,x\n")
    b = write(f"{scratch}/d/2.csv", 'Name;Age;Address\nB;2;"semi;colon"\n')
    c = write(f"{scratch}/d/3.csv", 'Name\tAge\tAddress\nC\t3\t"tab\there"\n')
    d = write(f"{scratch}/d/4.csv", 'Name|Age|Address\n"pi|pe"|4|\n')
    files = spark.createDataFrame([(1, a, ","), (2, b, ";"), (3, c, "\t"), (4, d, "|")],
                                  "file_id long, location string, delimiter string")
    got = sorted(map(tuple, csv_source.read_per_delimiter(spark, files, ["Name", "Age", "Address"]).collect()))
    assert got == [(1, "A", "1", "x"), (2, "B", "2", "semi;colon"), (3, "C", "3", "tab\there"),
                   (4, "pi|pe", "4", None)]


def test_misaligned_header_is_refused(spark, scratch):
    write(f"{scratch}/m/a.csv", "Name,Age,Address\nA,1,x\n")
    write(f"{scratch}/m/b.csv", "Age,Name,Address\n2,B,y\n")
    df = csv_source.read_csv_text(spark, f"{scratch}/m", columns=["Name", "Age", "Address"])
    with pytest.raises(Exception):
        df.collect()
    with pytest.raises(Exception):
        csv_source.read_csv_text(spark, f"{scratch}/m").collect()


def test_text_and_inferred(spark, scratch):
    write(f"{scratch}/t/a.csv", "id,amount,flag,day\n007,2.50,true,2023-08-31\n3000000000,1.5,false,2023-09-01\n")
    text = csv_source.read_csv_text(spark, f"{scratch}/t")
    assert dict(text.dtypes) == {"id": "string", "amount": "string", "flag": "string", "day": "string"}
    assert text.orderBy("day").first()["id"] == "007"
    inferred = csv_source.read_csv_inferred(spark, f"{scratch}/t")
    types = dict(inferred.dtypes)
    assert types["id"] == "bigint" and types["amount"] == "double" and types["flag"] == "boolean"
    assert inferred.filter(F.col("id") == 7).count() == 1


def test_per_delimiter_matches_files_with_odd_names(spark, scratch):
    a = write(f"{scratch}/odd names/a b#1%.csv", "Name,Age,Address\nA,1,x\n")
    b = write(f"{scratch}/odd names/é|2.csv", "Name|Age|Address\nB|2|y\n")
    files = spark.createDataFrame([(1, a, ","), (2, b, "|")], "file_id long, location string, delimiter string")
    got = sorted(map(tuple, csv_source.read_per_delimiter(spark, files, ["Name", "Age", "Address"]).collect()))
    assert got == [(1, "A", "1", "x"), (2, "B", "2", "y")]


def test_file_lists_are_read_literally(spark, scratch):
    a = write(f"{scratch}/g/c[1]{{x}}.csv", "Name,Age,Address\nA,1,x\n")
    files = spark.createDataFrame([(1, a, ",")], "file_id long, location string, delimiter string")
    got = [tuple(r) for r in csv_source.read_per_delimiter(spark, files, ["Name", "Age", "Address"]).collect()]
    assert got == [(1, "A", "1", "x")]

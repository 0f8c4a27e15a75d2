"""Round trips of the file sources and sinks, in a fresh folder per test."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractflow.sources import files
from tractflow.sources.tables import read_table
from tractflow.sources.writers import write_csv


def test_csv_round_trip_keeps_nulls_and_leading_zeros(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
    schema = T.StructType([T.StructField("geoid", T.StringType()), T.StructField("v", T.DoubleType()),
                           T.StructField("year", T.IntegerType())])
    df = spark.createDataFrame([("005000100", 1.5, 2010), ("061000200", None, 2011)], schema)
    write_csv(df, out, ["year"])
    back = files.read_csv(spark, out, T.StructType(schema.fields[:2]))
    assert sorted(back.select("geoid", "v").collect()) == sorted(df.select("geoid", "v").collect())


def test_year_from_path(spark):
    root = tempfile.mkdtemp(prefix="yearly-")
    for y in (2010, 2011):
        spark.createDataFrame([("a", float(y))], "k string, v double").write.csv(f"{root}/tables_{y}", header=True)
    df = files.with_year_from_path(files.read_csv(spark, f"{root}/tables_*", T.StructType(
        [T.StructField("k", T.StringType()), T.StructField("v", T.DoubleType())])), r"tables_(\d{4})")
    assert sorted((r["year"], r["v"]) for r in df.collect()) == [(2010, 2010.0), (2011, 2011.0)]


def test_year_is_not_taken_from_a_dated_parent_folder(spark):
    root = tempfile.mkdtemp(prefix="loaded-1999-")
    for folder, name in (("2018", "t"), ("all", "rents_2010_v2"), ("all", "none")):
        os.makedirs(f"{root}/2021-03/{folder}", exist_ok=True)
        with open(f"{root}/2021-03/{folder}/{name}.csv", "w") as fh:
            fh.write(f"{folder}/{name}\n")
    schema = T.StructType([T.StructField("k", T.StringType())])
    df = files.with_year_from_path(files.read_csv(spark, f"{root}/2021-03/*", schema, header=False))
    assert {r["k"]: r["year"] for r in df.collect()} == {"2018/t": 2018, "all/rents_2010_v2": 2010, "all/none": None}


def test_lines_and_codebook(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="codebook-"), "codebook.txt")
    with open(path, "w") as fh:
        fh.write("header\nSHEET    sheet id\nCHAIN    chain\nskip me\nSTATE    state\n")
    lines = files.read_lines(spark, path)
    assert [r["line"] for r in lines.orderBy("line_no").collect()][:2] == ["header", "SHEET    sheet id"]
    names = files.codebook_names(lines, 2, 5, skip=[4], width=8).orderBy("position").collect()
    assert [(r["position"], r["name"]) for r in names] == [(1, "sheet"), (2, "chain"), (3, "state")]


def test_whitespace_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="ws-"), "t.txt")
    with open(path, "w") as fh:
        fh.write("1  2.5 .\n  3 x 4 \n")
    rows = files.read_whitespace_table(spark, path, ["a", "b", "c"]).collect()
    assert [tuple(r) for r in rows] == [(1.0, 2.5, None), (3.0, None, 4.0)]


def test_geojson_round_trip(spark, data_root):
    zones = read_table(spark, os.path.join(data_root, "odd"), "tract_zones").select("geoid", "gea", "geometry")
    out = os.path.join(tempfile.mkdtemp(prefix="geojson-"), "zones")
    files.write_geojson_lines(zones, out)
    props = T.StructType([T.StructField("geoid", T.StringType()), T.StructField("gea", T.IntegerType())])
    back = files.read_geojson_lines(spark, out, props)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, zones.collect()))
    assert back.where(F.size("geometry") > 0).count() == zones.count()


def _write_dbase(path, fields, records):
    """A minimal dBase III file: fields are (name, type, width, decimals); records are (deleted, cells)."""
    record_len = 1 + sum(f[2] for f in fields)
    header_len = 32 + 32 * len(fields) + 1
    head = bytes([3, 126, 1, 1]) + len(records).to_bytes(4, "little") + header_len.to_bytes(2, "little")
    head += record_len.to_bytes(2, "little") + bytes(20)
    for name, kind, width, decimals in fields:
        head += name.encode("latin-1").ljust(11, b"\0") + kind.encode() + bytes(4) + bytes([width, decimals])
        head += bytes(14)
    body = b"".join((b"*" if deleted else b" ") + b"".join(
        cell.encode("latin-1").rjust(width) if kind in "NF" else cell.encode("latin-1").ljust(width)
        for cell, (_, kind, width, _) in zip(cells, fields)) for deleted, cells in records)
    with open(path, "wb") as fh:
        fh.write(head + b"\r" + body + b"\x1a")


def test_dbase_folder_reads_live_records_typed(spark):
    from tractflow.sources.dbase import read_dbase

    root = tempfile.mkdtemp(prefix="dbase-")
    fields = [("GEOID", "C", 12, 0), ("EST", "N", 9, 0), ("RATE", "F", 7, 2), ("FLAG", "L", 1, 0),
              ("DAY", "D", 8, 0), ("NAME", "C", 10, 0)]
    # Made-up rows for the test, with a deleted record, blank and unreadable cells and a Latin-1 name.
    _write_dbase(os.path.join(root, "a.dbf"), fields, [
        (False, ["360050001001", "120", "0.25", "T", "20000401", "Bronx"]),
        (True, ["360050001002", "999", "9.99", "F", "20000401", "gone"]),
        (False, ["360050001003", "", "*******", "?", "", "Niño "]),
    ])
    _write_dbase(os.path.join(root, "b.dbf"), fields, [(False, ["360610002001", "7", "1.50", "N", "19991231", "x"])])
    with open(os.path.join(root, "notes.txt"), "w") as fh:
        fh.write("not a table\n")
    df = read_dbase(spark, root)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "string", "bigint", "string", "double", "double", "boolean", "date", "string"]
    got = sorted((os.path.basename(r["file"]), r["record"], r["GEOID"], r["EST"], r["RATE"], r["FLAG"],
                  None if r["DAY"] is None else r["DAY"].isoformat(), r["NAME"]) for r in df.collect())
    assert got == [
        ("a.dbf", 1, "360050001001", 120.0, 0.25, True, "2000-04-01", "Bronx"),
        ("a.dbf", 3, "360050001003", None, None, None, None, "Niño"),
        ("b.dbf", 1, "360610002001", 7.0, 1.5, False, "1999-12-31", "x"),
    ]


def test_dbase_folder_keeps_fields_of_every_file(spark):
    from tractflow.sources.dbase import read_dbase

    root = tempfile.mkdtemp(prefix="dbase-")
    # Made-up files: B is only in the second, and KEY is text in one and a number in the other.
    _write_dbase(os.path.join(root, "a.dbf"), [("KEY", "C", 4, 0), ("A", "N", 4, 0)], [(False, ["x1", "5"])])
    _write_dbase(os.path.join(root, "b.dbf"), [("KEY", "N", 4, 0), ("B", "F", 4, 1)], [(False, ["2", "1.5"])])
    df = read_dbase(spark, root)
    assert df.columns == ["file", "record", "KEY", "A", "B"]
    assert sorted(map(tuple, df.select("KEY", "A", "B").collect())) == [("2", None, 1.5), ("x1", 5.0, None)]


def test_dbase_file_cut_short_is_an_error():
    from tractflow.sources.dbase import dbase_records

    path = os.path.join(tempfile.mkdtemp(prefix="dbase-"), "a.dbf")
    _write_dbase(path, [("KEY", "C", 4, 0)], [(False, ["x1"]), (False, ["x2"])])
    with open(path, "rb") as fh:
        content = fh.read()
    assert list(dbase_records(path, content, ["KEY"])["KEY"]) == ["x1", "x2"]
    with pytest.raises(ValueError, match="cut short"):
        dbase_records(path, content[:-4], ["KEY"])


def test_codebook_names_and_labels_a_raw_table(spark):
    root = tempfile.mkdtemp(prefix="labelled-")
    # Made-up codebook and data lines for the test.
    with open(os.path.join(root, "codebook.txt"), "w") as fh:
        fh.write("variables\nSHEET    sheet   number\nCHAIN    chain  1=bk 2=kfc\nskip me\nEMPFT\n")
    with open(os.path.join(root, "data.txt"), "w") as fh:
        fh.write("46 1 30\n49 2 6.5\n")
    book = files.codebook_names(files.read_lines(spark, os.path.join(root, "codebook.txt")), 2, 5, skip=[4])
    raw = files.read_whitespace_table(spark, os.path.join(root, "data.txt"), ["c1", "c2", "c3"])
    df = files.apply_codebook(raw, book)
    assert df.columns == ["sheet", "chain", "empft"]
    assert files.labels(df) == {"sheet": "sheet number", "chain": "chain 1=bk 2=kfc"}
    derived = df.withColumn("chain", F.col("chain").cast("int")).select("chain", (F.col("empft") * 2).alias("empft"))
    assert files.labels(derived) == {}
    restored = files.copy_labels(df, derived)
    assert files.labels(restored) == {"chain": "chain 1=bk 2=kfc"}
    assert files.labels(files.set_label(restored, "empft", "full-time staff")) == {
        "chain": "chain 1=bk 2=kfc", "empft": "full-time staff"}
    assert sorted(map(tuple, restored.collect())) == [(1, 60.0), (2, 13.0)]

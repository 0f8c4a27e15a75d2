"""dBase (``.dbf``) extracts: a folder of fixed-width record files read as one DataFrame.

Older census housing tables come as one dBase file per table and county. A
dBase file is a header (record count, header and record widths, then one
32-byte descriptor per field) followed by fixed-width records, each led by a
deletion flag. The folder is one ``binaryFile`` scan, so files are read in
parallel, one task per group of files; inside the task NumPy cuts every
field out of all records at once, and the typed casts run as built-in
expressions afterwards. The columns are the fields of all files, found in a
first pass over their headers; a field missing from a file comes back NULL.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Record cutters ship with their helpers, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Largest dBase header: 32 bytes, 255 field descriptors of 32 bytes, the 0x0D terminator.
MAX_HEADER = 32 + 255 * 32 + 1


def dbase_layout(header: bytes) -> list[tuple[str, str, int, int]]:
    """Fields of a dBase header as (name, type letter, offset within the record, width)."""
    fields, pos, offset = [], 32, 1  # offset 0 of a record is the deletion flag
    while pos + 32 <= len(header) and header[pos] != 0x0D:
        desc = header[pos:pos + 32]
        name = desc[:11].split(b"\0", 1)[0].decode("latin-1").strip()
        width = desc[16]
        fields.append((name, chr(desc[11]), offset, width))
        offset += width
        pos += 32
    return fields


def dbase_records(path: str, content: bytes, names: list[str]) -> pd.DataFrame:
    """The live (not deleted) records of one file as trimmed text; blank cells are None."""
    header_len = int.from_bytes(content[8:10], "little")
    record_len = int.from_bytes(content[10:12], "little")
    declared = int.from_bytes(content[4:8], "little")
    held = max(len(content) - header_len, 0) // record_len if record_len else 0
    if held < declared:
        raise ValueError(f"{path} is cut short: it declares {declared} records and holds {held}")
    rows = np.frombuffer(content, np.uint8, count=declared * record_len, offset=header_len).reshape(declared, record_len)
    live = rows[:, 0] != ord("*")
    rows = rows[live]
    out = {"file": [path] * len(rows), "record": np.flatnonzero(live) + 1}
    layout = {f[0]: f for f in dbase_layout(content[:header_len])}
    for name in names:
        if name not in layout:
            out[name] = [None] * len(rows)
            continue
        _, _, offset, width = layout[name]
        cells = np.ascontiguousarray(rows[:, offset:offset + width]).view(f"S{width}").ravel()
        text = pd.Series(cells, dtype=object).str.decode("latin-1").str.strip()
        out[name] = text.where(text != "", None)
    return pd.DataFrame(out)


def _fields(batches):
    for pdf in batches:
        found = [(name, kind, place) for h in pdf["header"] for place, (name, kind, _, _) in enumerate(dbase_layout(bytes(h)))]
        yield pd.DataFrame(found, columns=["name", "kind", "place"])


def _cutter(names: list[str]):
    def run(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                yield dbase_records(path, bytes(content), names)

    return run


def _typed(name: str, kind: str):
    c = F.col(f"`{name}`")
    if kind in ("N", "F"):
        return c.try_cast("double").alias(name)
    if kind == "L":
        u = F.upper(c)
        return F.when(u.isin("T", "Y"), True).when(u.isin("F", "N"), False).alias(name)
    if kind == "D":
        return F.try_to_date(c, "yyyyMMdd").alias(name)
    return c.alias(name)


def read_dbase(spark: SparkSession, path: str, glob: str = "*.dbf") -> DataFrame:
    """All live records of the dBase files under ``path`` as typed columns, with ``file`` and ``record``.

    Character fields stay strings (trimmed; blank is NULL), numeric and float
    fields become doubles (unreadable cells NULL), logical fields booleans and
    date fields dates. A field whose type differs between files is a string.
    ``record`` is the 1-based position in its file. A file cut short is an error.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    headers = files.select(F.substring("content", 1, MAX_HEADER).alias("header"))
    fields = (headers.mapInPandas(_fields, "name string, kind string, place int").groupBy("name")
              .agg(F.min("place").alias("place"), F.min("kind").alias("kind"), F.max("kind").alias("other"))
              .orderBy("place", "name").collect())
    if not fields:
        raise FileNotFoundError(f"no dBase files matching {glob!r} under {path}")
    names = [f.name for f in fields]
    schema = ", ".join(["file string", "record long", *[f"`{n}` string" for n in names]])
    text = files.mapInPandas(_cutter(names), schema)
    return text.select("file", "record", *[_typed(f.name, f.kind if f.kind == f.other or {f.kind, f.other} == {"F", "N"} else "C") for f in fields])

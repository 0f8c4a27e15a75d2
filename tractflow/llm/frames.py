"""What the text operators share: stored intermediate tables and moving text between Arrow batches and bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tractflow.sources.writers import run_dir, write_parquet


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared folder and read it back, so that a lost executor costs a re-read."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_parquet(df, run_dir(spark, name)))


def stored_large_rows(df: DataFrame, name: str) -> DataFrame:
    """``stored`` for rows of megabytes.

    Parquet looks at the size of a page after a hundred rows at first. A page of a hundred such rows takes hundreds of
    megabytes outside the heap to compress and read, so here it looks after each row.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, name)
    sizes = {"parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1", "parquet.block.size.row.check.min": "1"}
    df.write.mode("errorifexists").options(**sizes).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shared(spark: SparkSession, value: object) -> Callable[[], object]:
    """A function that gives tasks a broadcast value, with the code of its class; each task unpacks it once."""
    raw, kept = spark.sparkContext.broadcast(cloudpickle.dumps(value)), []

    def get() -> object:
        if not kept:
            kept.append(cloudpickle.loads(raw.value))
        return kept[0]

    return get


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(key: str, folds: int, fold: int):
    """True for rows whose crc32 of the key as text falls in the fold; a null key is in none."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """A string column as UTF-8 bytes; null is empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def word_counts(rows: DataFrame, *keys: str) -> DataFrame:
    """(keys, word, n): how often each word of up to 32 letters occurs in column ``text``, in lower case."""
    words = rows.select(*keys, F.explode(F.split(F.lower("text"), r"[^\p{L}\p{M}]+")).alias("word"))
    return words.where("length(word) between 1 and 32").groupBy(*keys, "word").agg(F.count("*").alias("n"))


def small_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Slices that hold about ``limit`` bytes of the column each, one row at least."""
    for batch in batches:
        start, size = 0, 0
        for row, length in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            if row > start and size + (length or 0) > limit:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length or 0
        yield batch.slice(start)


def each_batch(rows: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType) -> DataFrame:
    """Apply a function to record batches of ``rows`` that hold about 8 MB in column ``text`` each."""
    return rows.mapInArrow(lambda batches: map(function, small_batches(batches, "text")), schema)


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return batch.set_column(batch.schema.get_field_index(name), name, values)

"""Structured Streaming jobs over permit filings as they land.

Files of permit rows arrive in a landing folder in load order. Both jobs
clean each row with the same column expressions as the batch jobs and keep
one row per permit with a state-store de-duplication on ``permit_id``: the
state survives restarts in the checkpoint, so a permit seen before a stop is
not counted again after it, and rows loaded years after filing still count.

* :func:`start_permit_upsert` keeps the current table of cleaned permits
  (file sink, exactly once), with a NULL date where it does not parse, and a
  quarantine table of those rows with the raw text.
* :func:`start_permit_year_counts` maintains distinct permits per filing year
  and job class; each micro-batch writes the complete, small result table as
  a new snapshot folder, and :func:`latest_snapshot` reads the newest one.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tractflow.functions.columns import parse_date
from tractflow.operators.permits import clean_permits
from tractflow.sources.tables import SCHEMAS

UPSERT_COLUMNS = ["permit_id", "borough", "census_tract", "job_type", "filing_status", "filing_date", "loaded_at"]

_STORE = "spark.sql.streaming.stateStore"
#: One entry per permit outgrows the executors' heaps, so RocksDB keeps the state on disk; a batch saves only its changes.
STATE_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",  # counting them takes a look-up for every row written
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state on disk; one that resumes keeps it as its checkpoint says."""
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    try:
        for key, value in STATE_ON_DISK.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_landing(spark: SparkSession, landing: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Stream the permit rows of a landing folder, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS["permit_filings"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def cleaned_stream(stream: DataFrame, *columns: str) -> DataFrame:
    """The named columns of a stream's cleaned permits, one row per permit_id (de-duplicated in the state store).

    Columns are chosen first: a stream would clean and shuffle the others too.
    """
    return clean_permits(stream).select(*columns).dropDuplicates(["permit_id"])


def start_permit_upsert(spark: SparkSession, landing: str, target: str, quarantine: str, checkpoint: str,
                        available_now: bool = True, files_per_trigger: int | None = 1) -> list[StreamingQuery]:
    """Start the upsert stream: current permits to ``target``, unreadable dates to ``quarantine``.

    Each permit enters the target once (keys never change content, so the
    first copy is the current row); the quarantine keeps every distinct
    permit whose filing date does not parse, with the raw text of the date.
    Both sinks are Parquet file sinks with their own checkpoints, so a
    restart resumes from the last committed batch without loss or repeats.
    """
    raw = read_landing(spark, landing, files_per_trigger)
    good = cleaned_stream(raw, *UPSERT_COLUMNS)
    bad = _quarantine_rows(raw)
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    with state_on_disk(spark):
        q_good = (good.writeStream.format("parquet").option("path", target)
                  .option("checkpointLocation", f"{checkpoint}/current").trigger(**trigger).start())
        q_bad = (bad.writeStream.format("parquet").option("path", quarantine)
                 .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(**trigger).start())
    return [q_good, q_bad]


def _quarantine_rows(raw: DataFrame) -> DataFrame:
    """Distinct permits whose filing date does not parse, with the raw date text and a reason."""
    return (
        raw.where(parse_date("filing_date").isNull())
        .dropDuplicates(["permit_id"])
        .select("permit_id", "borough", "census_tract", "job_type", "filing_status",
                F.col("filing_date").alias("filing_date_text"), "loaded_at",
                F.lit("filing date does not parse").alias("reason"))
    )


def start_permit_year_counts(spark: SparkSession, landing: str, snapshots: str, checkpoint: str,
                             available_now: bool = True, files_per_trigger: int | None = 1) -> StreamingQuery:
    """Start the count stream: distinct permits per filing year and counted job class.

    No watermark is set, so no row is ever dropped for arriving late; the
    state holds one entry per distinct permit and per (year, class), on disk.
    """
    counted = cleaned_stream(read_landing(spark, landing, files_per_trigger), "permit_id", "job_class", "filing_date").where(
        F.col("job_class").isNotNull() & F.col("filing_date").isNotNull()
    )
    counts = counted.groupBy(F.year("filing_date").alias("year"), "job_class").agg(
        F.count(F.lit(1)).alias("permits")
    )

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        # The complete result is one row per (year, job class), a few hundred rows at most: one file.
        batch.repartition(1).write.mode("overwrite").parquet(f"{snapshots}/batch={batch_id:010d}")

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    with state_on_disk(spark):
        return (counts.writeStream.outputMode("complete").foreachBatch(write_snapshot)
                .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def latest_snapshot(spark: SparkSession, snapshots: str) -> DataFrame:
    """The newest count snapshot written by :func:`start_permit_year_counts`.

    Snapshots are folders ``batch=N``; a folder whose write did not commit
    holds no data files, so the newest batch present is complete.
    """
    snaps = spark.read.parquet(snapshots)
    newest = snaps.agg(F.max("batch").alias("_newest"))
    return snaps.join(F.broadcast(newest), snaps["batch"] == newest["_newest"]).select("year", "job_class", "permits")


def run_to_end(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait until ``availableNow`` queries have processed every landed file, then stop them."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))

"""The permit streams resume after a stop without losing or repeating permits."""

import os
import tempfile

from pyspark.sql import functions as F

from tractflow.sources.tables import read_table
from tractflow.streaming import permits as ps


def _land(df, landing, year_filter):
    df.where(year_filter).coalesce(1).write.mode("append").parquet(landing)


def test_upsert_resumes_without_repeats(spark, data_root):
    root = tempfile.mkdtemp(prefix="permit-stream-")
    permits = read_table(spark, os.path.join(data_root, "odd"), "permit_filings")
    early = F.year("loaded_at") < 2010
    _land(permits, f"{root}/landing", early)
    ps.run_to_end(ps.start_permit_upsert(spark, f"{root}/landing", f"{root}/current", f"{root}/quarantine",
                                         f"{root}/checkpoint"))
    first = spark.read.parquet(f"{root}/current").count()
    # A later load repeats some permits already seen (copies of the same rows) and adds new ones.
    _land(permits, f"{root}/landing", ~early)
    _land(permits, f"{root}/landing", early)
    ps.run_to_end(ps.start_permit_upsert(spark, f"{root}/landing", f"{root}/current", f"{root}/quarantine",
                                         f"{root}/checkpoint"))
    current = spark.read.parquet(f"{root}/current")
    quarantine = spark.read.parquet(f"{root}/quarantine")
    assert current.count() == current.select("permit_id").distinct().count() >= first
    expected_ids = permits.select("permit_id").distinct().count()
    assert current.count() == expected_ids
    unread = {r.permit_id for r in current.where(F.col("filing_date").isNull()).select("permit_id").collect()}
    assert unread == {r.permit_id for r in quarantine.select("permit_id").collect()} and unread


def test_year_counts_resume_and_keep_late_rows(spark, data_root):
    root = tempfile.mkdtemp(prefix="permit-counts-")
    permits = read_table(spark, os.path.join(data_root, "odd"), "permit_filings")
    early = F.year("loaded_at") < 2012
    _land(permits, f"{root}/landing", early)
    ps.run_to_end(ps.start_permit_year_counts(spark, f"{root}/landing", f"{root}/snapshots", f"{root}/checkpoint"))
    _land(permits, f"{root}/landing", ~early)
    ps.run_to_end(ps.start_permit_year_counts(spark, f"{root}/landing", f"{root}/snapshots", f"{root}/checkpoint"))
    got = {(r["year"], r["job_class"]): r["permits"] for r in ps.latest_snapshot(spark, f"{root}/snapshots").collect()}
    from tractflow.operators.permits import classify_permits

    want = {(r["year"], r["job_class"]): r["n"] for r in classify_permits(permits)
            .groupBy("year", "job_class").agg(F.countDistinct("permit_id").alias("n")).collect()}
    assert got == want


def test_state_is_kept_on_disk(spark):
    root = tempfile.mkdtemp(prefix="permit-state-")
    spark.range(9).selectExpr("id AS permit_id", "'NB' AS job_type", "'2012-05-06' AS filing_date").write.parquet(f"{root}/landing")
    before = {key: spark.conf.get(key, None) for key in ps.STATE_ON_DISK}
    query = ps.start_permit_year_counts(spark, f"{root}/landing", f"{root}/snapshots", f"{root}/checkpoint")
    ps.run_to_end(query)
    assert all("rocksdbPutCount" in state["customMetrics"] for state in query.lastProgress["stateOperators"])
    assert before == {key: spark.conf.get(key, None) for key in ps.STATE_ON_DISK}

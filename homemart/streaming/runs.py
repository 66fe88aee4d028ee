"""Ingest runs rebuilt from the audit log, read as a stream.

A run is a session: rows of one feed that follow each other within less than an hour.
Rows may arrive in any order and number of batches; a late row extends a run or
joins two.  Only the runs' own figures and the ids seen so far are kept as state, and no
watermark drops late rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemart.session import new_work_dir
from homemart.sources.tables import AUDIT_LOG
from homemart.streaming.runner import path_exists, read_landed_stream, run_until_caught_up

RUNS = ("feed string, run_start timestamp_ntz, run_end timestamp_ntz, attempts bigint, cities bigint, failures bigint, records bigint")


def runs_of(audit: DataFrame, gap: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """One row per feed and run (works on streams and tables); rows with the same ingestion id count once.

    Rows exactly ``gap`` apart belong to different runs.  Spark would join them, so the session gap is a microsecond shorter.
    """
    session = F.session_window("ingestion_timestamp", f"{gap // dt.timedelta(microseconds=1) - 1} microseconds")
    succeeded = F.when(F.col("status") == "Success", F.col("record_count"))
    return (audit.dropDuplicates(["ingestion_id"]).groupBy("feed", session.alias("run"))
            .agg(F.min("ingestion_timestamp").alias("run_start"), F.max("ingestion_timestamp").alias("run_end"),
                 F.count("*").alias("attempts"), F.size(F.collect_set("city")).cast("bigint").alias("cities"),
                 F.count_if(F.col("status") == "Failed").alias("failures"), F.coalesce(F.sum(succeeded), F.lit(0)).alias("records"))
            .drop("run"))


def ingest_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """All ingest runs after the rows landed so far; a restart with the same ``out_dir`` goes on with new files."""
    out = out_dir or new_work_dir(spark, "ingest_runs")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/result")

    stream = read_landed_stream(spark, data_dir, "audit_log", AUDIT_LOG, max_files_per_trigger)
    run_until_caught_up(runs_of(stream), out, publish, output_mode="complete")
    if not path_exists(spark, f"{out}/result/_SUCCESS"):
        return spark.createDataFrame([], RUNS)
    return spark.read.schema(RUNS).parquet(f"{out}/result")

"""Hourly audit health from the audit log read as a stream.

A native Structured Streaming aggregation: rows repeated with the same
ingestion id are dropped by a streaming de-duplication (its state lives in
the checkpoint, so copies are recognised across batches and restarts), then
outcomes are counted per feed and hour.  There is no watermark, because no
row may be dropped as late; the complete result is rewritten after every
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemart.session import new_work_dir
from homemart.sources.tables import AUDIT_LOG
from homemart.streaming.runner import path_exists, read_landed_stream, run_until_caught_up

RESULT_SCHEMA = ("feed string, hour timestamp_ntz, attempts bigint, successes bigint, failures bigint, "
                 "records bigint")


def hourly_audit_health(audit: DataFrame) -> DataFrame:
    """Attempts, successes, failures and records per feed and hour (works on streams and tables)."""
    hour = F.date_trunc("hour", F.col("ingestion_timestamp")).cast("timestamp_ntz")
    return (audit.dropDuplicates(["ingestion_id"])
            .groupBy("feed", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(F.col("status") == "Success").alias("successes"),
                 F.count_if(F.col("status") == "Failed").alias("failures"),
                 F.sum("record_count").alias("records")))


def stream_audit_health(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly audit outcomes per feed from the audit-log stream, late rows included."""
    out = out_dir or new_work_dir(spark, "stream_audit_health")
    result = f"{out}/result"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    stream = read_landed_stream(spark, data_dir, "audit_log", AUDIT_LOG)
    run_until_caught_up(hourly_audit_health(stream), out, publish, output_mode="complete")
    if not path_exists(spark, f"{result}/_SUCCESS"):
        return spark.createDataFrame([], RESULT_SCHEMA)
    return spark.read.parquet(result)

"""Shared plumbing of the streaming jobs.

Every streaming job reads a landed table as a file stream and handles each
micro-batch with ``foreachBatch``.  Whatever a batch produces is written to
a folder named after its batch id, in overwrite mode: Spark may run a batch
again after a failure, and the rerun then replaces the same folder instead
of adding rows twice.  Progress lives in the query checkpoint, so a
restarted query skips files it has already consumed.  Results that must
not depend on how rows fall into batches are computed from the durable
per-batch outputs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_landed_stream(spark: SparkSession, folder: str, table: str, schema: StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet files of ``table`` in ``folder``.

    ``<table>.parquet`` and ``<table>-*.parquet`` (landed parts) are picked up,
    each a single file or a folder of part files; other tables in the same
    folder are ignored.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{table}{{,-*}}.parquet")


def run_until_caught_up(stream: DataFrame, out_dir: str, handler: Callable[[DataFrame, int], None],
                        output_mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def batch_path(out_dir: str, part: str, batch_id: int) -> str:
    return f"{out_dir}/{part}/batch_id={batch_id:09d}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def committed_batches(spark: SparkSession, out_dir: str, part: str) -> list[int]:
    """Batch ids of ``part`` whose output was committed (has a success marker)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{out_dir}/{part}")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_batches(spark: SparkSession, out_dir: str, part: str, schema: StructType | None = None,
                 before: int | None = None) -> DataFrame | None:
    """All committed batch outputs of ``part`` (optionally only those before a batch id)."""
    ids = [i for i in committed_batches(spark, out_dir, part) if before is None or i < before]
    if not ids:
        return None
    paths = [batch_path(out_dir, part, i) for i in ids]
    reader = spark.read.option("basePath", f"{out_dir}/{part}")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths)

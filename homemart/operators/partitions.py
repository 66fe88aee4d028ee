"""Tables stored in partitions by a hash of their key, of which a run rewrites only those that change.

A table state is a list of partitions: their folders and row counts.  A run writes changed
partitions into folders of its own and publishes a new list, which names the old folders
for everything else.  So the old state stays readable, a run that fails leaves no
trace in it, and files without a changed row are neither read nor written.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homemart.operators.checks import row_digest


@dataclass(frozen=True)
class StoredTable:
    """One state of a partitioned table."""

    schema: str
    folders: dict[int, str]
    rows: dict[int, int]

    def read(self, spark: SparkSession, partitions: Iterable[int] | None = None) -> DataFrame:
        """The rows of the given partitions, or of all."""
        wanted = sorted(self.folders) if partitions is None else sorted(set(partitions) & set(self.folders))
        if not wanted:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[self.folders[p] for p in wanted])


@dataclass(frozen=True)
class Change:
    """What one run did to a table."""

    rows_before: int
    rows_gone: int
    rows_added: int
    rows_after: int
    partitions: int
    rewritten: frozenset[int]


def _columns(table: DataFrame) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in table.schema)


def partition_of(key: str, partitions: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def _write(rows: DataFrame, key: str, partitions: int, folder: str) -> None:
    """One folder per partition; a partition that is much larger than others is written by several tasks."""
    (rows.withColumn("partition", partition_of(key, partitions)).hint("rebalance", F.col("partition"))
     .write.partitionBy("partition").parquet(folder))


def store_partitioned(table: DataFrame, key: str, partitions: int, folder: str) -> StoredTable:
    """Write a whole table for the first time."""
    _write(table, key, partitions, folder)
    stored = table.sparkSession.read.schema(f"{_columns(table)}, partition int").parquet(folder)  # counted there, so that the table is computed once
    rows = {r[0]: r[1] for r in stored.groupBy("partition").count().collect()}  # one row per partition
    return StoredTable(_columns(table), {p: f"{folder}/partition={p}" for p in rows}, rows)


def replace_changed(old: StoredTable, keys: DataFrame, before: DataFrame, after: DataFrame, key: str, partitions: int,
                    folder: str) -> tuple[StoredTable, Change]:
    """The next state of a table in which the rows of ``keys``, so far ``before``, become ``after``.

    Rows are compared whole, repeats counted.  Only partitions with a row gone or added are
    read for their other rows and written; the others keep their folders.
    """
    columns = before.columns
    both = (before.withColumn("_after", F.lit(0)).unionByName(after.select(*columns).withColumn("_after", F.lit(1)))
            .select(partition_of(key, partitions).alias("_p"), row_digest(columns).alias("_row"), "_after"))
    differing = (both.groupBy("_p", "_row").agg(F.sum(2 * F.col("_after") - 1).alias("_more"))
                 .groupBy("_p").agg(F.sum(F.greatest(-F.col("_more"), F.lit(0))), F.sum(F.greatest("_more", F.lit(0)))))
    changed = {p: (gone, added) for p, gone, added in differing.collect() if gone or added}  # one row per partition
    rows = {p: old.rows.get(p, 0) - gone + added for p, (gone, added) in changed.items()}
    filled = {p: n for p, n in rows.items() if n}
    if filled:
        others = old.read(before.sparkSession, filled).join(keys, key, "left_anti")
        _write(others.unionByName(after.where(partition_of(key, partitions).isin(sorted(filled)))), key, partitions, folder)
    kept = [p for p in old.folders if p not in changed]
    state = StoredTable(old.schema, {p: old.folders[p] for p in kept} | {p: f"{folder}/partition={p}" for p in filled},
                        {p: old.rows[p] for p in kept} | filled)
    return state, Change(sum(old.rows.values()), sum(gone for gone, _ in changed.values()), sum(added for _, added in changed.values()),
                         sum(state.rows.values()), len(state.folders), frozenset(changed))

"""Load delivered delimited text files into typed tables.

A delivery lists files, each meant for one table.  A file whose header does not
name the table's columns in their order is refused whole, as its values would
land in the wrong columns.  Lines that do not fit the column types are kept apart.
Texts may hold line breaks, so one file is read by one task: deliver large tables
as folders of many files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homemart.sources.tables import SCHEMAS, table_path

# Comma-delimited UTF-8, quotes doubled inside quoted text; \N is NULL, so that empty text stays empty text.
DELIMITED_FORMAT = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
    "nullValue": "\\N", "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
_UNFIT = "_unfit_line"


@dataclass(frozen=True)
class Delivery:
    """What became of a delivery: loaded tables by name, and refused files with the reason."""
    tables: dict[str, DataFrame]
    refused: DataFrame


def header_of(spark: SparkSession, path: str) -> list[str]:
    """The column names in the first line of a delimited file."""
    first = spark.read.options(**DELIMITED_FORMAT | {"header": "false"}).csv(path).head()
    return list(first) if first else []


def load_delivery(spark: SparkSession, files: Sequence[tuple[str, str]], out_dir: str) -> Delivery:
    """Load (table name, path) files below ``out_dir``.

    Writes ``<table>.parquet`` for every table, ``unfit_lines/<table>`` for lines that
    do not fit its types and ``refused_files``.  Several accepted files of one table
    are loaded together.
    """
    accepted: dict[str, list[str]] = {}
    refused = []
    for name, path in files:
        found, expected = header_of(spark, path), SCHEMAS[name].names
        if found == expected:
            accepted.setdefault(name, []).append(path)
        else:
            refused.append((name, path, f"header is {found}, expected {expected}"))
    tables = {}
    for name, paths in accepted.items():
        schema = T.StructType([*SCHEMAS[name].fields, T.StructField(_UNFIT, T.StringType())])
        lines = (spark.read.schema(schema).options(**DELIMITED_FORMAT)
                 .options(multiLine=True, enforceSchema=False, mode="PERMISSIVE", columnNameOfCorruptRecord=_UNFIT)
                 .csv(paths))
        lines.where(F.col(_UNFIT).isNull()).drop(_UNFIT).write.parquet(table_path(out_dir, name))
        lines.where(F.col(_UNFIT).isNotNull()).write.parquet(f"{out_dir}/unfit_lines/{name}")
        tables[name] = spark.read.schema(SCHEMAS[name]).parquet(table_path(out_dir, name))
    spark.createDataFrame(refused, "table string, path string, reason string").write.parquet(f"{out_dir}/refused_files")
    return Delivery(tables, spark.read.parquet(f"{out_dir}/refused_files"))


def column_counts(table: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, empty texts and different values; an empty table gives zeros."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in table.columns])
    counted = table.select(F.inline(cells)).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = counted.groupBy("column").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.sum(F.when(F.col("value") == "", F.col("n"))).alias("empties"), F.count("value").alias("distinct_values"))
    columns = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column string")
    return columns.join(per_column, "column", "left").fillna(0)


def delivery_report(delivery: Delivery) -> DataFrame:
    """The column counts of every loaded table."""
    report = None
    for name, table in delivery.tables.items():
        rows = column_counts(table).select(F.lit(name).alias("table"), "*")
        report = rows if report is None else report.unionByName(rows)
    return report

"""Data-quality reports and data tests over the raw and landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homemart.operators.checks import negative_rows, null_rows, repeated_values, row_digest
from homemart.sources.tables import read_table

LISTING_TABLES = ("sale_listings", "rent_listings")
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def quality_report_of(name: str, df: DataFrame) -> DataFrame:
    """Per column: nulls, blank texts and negative numbers; plus a '*' row with repeated rows.

    All column counts come from one aggregation pass; repeated rows are counted in a
    second one, by a digest of each row.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__nulls"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.trim(c) == "").alias(f"{f.name}__empties"))
        if isinstance(f.dataType, _NUMERIC):
            aggs.append(F.count_if(c < 0).alias(f"{f.name}__negatives"))
    totals = df.agg(*aggs)
    zero = F.lit(0).cast("bigint")
    rows = []
    for f in df.schema.fields:
        empties = F.col(f"{f.name}__empties") if isinstance(f.dataType, T.StringType) else zero
        negatives = F.col(f"{f.name}__negatives") if isinstance(f.dataType, _NUMERIC) else zero
        rows.append(F.struct(F.lit(f.name).alias("column"), F.col(f"{f.name}__nulls").alias("nulls"),
                             empties.alias("empties"), negatives.alias("negatives"), zero.alias("repeated")))
    per_column = totals.select(F.col("_rows").alias("rows"), F.explode(F.array(*rows)).alias("r")).select(
        F.lit(name).alias("table"), "r.column", "rows", "r.nulls", "r.empties", "r.negatives", "r.repeated")
    copies = df.groupBy(row_digest(df.columns)).agg(F.count(F.lit(1)).alias("n"))
    whole = copies.agg(F.coalesce(F.sum("n"), zero).alias("rows"), F.coalesce(F.sum(F.col("n") - 1), zero).alias("repeated"))
    return per_column.unionByName(whole.select(
        F.lit(name).alias("table"), F.lit("*").alias("column"), "rows", zero.alias("nulls"), zero.alias("empties"),
        zero.alias("negatives"), "repeated"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blank texts and negative numbers per column of both raw listing tables."""
    out = None
    for name in LISTING_TABLES:
        part = quality_report_of(name, read_table(spark, data_dir, name))
        out = part if out is None else out.unionByName(part)
    return out


# Numeric listing measures that must not be negative.
NON_NEGATIVE_COLUMNS = ("price", "hoa_fee", "bedrooms", "bathrooms", "square_footage", "lot_size",
                        "year_built", "days_on_market")


def non_negative_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listing rows with a negative measure, one row per row and column (zero and NULL pass)."""
    out = None
    for name in LISTING_TABLES:
        bad = negative_rows(read_table(spark, data_dir, name), NON_NEGATIVE_COLUMNS,
                            ["id", "ingestion_timestamp"])
        part = bad.select(F.lit(name).alias("table"), "column", "id", "value", "ingestion_timestamp")
        out = part if out is None else out.unionByName(part)
    return out


# Identifying columns that the uniqueness test covers.
UNIQUE_TARGETS = (
    ("sale_listings", "id"), ("rent_listings", "id"), ("listing_pages", "page_id"),
    ("audit_log", "ingestion_id"), ("crime_agencies", "yearly_agency_id"),
    ("crime_incidents", "incident_id"), ("crime_offenses", "offense_id"),
)


def unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of identifying columns that occur in more than one row."""
    out = None
    for table, column in UNIQUE_TARGETS:
        rep = repeated_values(read_table(spark, data_dir, table).select(column), column)
        part = rep.select(F.lit(f"{table}.{column}").alias("target"),
                          F.col(column).cast("string").alias("value"), "occurrences")
        out = part if out is None else out.unionByName(part)
    return out


# Required columns of the not-null test.
NOT_NULL_TARGETS = (
    ("sale_listings", ("id", "price", "status", "county", "last_seen_date")),
    ("rent_listings", ("id", "price", "status", "county", "last_seen_date")),
    ("crime_agencies", ("county_name",)),
    ("crime_incidents", ("incident_id",)),
)


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a NULL in each required column; one aggregation pass per table."""
    out = None
    for table, columns in NOT_NULL_TARGETS:
        counts = null_rows(read_table(spark, data_dir, table), columns)
        cells = F.array(*[F.struct(F.lit(f"{table}.{c}").alias("target"), F.col(c).alias("null_rows"))
                          for c in columns])
        part = counts.select(F.explode(cells).alias("r")).select("r.target", "r.null_rows")
        out = part if out is None else out.unionByName(part)
    return out.withColumn("passed", F.col("null_rows") == 0)


def raw_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids stored more than once, and whether an older state was written after a newer one."""
    out = None
    for name in LISTING_TABLES:
        df = read_table(spark, data_dir, name)
        slim = df.where(F.col("id").isNotNull()).select("id", "price", "ingestion_timestamp", "last_seen_date",
                                                        row_digest(df.columns).alias("_row"))
        per_id = (slim.groupBy("id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("_row").alias("distinct_rows"),
            F.count_distinct("price").alias("prices"),
            F.max(F.struct("ingestion_timestamp", "last_seen_date")).alias("_newest"),
            F.max("last_seen_date").alias("_max_seen"))
            .where(F.col("rows") > 1))
        older = F.coalesce(F.col("_newest.last_seen_date") < F.col("_max_seen"), F.lit(False))
        part = per_id.select(F.lit(name).alias("table"), "id", "rows", "distinct_rows", "prices",
                             older.alias("older_state_later"))
        out = part if out is None else out.unionByName(part)
    return out

"""The listing star schema: versioned property dimensions per market and
the listing fact that links each sighting to its current property version.

Loads are functions from the previous table state and the raw tables to
the next state; each load writes a fresh folder under the work directory,
so a plan never overwrites the table it reads and lineage is cut between
runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homemart.functions.counties import county_id, county_name
from homemart.operators.dedup import latest_per_key
from homemart.operators.scd2 import DIM_KEY, apply_versions, empty_dimension, state_key
from homemart.plans.listings import FOR_SALE, RENT, combine_markets
from homemart.session import new_work_dir
from homemart.sources.tables import read_table

# The two loads of the dimension and fact jobs: (ingested before, run time).
TWO_RUNS = (
    (dt.datetime(2024, 7, 1), dt.datetime(2024, 7, 1)),
    (None, dt.datetime(2025, 7, 1)),
)

ADDRESS_TEXTS = ("formatted_address", "address_line1", "address_line2", "city", "state", "zip_code")
DIM_NUMBERS = ("bedrooms", "bathrooms", "square_footage", "lot_size", "year_built", "price")
FACT_COLUMNS = [
    "fact_id", "property_dim_id", "id", "listing_type", "latitude", "longitude", "price", "days_on_market",
    "status", "county_id", "listed_date", "removed_date", "last_seen_date", "mls_number",
    "listing_agent_name", "listing_office_name", "ingestion_timestamp",
]
FACT_KEY = ("id", "listing_type", "latitude", "longitude", "price", "days_on_market")
FACT_COMPARED = ("property_dim_id", "status", "county_id", "listed_date", "removed_date", "last_seen_date",
                 "mls_number", "listing_agent_name", "listing_office_name")
FACT_SCHEMA = (
    "fact_id string, property_dim_id string, id string, listing_type string, latitude double, "
    "longitude double, price double, days_on_market bigint, status string, county_id int, "
    "listed_date timestamp_ntz, removed_date timestamp_ntz, last_seen_date timestamp_ntz, "
    "mls_number string, listing_agent_name string, listing_office_name string, "
    "ingestion_timestamp timestamp_ntz"
)


def _ts(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp_ntz")


# ---------------------------------------------------------------- dimension

def complete_rows(raw: DataFrame) -> DataFrame:
    """Rows usable for the dimension: an id, property type, county, listing type and location."""
    return raw.where((F.col("id").isNotNull()) & (F.col("id") != "")
                     & F.col("property_type").isNotNull() & F.col("county").isNotNull()
                     & F.col("listing_type").isNotNull()
                     & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def dimension_attributes(rows: DataFrame, market: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Attribute columns of a dimension version from a raw row: defaults, county group, market."""
    fill = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ADDRESS_TEXTS]
    nums = []
    for c in DIM_NUMBERS:
        t = "double" if c in ("bathrooms", "price") else "bigint"
        nums.append(F.coalesce(F.col(c).cast(t), F.lit(0).cast(t)).alias(c))
    return rows.select("id", F.lit(market).alias("listing_type"), *fill,
                       county_name(F.col("county")).alias("county"), "latitude", "longitude",
                       F.coalesce(F.col("property_type"), F.lit("UNKNOWN")).alias("property_type"), *nums,
                       *keep)


# Raw columns a dimension version is built from.
DIM_SOURCE_COLUMNS = ["id", "latitude", "longitude", "ingestion_timestamp", "price", "hash_value", *ADDRESS_TEXTS,
                      "county", "property_type", "bedrooms", "bathrooms", "square_footage", "lot_size",
                      "year_built"]


def dimension_events(raw: DataFrame, market: str, until: dt.datetime | None, now) -> DataFrame:
    """One merge's source: per id and location the newest row ingested before ``until``."""
    rows = complete_rows(raw).select(*DIM_SOURCE_COLUMNS)
    if until is not None:
        rows = rows.where(F.col("ingestion_timestamp") < F.lit(until).cast("timestamp_ntz"))
    latest = latest_per_key(rows, ["id", "latitude", "longitude"], ["ingestion_timestamp", "price", "hash_value"])
    return dimension_attributes(latest, market).withColumn("event_time", _ts(now))


def daily_events(raw: DataFrame, market: str) -> DataFrame:
    """Per id, location and ingestion day, the day's newest row, timed at the end of that day.

    Rows of a later day always have later ingestion times, so the day's
    newest row is the source a merge run at the end of that day would see.
    """
    rows = complete_rows(raw).select(*DIM_SOURCE_COLUMNS).withColumn("_day", F.to_date("ingestion_timestamp"))
    latest = latest_per_key(rows, ["id", "latitude", "longitude", "_day"],
                            ["ingestion_timestamp", "price", "hash_value"])
    end_of_day = F.date_add(F.col("_day"), 1).cast("timestamp_ntz")
    return dimension_attributes(latest.withColumn("event_time", end_of_day), market, keep=("event_time",))


def _raw(spark: SparkSession, data_dir: str, market: str) -> DataFrame:
    return read_table(spark, data_dir, "sale_listings" if market == FOR_SALE else "rent_listings")


def load_dimension(spark: SparkSession, data_dir: str, market: str, out_dir: str | None = None,
                   runs=TWO_RUNS, defer_insert: bool = False) -> DataFrame:
    """Build a dimension from empty through the given runs, writing the table after each.

    ``defer_insert=True`` opens the successor of a changed version one run late.
    """
    out = out_dir or new_work_dir(spark, f"dim_{'sale' if market == FOR_SALE else 'rent'}")
    dim = empty_dimension(spark)
    raw = _raw(spark, data_dir, market)
    for i, (until, now) in enumerate(runs):
        apply_versions(dim, dimension_events(raw, market, until, now), defer_insert=defer_insert) \
            .write.mode("overwrite").parquet(f"{out}/run={i + 1}")
        dim = spark.read.parquet(f"{out}/run={i + 1}")
    return dim


def run_events(raw: DataFrame, market: str, runs) -> DataFrame:
    """The merge sources of all ``runs`` (in time order) from one pass over the raw rows.

    A row counts for the first run that sees it.  A run without new rows of a key would
    merge what the run before did, so it needs no event.
    """
    place = ["id", "latitude", "longitude"]
    ingested = F.col("ingestion_timestamp")
    seen_by = F.coalesce(*[F.when(F.lit(True) if until is None else ingested < _ts(until), _ts(now)) for until, now in runs])
    rows = complete_rows(raw).select(*DIM_SOURCE_COLUMNS, seen_by.alias("event_time")).where("event_time IS NOT NULL")
    latest = latest_per_key(rows, [*place, "event_time"], ["ingestion_timestamp", "price", "hash_value"])
    # A row without ingestion time is older than any other, so it only counts where there is no other.
    before = F.lag("event_time").over(Window.partitionBy(*place).orderBy("event_time"))
    latest = latest.withColumn("_before", before).where(ingested.isNotNull() | F.col("_before").isNull())
    return dimension_attributes(latest, market, keep=("event_time",))


def dimension_through_runs(raw: DataFrame, market: str, runs=TWO_RUNS) -> DataFrame:
    """The dimension after the given runs, computed in one pass (no intermediate table)."""
    return apply_versions(empty_dimension(raw.sparkSession), run_events(raw, market, runs))


def versions_valid_at(dim: DataFrame, when) -> DataFrame:
    """The versions that were current at time ``when``."""
    t = _ts(when)
    return dim.where((F.col("effective_start_date") <= t) & (F.col("effective_end_date") > t)) \
        .withColumn("is_current", F.lit(True))


# Default point in time of the as-of lookup: between the two loads.
AS_OF = dt.datetime(2025, 1, 1)


def dimension_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The property version of both markets that was valid at ``as_of``, per market, id and location.

    Dimensions are built as by the two-run loads; a version is valid at a
    time when it started at or before it and ended after it.
    """
    sale = dimension_through_runs(_raw(spark, data_dir, FOR_SALE), FOR_SALE)
    rent = dimension_through_runs(_raw(spark, data_dir, RENT), RENT)
    valid = versions_valid_at(sale.unionByName(rent), as_of)
    return valid.select("listing_type", "id", "latitude", "longitude", "property_dim_id", "property_type",
                        "bedrooms", "bathrooms", "square_footage", "price", "effective_start_date",
                        "effective_end_date")


def load_sale_property_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versioned sale property dimension after two loads from empty."""
    return load_dimension(spark, data_dir, FOR_SALE)


def load_rent_property_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versioned rental property dimension after two loads from empty."""
    return load_dimension(spark, data_dir, RENT)


def _applied_days(spark: SparkSession, out_dir: str) -> list[dt.datetime]:
    """The days up to which a replay below ``out_dir`` has committed its result, in order."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(out_dir)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    folders = [status.getPath() for status in files.listStatus(root)]
    return sorted(dt.datetime.strptime(f.getName(), "through=%Y-%m-%d") for f in folders
                  if f.getName().startswith("through=") and files.exists(hadoop.Path(f, "_SUCCESS")))


def replay_dimension(spark: SparkSession, raw: DataFrame, market: str, out_dir: str,
                     chunk_days: int = 731) -> DataFrame:
    """Rebuild a dimension as if merged once at the end of every ingestion day, in day order.

    Days are applied in chunks of ``chunk_days``.  Each chunk's result is written
    under ``out_dir``, named after the last day it holds, so a restarted replay
    goes on after the last completed day, also when new days have arrived.
    """
    events = daily_events(raw, market).persist()
    try:
        start, last = events.agg(F.min("event_time"), F.max("event_time")).first()
        dim = empty_dimension(spark)
        if last is None:
            return dim
        applied = _applied_days(spark, out_dir)
        if applied:
            dim = spark.read.parquet(f"{out_dir}/through={applied[-1]:%Y-%m-%d}")
            start = applied[-1] + dt.timedelta(days=1)
        while start <= last:
            end = min(start + dt.timedelta(days=chunk_days - 1), last)
            path = f"{out_dir}/through={end:%Y-%m-%d}"
            chunk = events.where(F.col("event_time").between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")))
            apply_versions(dim, chunk).write.mode("overwrite").parquet(path)
            dim = spark.read.parquet(path)
            start = end + dt.timedelta(days=1)
        return dim
    finally:
        events.unpersist()


def scd2_replay(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The sale property dimension rebuilt by one merge per ingestion day, in order."""
    out = out_dir or new_work_dir(spark, "scd2_replay_sale")
    return replay_dimension(spark, _raw(spark, data_dir, FOR_SALE), FOR_SALE, out)


def integrity_violations(dim: DataFrame) -> DataFrame:
    """Versioned-dimension checks: several or no current versions, overlaps, gaps, bad periods."""
    key = ["listing_type", "id", "latitude", "longitude"]
    by_start = Window.partitionBy(*key).orderBy("effective_start_date")
    v = dim.withColumn("_prev_end", F.lag("effective_end_date").over(by_start)) \
        .withColumn("_rank_desc", F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("effective_start_date"))))
    cols = [F.col("listing_type").alias("market"), "id", "latitude", "longitude"]
    overlap = v.where(F.col("_prev_end") > F.col("effective_start_date")).select(
        F.lit("OVERLAP").alias("check"), *cols, F.col("effective_start_date").alias("version_start"))
    gap = v.where(F.col("_prev_end") < F.col("effective_start_date")).select(
        F.lit("GAP").alias("check"), *cols, F.col("effective_start_date").alias("version_start"))
    bad = v.where(F.col("effective_end_date") <= F.col("effective_start_date")).select(
        F.lit("BAD_PERIOD").alias("check"), *cols, F.col("effective_start_date").alias("version_start"))
    no_current = v.where((F.col("_rank_desc") == 1) & ~F.col("is_current")).select(
        F.lit("NO_CURRENT").alias("check"), *cols, F.lit(None).cast("timestamp_ntz").alias("version_start"))
    multi = (dim.where(F.col("is_current")).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > 1)
             .select(F.lit("MULTI_CURRENT").alias("check"), *cols,
                     F.lit(None).cast("timestamp_ntz").alias("version_start")))
    return multi.unionByName(no_current).unionByName(overlap).unionByName(gap).unionByName(bad)


def dim_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity violations of both replayed dimensions (none for a correct replay)."""
    sale = scd2_replay(spark, data_dir)
    rent = replay_dimension(spark, _raw(spark, data_dir, RENT), RENT, new_work_dir(spark, "scd2_replay_rent"))
    return integrity_violations(sale).unionByName(integrity_violations(rent))


def property_keys(spark: SparkSession, data_dir: str, plain_keys: bool = False) -> DataFrame:
    """A stable 64-hex key for every distinct property state of both raw tables.

    ``plain_keys=True`` hashes the values joined without separators and
    without the market, the form under which (1, 12) and (11, 2) collide.
    """
    raw = combine_markets(read_table(spark, data_dir, "sale_listings"), read_table(spark, data_dir, "rent_listings"))
    cols = ["market", "id", "listing_type", "latitude", "longitude", "property_type", "bedrooms", "bathrooms",
            "square_footage", "lot_size", "year_built", "price"]
    states = raw.select(*cols).distinct()
    if plain_keys:
        return states.withColumn("property_key", F.sha2(F.concat(*[F.col(c).cast("string") for c in cols[1:]]), 256))
    return states.withColumn("property_key", state_key(cols))


# ---------------------------------------------------------------- fact

FACT_SOURCE_COLUMNS = ("id", "market", "latitude", "longitude", "price", "days_on_market", "status", "county",
                       "listed_date", "removed_date", "last_seen_date", "ingestion_timestamp", "mls_number",
                       "listing_agent_name", "listing_office_name")
FACT_SOURCE_ORDER = ("last_seen_date", "ingestion_timestamp", "price")


def _fact_source_rows(raw_both: DataFrame) -> DataFrame:
    return raw_both.where(F.col("id").isNotNull() & (F.col("id") != "")).select(*FACT_SOURCE_COLUMNS)


def _fact_attributes(latest: DataFrame, *keep: str) -> DataFrame:
    return latest.select("id", F.col("market").alias("listing_type"), "latitude", "longitude", "price",
                         "days_on_market", "status", county_id(F.col("county")).alias("county_id"),
                         "listed_date", "removed_date", "last_seen_date", "mls_number",
                         "listing_agent_name", "listing_office_name", *keep)


def fact_events(raw_both: DataFrame, until: dt.datetime | None) -> DataFrame:
    """One run's fact source: per id, market and location the latest sighting, with its county id."""
    rows = _fact_source_rows(raw_both)
    if until is not None:
        rows = rows.where(F.col("ingestion_timestamp") < F.lit(until).cast("timestamp_ntz"))
    return _fact_attributes(latest_per_key(rows, ["id", "market", "latitude", "longitude"], FACT_SOURCE_ORDER))


def daily_fact_events(raw_both: DataFrame) -> DataFrame:
    """The fact source of a run at the end of every ingestion day, for listings with new rows on that day.

    A run's source is the latest sighting of all days so far, so it is a running
    maximum over the days' own latest sightings.
    """
    key = ["id", "market", "latitude", "longitude"]
    rows = _fact_source_rows(raw_both).withColumn("_day", F.to_date("ingestion_timestamp"))
    per_day = latest_per_key(rows, [*key, "_day"], FACT_SOURCE_ORDER)
    so_far = F.max(F.struct(*FACT_SOURCE_ORDER, F.struct(*FACT_SOURCE_COLUMNS).alias("_row"))).over(
        Window.partitionBy(*key).orderBy("_day"))
    latest = per_day.select(F.date_add("_day", 1).cast("timestamp_ntz").alias("event_time"), so_far.alias("_best"))
    return _fact_attributes(latest.select("event_time", "_best._row.*"), "event_time")


def map_fact_source(source: DataFrame, dims: DataFrame, all_versions: bool = False) -> DataFrame:
    """Attach the current dimension version of the same market, id and location (or NULL).

    Dimensions hold at most one current version per market, id and location,
    so the lookup never multiplies rows.  ``all_versions=True`` instead matches
    every version of either market on id and location, the sale version
    winning when both markets match; a listing then gets one row per matching
    version.
    """
    if not all_versions:
        cur = dims.where(F.col("is_current")).select(*DIM_KEY, "property_dim_id")
        return source.join(cur, list(DIM_KEY), "left")
    loc = ["id", "latitude", "longitude"]
    sale = dims.where(F.col("listing_type") == FOR_SALE).select(*loc, F.col("property_dim_id").alias("_sale_key"))
    rent = dims.where(F.col("listing_type") == RENT).select(*loc, F.col("property_dim_id").alias("_rent_key"))
    return (source.join(sale, loc, "left").join(rent, loc, "left")
            .withColumn("property_dim_id", F.coalesce("_sale_key", "_rent_key")).drop("_sale_key", "_rent_key"))


def empty_fact(spark: SparkSession) -> DataFrame:
    """A fact without rows, which Spark knows to be empty before it plans a merge, so that nothing is shuffled for it."""
    return spark.createDataFrame([], FACT_SCHEMA).limit(0)


def merge_fact(fact: DataFrame, mapped: DataFrame, now, null_safe: bool = True) -> DataFrame:
    """Insert new fact keys and update rows whose compared columns changed.

    Columns are compared null-safely, so a removal date appearing counts as a
    change; ``null_safe=False`` uses plain inequality, under which a change
    to or from NULL is not seen.
    """
    src = mapped.withColumn("fact_id", state_key(list(FACT_KEY))).withColumn("ingestion_timestamp", _ts(now))
    # Ids travel as bytes, half as long as their digits.
    side = lambda rows, name: rows.select(*[(F.unhex(c) if c == "fact_id" else F.col(c)).alias(f"{name}_{c}") for c in FACT_COLUMNS])
    s, t = side(src, "s"), side(fact, "t")
    j = t.join(s, F.col("t_fact_id") == F.col("s_fact_id"), "full_outer")
    changed = F.lit(False)
    for c in FACT_COMPARED:
        t, src = F.col(f"t_{c}"), F.col(f"s_{c}")
        changed = changed | (~t.eqNullSafe(src) if null_safe else F.coalesce(t != src, F.lit(False)))
    take_source = F.col("s_fact_id").isNotNull() & (F.col("t_fact_id").isNull() | changed)
    merged = j.select(*[F.when(take_source, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in FACT_COLUMNS])
    return merged.withColumn("fact_id", F.lower(F.hex("fact_id")))


def load_fact(spark: SparkSession, data_dir: str, out_dir: str | None = None, runs=TWO_RUNS) -> DataFrame:
    """Both dimensions, then the fact, for each run; returns the fact after the last run.

    Dimensions of all runs are computed in one pass per market and written;
    each run's fact merge looks up the versions that were current at that
    run's time.
    """
    out = out_dir or new_work_dir(spark, "listing_fact")
    sale_raw, rent_raw = _raw(spark, data_dir, FOR_SALE), _raw(spark, data_dir, RENT)
    both = combine_markets(sale_raw, rent_raw)
    for market, raw, name in ((FOR_SALE, sale_raw, "dim_sale"), (RENT, rent_raw, "dim_rent")):
        dimension_through_runs(raw, market, runs).write.mode("overwrite").parquet(f"{out}/{name}")
    dims = spark.read.parquet(f"{out}/dim_sale").unionByName(spark.read.parquet(f"{out}/dim_rent"))
    fact = empty_fact(spark)
    for until, now in runs:
        fact = merge_fact(fact, map_fact_source(fact_events(both, until), versions_valid_at(dims, now)), now)
    fact.write.mode("overwrite").parquet(f"{out}/fact")
    return spark.read.parquet(f"{out}/fact")


def load_listing_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing fact after two runs, each first updating both dimensions."""
    return load_fact(spark, data_dir)


def fact_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mapped fact source of one run over all rows, against the two-run dimensions."""
    sale_raw, rent_raw = _raw(spark, data_dir, FOR_SALE), _raw(spark, data_dir, RENT)
    dims = dimension_through_runs(sale_raw, FOR_SALE).unionByName(dimension_through_runs(rent_raw, RENT))
    mapped = map_fact_source(fact_events(combine_markets(sale_raw, rent_raw), None), dims)
    return mapped.select("id", "listing_type", "latitude", "longitude", "price", "days_on_market", "county_id",
                         "status", "last_seen_date", F.col("property_dim_id").isNotNull().alias("matched"),
                         "property_dim_id")


def fact_history_of(sale_raw: DataFrame, rent_raw: DataFrame) -> DataFrame:
    """Every fact row after one run at the end of each ingestion day, with the property version it names.

    A run can change a listing's fact rows only if that day brought new rows of the
    listing, so all runs are worked out together from those days.  The last event of
    a fact key is what its row holds, and the last event that differed from the one
    before is when the row was written.
    """
    dims = None
    for market, raw in ((FOR_SALE, sale_raw), (RENT, rent_raw)):
        versions = apply_versions(empty_dimension(raw.sparkSession), daily_events(raw, market))
        dims = versions if dims is None else dims.unionByName(versions)
    versions = dims.select(*DIM_KEY, "property_dim_id", F.col("effective_start_date").alias("version_start"),
                           F.col("effective_end_date").alias("version_end"), F.col("price").alias("version_price"),
                           F.col("is_current").alias("version_current"))
    events = daily_fact_events(combine_markets(sale_raw, rent_raw))
    v = versions.select(*[F.col(c).alias(f"_{c}") for c in DIM_KEY], *versions.columns[len(DIM_KEY):])
    valid = [F.col(c) == F.col(f"_{c}") for c in DIM_KEY]
    valid += [F.col("version_start") <= F.col("event_time"), F.col("event_time") < F.col("version_end")]
    mapped = events.join(v, valid, "left").drop(*[f"_{c}" for c in DIM_KEY])

    by_time = Window.partitionBy(*FACT_KEY).orderBy("event_time")
    compared = F.struct(*FACT_COMPARED)
    before = F.lag(compared).over(by_time)
    changed = mapped.withColumn("_written", F.when(before.isNull() | ~before.eqNullSafe(compared), F.col("event_time")))
    kept = ("status", "last_seen_date", "property_dim_id", "version_start", "version_end", "version_price",
            "version_current")
    rows = (changed.groupBy(*FACT_KEY)
            .agg(F.max("_written").alias("written_at"), F.max_by(F.struct(*kept), "event_time").alias("_last"))
            .select(*FACT_KEY, "written_at", "_last.*"))
    by_writing = Window.partitionBy(*DIM_KEY).orderBy("written_at")
    return rows.select(
        "listing_type", "id", "latitude", "longitude", "price", "days_on_market", "status", "last_seen_date", "written_at",
        F.lag("price").over(by_writing).alias("previous_price"),
        F.lag("days_on_market").over(by_writing).alias("previous_days_on_market"),
        "property_dim_id", "version_start", "version_end", "version_price", "version_current")


def fact_history_by_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fact rows of each listing over time, to audit changes of price and days on market."""
    return fact_history_of(_raw(spark, data_dir, FOR_SALE), _raw(spark, data_dir, RENT))

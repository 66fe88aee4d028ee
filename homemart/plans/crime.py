"""County crime mart and its reports.

The mart has one row per offense in the three target counties, built from
agency-year, incident, offense and offense-type extracts:

    incidents  ⋈ staged agencies (agency_id)   -- small side, broadcast after a size check
               ⋈ offenses        (incident_id) -- the one large-to-large join
               ⋈ offense types   (offense_code) -- small lookup
               ⋈ counties        (county_name)  -- small lookup

Joining the filtered agencies first shrinks incidents before the shuffle
join with offenses.  A hot agency or offense code does not skew a shuffle,
since those keys are only used against broadcast sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homemart.operators.checks import bounded_broadcast
from homemart.operators.joins import join_null_safe
from homemart.session import new_work_dir
from homemart.sources.tables import read_table

# The three target counties, in the order a multi-county text is resolved
# ('COLLIN, DALLAS' resolves to DALLAS).
TARGET_COUNTIES = ("DALLAS", "DENTON", "COLLIN")

STAGED_AGENCY_COLUMNS = [
    "yearly_agency_id", "agency_id", "data_year", "ori", "pub_agency_name", "agency_type_name",
    "county_name", "population", "publishable_flag",
]
MART_COLUMNS = [
    "incident_id", "year", "county_name", "offense_id", "offense_name", "offense_category_name",
    "county_id",
]


def stage_agencies_of(agencies: DataFrame) -> DataFrame:
    """Agencies in a target county (case-sensitive substring), county text reduced to one name."""
    c = F.col("county_name")
    resolved = None
    for name in TARGET_COUNTIES:
        resolved = F.when(c.contains(name), F.lit(name)) if resolved is None \
            else resolved.when(c.contains(name), F.lit(name))
    keep = None
    for name in TARGET_COUNTIES:
        keep = c.contains(name) if keep is None else keep | c.contains(name)
    return (agencies.where(keep).dropDuplicates(["yearly_agency_id"])
            .withColumn("county_name", resolved)
            .select(*STAGED_AGENCY_COLUMNS))


def stage_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agencies of the three target counties with one resolved county name each."""
    return stage_agencies_of(read_table(spark, data_dir, "crime_agencies"))


def crime_mart_of(staged: DataFrame, incidents: DataFrame, offenses: DataFrame,
                  offense_types: DataFrame, counties: DataFrame, distinct_agencies: bool = True) -> DataFrame:
    """One row per offense and county of the target counties.

    Incidents join the distinct (agency, county) pairs of staged agencies,
    ignoring the agency year; ``distinct_agencies=False`` joins every staged
    agency-year row instead, so an agency listed for several years repeats
    its offenses once per year.
    """
    if distinct_agencies:
        pairs = staged.select("agency_id", "county_name").distinct()
        once = ["incident_id", "offense_id", "county_name"]
    else:
        pairs = staged.select("agency_id", "county_name", "yearly_agency_id")
        once = ["incident_id", "offense_id", "county_name", "yearly_agency_id"]
    pairs = bounded_broadcast(pairs)
    # Only incidents of the staged agencies are shuffled to drop repeated ones.
    inc = (incidents.select("incident_id", "agency_id", F.col("data_year").alias("year")).join(pairs, "agency_id")
           .dropDuplicates(["incident_id", *once[2:]]))
    off = offenses.select("offense_id", "incident_id", "offense_code")
    types = bounded_broadcast(offense_types.select("offense_code", "offense_name", "offense_category_name"))
    cty = bounded_broadcast(counties.select("county_name", "county_id"))
    # Repeated offense rows are copies of one incident's offense, so they are
    # dropped after the join, where rows are already partitioned by incident:
    # offenses are shuffled once.
    return (inc.join(off, "incident_id")
            .dropDuplicates(once)
            .join(types, "offense_code")
            .join(cty, "county_name")
            .select(*MART_COLUMNS))


def _crime_inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "crime_incidents"), read_table(spark, data_dir, "crime_offenses"),
            read_table(spark, data_dir, "offense_types"), read_table(spark, data_dir, "counties"))


def crime_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart as a lazy DataFrame (not written)."""
    return crime_mart_of(stage_agencies(spark, data_dir), *_crime_inputs(spark, data_dir))


def mart_tests_of(staged: DataFrame, mart: DataFrame, incidents: DataFrame) -> DataFrame:
    """All data tests of the mart, each with its failure count (no early stop)."""
    def unique(df: DataFrame, col: str) -> DataFrame:
        return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
                .agg(F.count_if(F.col("_n") > 1).alias("failures")))

    def not_null(df: DataFrame, col: str) -> DataFrame:
        return df.agg(F.count_if(F.col(col).isNull()).alias("failures"))

    tests = [
        ("mart_incident_unique", unique(mart, "incident_id")),
        ("mart_incident_not_null", not_null(mart, "incident_id")),
        ("mart_offense_unique", unique(mart, "offense_id")),
        ("staged_county_not_null", not_null(staged, "county_name")),
        ("incidents_unique", unique(incidents, "incident_id")),
        ("incidents_not_null", not_null(incidents, "incident_id")),
    ]
    out = None
    for name, df in tests:
        row = df.select(F.lit(name).alias("test"), F.col("failures").cast("bigint").alias("failures"))
        out = row if out is None else out.unionByName(row)
    return out.withColumn("passed", F.col("failures") == 0)


def build_crime_mart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write staged agencies, staged incidents and the mart, then run the mart's tests.

    Returns the mart as read back from its written table.  The test results
    are written beside it under ``tests``.
    """
    out = out_dir or new_work_dir(spark, "crime_mart")
    incidents, offenses, types, counties = _crime_inputs(spark, data_dir)
    stage_agencies(spark, data_dir).write.mode("overwrite").parquet(f"{out}/stg_crime_agencies")
    incidents.dropDuplicates(["incident_id"]).write.mode("overwrite").parquet(f"{out}/stg_crime_incident")
    staged = spark.read.parquet(f"{out}/stg_crime_agencies")
    staged_incidents = spark.read.parquet(f"{out}/stg_crime_incident")
    crime_mart_of(staged, staged_incidents, offenses, types, counties) \
        .write.mode("overwrite").parquet(f"{out}/dim_crime")
    mart = spark.read.parquet(f"{out}/dim_crime")
    mart_tests_of(staged, mart, incidents).write.mode("overwrite").parquet(f"{out}/tests")
    return mart


def test_crime_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart's data tests: uniqueness and presence of ids and of the staged county."""
    staged = stage_agencies(spark, data_dir)
    incidents, offenses, types, counties = _crime_inputs(spark, data_dir)
    mart = crime_mart_of(staged, incidents, offenses, types, counties)
    return mart_tests_of(staged, mart, incidents)


def _dated_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return crime_mart(spark, data_dir).where(F.col("year").isNotNull())


def crime_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offenses and distinct incidents per county, category and year, against the year before."""
    keys = ["county_name", "offense_category_name"]
    yearly = (_dated_mart(spark, data_dir).groupBy(*keys, "year")
              .agg(F.count(F.lit(1)).alias("offenses"), F.count_distinct("incident_id").alias("incidents")))
    prev = yearly.select(*keys, (F.col("year") + 1).alias("year"), F.col("offenses").alias("prev_offenses"))
    return (join_null_safe(yearly, prev, [*keys, "year"], "left")
            .select(*keys, "year", "offenses", "incidents", "prev_offenses",
                    (F.col("offenses") - F.col("prev_offenses")).alias("offense_change")))


def _county_population(staged: DataFrame) -> DataFrame:
    return (staged.groupBy("county_name", F.col("data_year").alias("year"))
            .agg(F.sum("population").alias("population")))


def crime_rate_of(mart: DataFrame, staged: DataFrame) -> DataFrame:
    offenses = (mart.where(F.col("year").isNotNull()).groupBy("county_name", "year")
                .agg(F.count(F.lit(1)).alias("offenses")))
    pop = _county_population(staged)
    rate = F.when(F.col("population") != 0, F.col("offenses") * 100000.0 / F.col("population"))
    return (offenses.join(pop, ["county_name", "year"], "left")
            .select("county_name", "year", "offenses", "population", rate.alias("rate")))


def crime_rate_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offenses per 100,000 residents for each target county and year."""
    staged = stage_agencies(spark, data_dir)
    mart = crime_mart_of(staged, *_crime_inputs(spark, data_dir))
    return crime_rate_of(mart, staged)


def offense_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each offense category's share of all offenses per county and year, ranked."""
    counts = (_dated_mart(spark, data_dir).groupBy("county_name", "year", "offense_category_name")
              .agg(F.count(F.lit(1)).alias("offenses")))
    group = Window.partitionBy("county_name", "year")
    ranked = Window.partitionBy("county_name", "year").orderBy(F.desc("offenses"))
    return counts.select("county_name", "year", "offense_category_name", "offenses",
                         (F.col("offenses") / F.sum("offenses").over(group)).alias("share"),
                         F.dense_rank().over(ranked).alias("rank"))


def incidents_per_agency_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and offenses per agency and year, flagging agencies absent from the agency list."""
    incidents = read_table(spark, data_dir, "crime_incidents").dropDuplicates(["incident_id"])
    offenses = read_table(spark, data_dir, "crime_offenses").dropDuplicates(["offense_id"])
    agencies = read_table(spark, data_dir, "crime_agencies").dropDuplicates(["yearly_agency_id"])
    per_incident = offenses.groupBy("incident_id").agg(F.count(F.lit(1)).alias("_offenses"))
    per_agency = (incidents.join(per_incident, "incident_id", "left")
                  .groupBy("agency_id", "data_year")
                  .agg(F.count(F.lit(1)).alias("incidents"),
                       F.coalesce(F.sum("_offenses"), F.lit(0)).cast("bigint").alias("offenses")))
    names = bounded_broadcast(agencies.groupBy("agency_id", "data_year")
                              .agg(F.min("pub_agency_name").alias("agency_name")))
    known = bounded_broadcast(agencies.select("agency_id").distinct().withColumn("known", F.lit(True)))
    return (per_agency.join(names, ["agency_id", "data_year"], "left")
            .join(known, "agency_id", "left")
            .select("agency_id", "data_year", "incidents", "offenses", "agency_name",
                    F.coalesce(F.col("known"), F.lit(False)).alias("known")))


def repeated_incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents occupying more than one mart row, with their rows, offenses and counties."""
    return (crime_mart(spark, data_dir).groupBy("incident_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("offense_id").alias("offenses"),
                 F.count_distinct("county_name").alias("counties"))
            .where(F.col("rows") > 1))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign keys with no parent across the crime and finance tables."""
    from homemart.operators.checks import orphans

    t = {n: read_table(spark, data_dir, n) for n in
         ("crime_incidents", "crime_offenses", "offense_types", "crime_agencies", "counties",
          "fin_gdp", "fin_income", "fin_housing_cost")}
    relations = [
        ("crime_incidents", "agency_id", "crime_agencies", "agency_id"),
        ("crime_offenses", "incident_id", "crime_incidents", "incident_id"),
        ("crime_offenses", "offense_code", "offense_types", "offense_code"),
        ("fin_gdp", "county_id", "counties", "county_id"),
        ("fin_income", "county_id", "counties", "county_id"),
        ("fin_housing_cost", "county_id", "counties", "county_id"),
    ]
    out = None
    for child, col, parent, pcol in relations:
        o = orphans(t[child], col, t[parent], pcol).select(
            F.lit(f"{child}.{col}").alias("relation"), F.col("_k").cast("string").alias("key_value"), "rows")
        out = o if out is None else out.unionByName(o)
    return out

"""Explicit schemas of the stored tables and a typed reader.

Every table is read with its declared schema, never an inferred one, so a
drifting file fails loudly instead of changing column types downstream.
Tables are Parquet files named ``<table>.parquet`` inside a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw listing columns in stored order; sale and rent differ in the type of
# bathrooms and in the office website, which only rentals keep.
def _listing_fields(bathrooms: T.DataType, office_website: bool) -> list[tuple[str, T.DataType]]:
    fields = [
        ("id", _S), ("formatted_address", _S), ("address_line1", _S), ("address_line2", _S),
        ("city", _S), ("state", _S), ("zip_code", _S), ("county", _S),
        ("latitude", _D), ("longitude", _D), ("property_type", _S),
        ("bedrooms", _L), ("bathrooms", bathrooms), ("square_footage", _L), ("lot_size", _L),
        ("year_built", _L), ("hoa_fee", _D), ("status", _S), ("price", _D), ("listing_type", _S),
        ("listed_date", _TS), ("removed_date", _TS), ("created_date", _TS), ("last_seen_date", _TS),
        ("days_on_market", _L), ("mls_name", _S), ("mls_number", _S),
        ("listing_agent_name", _S), ("listing_agent_phone", _S), ("listing_agent_email", _S),
        ("listing_agent_website", _S),
        ("listing_office_name", _S), ("listing_office_phone", _S), ("listing_office_email", _S),
    ]
    if office_website:
        fields.append(("listing_office_website", _S))
    fields += [("history", _S), ("hash_value", _S), ("ingestion_timestamp", _TS)]
    return fields


SALE_LISTINGS = _schema(*_listing_fields(_L, office_website=False))
RENT_LISTINGS = _schema(*_listing_fields(_D, office_website=True))

LISTING_PAGES = _schema(
    ("page_id", _L), ("feed", _S), ("city", _S), ("page_offset", _L),
    ("http_status", _I), ("fetched_at", _TS), ("body", _S),
)

AUDIT_LOG = _schema(
    ("ingestion_id", _S), ("source", _S), ("ingestion_timestamp", _TS), ("record_count", _L),
    ("status", _S), ("error_message", _S), ("city", _S), ("feed", _S),
)

CRIME_AGENCIES = _schema(
    ("yearly_agency_id", _L), ("agency_id", _L), ("data_year", _I), ("ori", _S),
    ("pub_agency_name", _S), ("agency_type_name", _S), ("state_abbr", _S), ("county_name", _S),
    ("msa_name", _S), ("population", _L), ("covered_flag", _S), ("dormant_flag", _S),
    ("publishable_flag", _S), ("participated", _S), ("nibrs_start_date", _TS),
)

CRIME_INCIDENTS = _schema(
    ("incident_id", _L), ("agency_id", _L), ("data_year", _I), ("incident_date", _TS),
    ("incident_hour", _I), ("cleared_except_code", _S),
)

CRIME_OFFENSES = _schema(
    ("offense_id", _L), ("incident_id", _L), ("offense_code", _S), ("attempt_complete_flag", _S),
    ("location_id", _I), ("num_premises_entered", _I),
)

OFFENSE_TYPES = _schema(
    ("offense_code", _S), ("offense_name", _S), ("offense_category_name", _S),
    ("crime_against", _S), ("offense_group", _S),
)

COUNTIES = _schema(("county_id", _I), ("county_name", _S), ("state_abbr", _S))

_MONEY = T.DecimalType(18, 2)
FIN_GDP = _schema(("county_id", _I), ("county_name", _S), ("year", _I), ("gdp", _MONEY))
FIN_INCOME = _schema(("county_id", _I), ("county_name", _S), ("year", _I), ("household_income", _MONEY))
FIN_HOUSING_COST = _schema(("county_id", _I), ("county_name", _S), ("year", _I), ("monthly_cost", _MONEY))

SCHEMAS: dict[str, T.StructType] = {
    "sale_listings": SALE_LISTINGS,
    "rent_listings": RENT_LISTINGS,
    "listing_pages": LISTING_PAGES,
    "audit_log": AUDIT_LOG,
    "crime_agencies": CRIME_AGENCIES,
    "crime_incidents": CRIME_INCIDENTS,
    "crime_offenses": CRIME_OFFENSES,
    "offense_types": OFFENSE_TYPES,
    "counties": COUNTIES,
    "fin_gdp": FIN_GDP,
    "fin_income": FIN_INCOME,
    "fin_housing_cost": FIN_HOUSING_COST,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema; a column that its files lack is an error."""
    path = table_path(data_dir, name)
    lacking = set(SCHEMAS[name].names) - set(spark.read.parquet(path).columns)
    if lacking:
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(lacking))}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


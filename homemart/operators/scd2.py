"""Type-2 slowly changing dimension merges.

A dimension row is one version of a key, valid from ``effective_start_date``
(inclusive) to ``effective_end_date`` (exclusive); the open version ends at
9999-12-31 23:59:59 and is current.  A merge at time ``now`` compares each
source row with the current version of its key on the tracked attributes:
a difference closes the current version at ``now`` and opens a new one from
the source row; an unseen key opens its first version; otherwise nothing
changes.  Rows not touched stay as they are, and no key is ever closed
without a successor.

``apply_versions`` performs any number of such merges in one pass.  Its
input holds, per key, the source row of each merge time at which the key
had new data, in time order.  The current versions and those events are
unioned and ordered per key with a window: an event opens a version when
its tracked attributes differ from its predecessor's, and every version
ends where the next one starts.  The result is exactly what applying the
merges one after another would give, at the cost of one shuffle by key
instead of one full table rewrite per merge time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END_OF_TIME = dt.datetime(9999, 12, 31, 23, 59, 59)

DIM_COLUMNS = [
    "property_dim_id", "id", "listing_type", "formatted_address", "address_line1", "address_line2",
    "city", "state", "zip_code", "county", "latitude", "longitude", "property_type", "bedrooms",
    "bathrooms", "square_footage", "lot_size", "year_built", "price", "effective_start_date",
    "effective_end_date", "is_current",
]
DIM_SCHEMA = (
    "property_dim_id string, id string, listing_type string, formatted_address string, "
    "address_line1 string, address_line2 string, city string, state string, zip_code string, "
    "county string, latitude double, longitude double, property_type string, bedrooms bigint, "
    "bathrooms double, square_footage bigint, lot_size bigint, year_built bigint, price double, "
    "effective_start_date timestamp_ntz, effective_end_date timestamp_ntz, is_current boolean"
)
DIM_KEY = ("listing_type", "id", "latitude", "longitude")
TRACKED = ("property_type", "bedrooms", "bathrooms", "square_footage", "lot_size", "year_built", "price")


def state_key(columns: Sequence[str]) -> Column:
    """64-hex SHA-256 of the named columns, encoded so that different values never collide.

    The columns are rendered as one JSON object (strings quoted and escaped,
    NULL fields omitted), so (1, 12) and (11, 2) in neighbouring fields give
    different texts.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def empty_dimension(spark) -> DataFrame:
    return spark.createDataFrame([], DIM_SCHEMA)


def apply_versions(dim: DataFrame, events: DataFrame, event_time: str = "event_time",
                   key: Sequence[str] = DIM_KEY, tracked: Sequence[str] = TRACKED,
                   defer_insert: bool = False) -> DataFrame:
    """Apply merges at every ``event_time`` of ``events`` to ``dim`` and return the new dimension.

    ``events`` has the dimension's attribute columns (without id, dates and
    flag) plus ``event_time``: at most one row per key and time, no time
    earlier than the key's current version start.

    ``defer_insert=True``, for events of a single time, only closes a changed
    version; its successor opens with the next merge, and the key has no current
    version until then.
    """
    attrs = [c for c in DIM_COLUMNS if c not in ("property_dim_id", "effective_start_date",
                                                 "effective_end_date", "is_current")]
    history = dim.where(~F.col("is_current"))
    current = dim.where(F.col("is_current")).select(
        *attrs, "property_dim_id", F.col("effective_start_date").alias("_t"), F.lit(True).alias("_was_current"))
    incoming = events.select(
        *attrs, F.lit(None).cast("string").alias("property_dim_id"), F.col(event_time).alias("_t"),
        F.lit(False).alias("_was_current"))
    both = current.unionByName(incoming)
    # A run repeated with the same time meets the version it opened; that one comes first.
    order = Window.partitionBy(*key).orderBy("_t", F.desc("_was_current"))
    tracked_now = F.struct(*[F.col(c) for c in tracked])
    prev = F.lag(tracked_now).over(order)
    opens = F.col("_was_current") | prev.isNull() | ~prev.eqNullSafe(tracked_now)
    kept = both.withColumn("_opens", opens).where(F.col("_opens"))
    nxt = F.lead("_t").over(order)
    versions = kept.withColumn("_next", nxt)
    if defer_insert:
        versions = (versions.withColumn("_follows", F.lag("_t").over(order).isNotNull())
                    .where(F.col("_was_current") | ~F.col("_follows")))
    new_id = state_key(["listing_type", "id", "latitude", "longitude", *tracked, "_t"])
    out = versions.select(
        F.coalesce(F.col("property_dim_id"), new_id).alias("property_dim_id"), *attrs,
        F.col("_t").alias("effective_start_date"),
        F.coalesce(F.col("_next"), F.lit(END_OF_TIME).cast("timestamp_ntz")).alias("effective_end_date"),
        F.col("_next").isNull().alias("is_current"))
    return history.select(*DIM_COLUMNS).unionByName(out.select(*DIM_COLUMNS))

"""One id per home for listings that come without common ids and with misspelled addresses.

Candidates are found by keys that misspelling and a shifted location leave alone: the numbers in
the address, and the neighbourhood together with size and year of building.  Inside a key,
records are sorted by address and compared with the next few only, so a key shared by very many
records costs no more per record than others.  How much each agreement tells is learned from
all candidate pairs (``homemart.operators.matching``).  Records linked directly or through
others are one home.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homemart.operators.components import connected_components
from homemart.operators.matching import UNKNOWN, match_probability
from homemart.session import written

COMPARED = ("address", "latitude", "longitude", "property_type", "bedrooms", "square_footage", "year_built")
CELL_DEGREES = 0.004  # about 400 metres; two grids a half cell apart hold any two close places together
METRES_PER_DEGREE = 111_320
# Comparisons and their numbers of levels.
LEVELS = {"text_level": 4, "place_level": 4, "size_level": 3, "year_level": 2, "rooms_level": 2, "type_level": 2}


def _numbers(address: Column) -> Column:
    """House number, unit and ZIP code: all numbers of an address in order."""
    return F.array_join(F.regexp_extract_all(address, F.lit("([0-9]+)")), " ")


def _known(value: Column) -> Column:
    """A measure that is there: neither null nor the 0 that stands for a missing one."""
    return F.when(value != 0, value)


def _compared(a: Column, b: Column, level: Column) -> Column:
    return F.when(a.isNull() | b.isNull(), UNKNOWN).otherwise(level)


def _candidates(records: DataFrame, neighbours: int) -> DataFrame:
    """Pairs of records (x, y) that share a key and stand close to each other in the order of their addresses.

    A pair comes once for every key that brings it together, with all compared columns, so it needs no join.
    """
    lat, lon = _known(F.col("latitude")), _known(F.col("longitude"))
    grids = [F.xxhash64(F.lit(f"place {i}{j}"), F.floor(lat / CELL_DEGREES + i / 2), F.floor(lon / CELL_DEGREES + j / 2),
                        F.concat_ws("/", "square_footage", "year_built")) for i in (0, 1) for j in (0, 1)]
    located = lat.isNotNull() & lon.isNotNull() & _known(F.col("square_footage")).isNotNull()
    keys = F.array(F.when(F.col("numbers").contains(" "), F.xxhash64("numbers")), *[F.when(located, g) for g in grids])
    # Text and record come first, as the order of whole structs is that of their first fields.
    compared = F.struct(F.upper("address").alias("text"), "record", "numbers", *COMPARED[1:])
    keyed = records.select(compared.alias("x"), F.array_compact(keys).alias("keys")).select("x", F.explode("keys").alias("key"))
    following = Window.partitionBy("key").orderBy("x").rowsBetween(1, neighbours)
    found = keyed.select("x", F.collect_list("x").over(following).alias("next")).select("x", F.explode("next").alias("y"))
    ordered = F.col("x.record") < F.col("y.record")
    return found.select(F.when(ordered, F.col("x")).otherwise(F.col("y")).alias("x"), F.when(ordered, F.col("y")).otherwise(F.col("x")).alias("y"))


def _levels(pairs: DataFrame) -> DataFrame:
    """How well the records of each pair (x, y) agree; pairs with different numbers are left out."""
    a, b = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    metres = METRES_PER_DEGREE * F.sqrt(F.pow(a("latitude") - b("latitude"), 2)
                                        + F.pow((a("longitude") - b("longitude")) * F.cos(F.radians(a("latitude"))), 2))
    place = lambda side: _known(side("latitude")) + _known(side("longitude"))
    area = lambda side: _known(side("square_footage"))
    equal = lambda c: _compared(_known(a(c)), _known(b(c)), (a(c) != b(c)).cast("int"))
    step = lambda value, *limits: sum((F.when(value > limit, 1).otherwise(0) for limit in limits), F.lit(0))
    # Counting typos takes longest, so it is done once a pair and ends at the last limit, beyond which it gives -1.
    measured = (pairs.where(F.coalesce(a("numbers") == b("numbers"), F.lit(True)))
                .select("x", "y", F.levenshtein(a("text"), b("text"), 7).alias("typos"), metres.alias("metres")))
    return measured.select(
        a("record").alias("a"), b("record").alias("b"),
        F.when(F.col("typos").isNull(), UNKNOWN).when(F.col("typos") < 0, 3).otherwise(step(F.col("typos"), 0, 3)).alias("text_level"),
        _compared(place(a), place(b), step(F.col("metres"), 60, 120, 1000)).alias("place_level"),
        _compared(area(a), area(b), step(F.abs(area(a) - area(b)) / area(a), 0, 0.05)).alias("size_level"),
        equal("year_built").alias("year_level"), equal("bedrooms").alias("rooms_level"),
        _compared(a("property_type"), b("property_type"), (a("property_type") != b("property_type")).cast("int")).alias("type_level"))


def _each_once(compared: DataFrame) -> DataFrame:
    """The compared pairs without repeats.

    Only pairs that share a neighbourhood key, and with it size and year, can be found by several keys.
    """
    repeatable = (F.col("size_level") == 0) & (F.col("year_level") <= 0)
    return compared.where(~repeatable).unionByName(compared.where(repeatable).distinct())


def link_homes(listings: DataFrame, certainty: float = 0.9, neighbours: int = 20) -> DataFrame:
    """Add ``home_id``, equal for listings judged to be of one home.

    ``listings`` holds the columns in COMPARED and any others.  A pair is linked if its match
    probability is at least ``certainty``.  Addresses with different numbers (house, unit or ZIP code)
    are never the same home.  Listings that agree in all compared columns are one record from the
    start; those without any address and location stay alone.
    """
    record = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\x00")) for c in COMPARED])
    marked = written(listings.withColumn("record", record), "homes")
    records = marked.groupBy("record").agg(*[F.first(c).alias(c) for c in COMPARED]).withColumn("numbers", _numbers(F.col("address")))
    compared = written(_levels(_candidates(records, neighbours)), "home-pairs")
    links = compared.where(match_probability(_each_once(compared), list(LEVELS), list(LEVELS.values())) >= certainty)
    homes = connected_components(links.select("a", "b"))
    return (marked.join(homes, F.col("record") == F.col("node"), "left")
            .withColumn("home_id", F.lower(F.hex(F.coalesce("component", "record")))).drop("node", "component", "record"))

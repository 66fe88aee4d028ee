"""County groups: the three metro counties the listings are reported by.

A listing's free-text county is upper-cased (not trimmed) and matched
exactly against the accepted spellings of each group.  Anything else,
including NULL, falls into the catch-all group 4.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted county spellings per group: (group id, group name, spellings).
COUNTY_GROUPS: tuple[tuple[int, str, tuple[str, ...]], ...] = (
    (1, "DALLAS", ("DALLAS", "DALLAS COUNTY", "TARRANT COUNTY", "KAUFMAN COUNTY", "ELLIS COUNTY")),
    (2, "DENTON", ("DENTON", "DENTON COUNTY", "COOKE COUNTY", "GRAYSON COUNTY")),
    (3, "COLLIN", ("COLLIN", "COLLIN COUNTY", "ROCKWALL COUNTY", "HUNT COUNTY")),
)
OTHER_COUNTY_ID = 4
OTHER_COUNTY_NAME = "OTHER"


def county_id(county: Column, groups=COUNTY_GROUPS) -> Column:
    """Group id 1-3 for an accepted spelling, otherwise 4 (NULL included)."""
    up = F.upper(county)
    expr = None
    for gid, _, spellings in groups:
        cond = up.isin(*spellings)
        expr = F.when(cond, F.lit(gid)) if expr is None else expr.when(cond, F.lit(gid))
    return expr.otherwise(F.lit(OTHER_COUNTY_ID)).cast("int")


def county_name(county: Column, groups=COUNTY_GROUPS) -> Column:
    """Group name for an accepted spelling, otherwise NULL."""
    up = F.upper(county)
    expr = None
    for _, name, spellings in groups:
        cond = up.isin(*spellings)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def group_name_of_id(gid: Column, groups=COUNTY_GROUPS) -> Column:
    expr = None
    for g, name, _ in groups:
        expr = F.when(gid == g, F.lit(name)) if expr is None else expr.when(gid == g, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))

"""Keep the latest row per key.

Implemented as a grouped ``max`` over a struct whose leading fields are the
ordering columns and whose last field is the whole row.  Unlike a
``row_number`` window, ``max`` combines map-side, so a key holding a third
of all rows is reduced inside each input partition before the shuffle, and
the full row as final tie-breaker makes the choice deterministic.

Struct ordering puts NULL below any value, so a NULL ordering column loses
to a dated one (NULLs last when taking the latest).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the greatest by ``order`` (descending, NULLs last)."""
    cols = df.columns
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    places = {c: f"_best._o{i}" for i, c in enumerate(order) if isinstance(c, str)}
    # Text keys are equal in all rows of a group, and order columns are there already: neither is carried twice.
    places |= {c: f"`{c}`" for c, kind in df.dtypes if c in keys and kind == "string"}
    rest = [c for c in cols if c not in places]
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)], *[F.struct(*rest).alias("_row")] * bool(rest))
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(places.get(c, f"_best._row.{c}")).alias(c) for c in cols])

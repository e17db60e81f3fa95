"""Small column helpers shared by every operator."""

from __future__ import annotations

import weakref
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Values that mean "no real name" in captured listings; compared lower-cased.
JUNK_WORDS = ("", "unknown", "n/a", "na", "none", "null", "-", "—", "not available", "unnamed")
NONEMPTY_JUNK_WORDS = tuple(w for w in JUNK_WORDS if w)

# Upper bound on rows of a dimension table that may be read to the driver
# to become literals in expressions (gazetteer, registry, profiles).
MAX_DIMENSION_ROWS = 20_000


def round_half_up(col: Column, places: int) -> Column:
    """Round halves away from the floor, computed in doubles: floor(x*10^p + 0.5)/10^p."""
    scale = float(10 ** places)
    return F.floor(col * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row.

    An expression is otherwise computed again wherever ``use`` names it, and
    inside a lambda function for every element.
    """
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def zero_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(0.0))


class DimensionTooLarge(ValueError):
    """A table has too many rows to be read to the driver."""


_COLLECTED: "weakref.WeakKeyDictionary[DataFrame, dict]" = weakref.WeakKeyDictionary()


def dimension_rows(df: DataFrame, *columns: str, max_rows: int = MAX_DIMENSION_ROWS) -> list[Row]:
    """Size-checked rows of a dimension DataFrame, collected once per DataFrame object.

    Several operators of one job read the same gazetteer or registry; the
    rows are kept for as long as the DataFrame object lives, so the tiny
    table is read once rather than once per operator.
    """
    per_df = _COLLECTED.setdefault(df, {})
    if columns not in per_df:
        per_df[columns] = collect_small(df.select(*columns), max_rows)
    return per_df[columns]


def collect_small(df: DataFrame, max_rows: int = MAX_DIMENSION_ROWS) -> list[Row]:
    """Collect a dimension table, refusing if it holds more than ``max_rows`` rows.

    Dimensions (gazetteer, registry, profiles) are fixed in size; the check
    keeps a mis-wired fact table from ever reaching the driver.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise DimensionTooLarge(f"dimension has more than {max_rows} rows; refusing to collect it")
    return rows


def is_junk(col: Column) -> Column:
    """Value, trimmed of any white space and lower-cased, is a junk word; NULL counts as ''."""
    trimmed = F.regexp_replace(F.coalesce(col, F.lit("")), r"(?U)^\s+|\s+$", "")
    return F.lower(trimmed).isin(*JUNK_WORDS)


def non_empty(col: Column) -> Column:
    return col.isNotNull() & (col != F.lit(""))

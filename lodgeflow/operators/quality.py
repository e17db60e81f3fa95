"""Gates, filters, conformance and validation of offer rows.

``quality_filter`` is the read-side gate every analytic starts from;
``drop_junk`` is the stricter write-side gate applied before rows are
stored.  ``validate_offers`` annotates and never rejects.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.common import (
    NONEMPTY_JUNK_WORDS, computed_once, dimension_rows, is_junk,
)
from lodgeflow.functions.places import Gazetteer, is_large, names_of_city, strip_ws
from lodgeflow.sources.offers_store import json_members

STATISTICS_RECORD_TYPES = ("tourist_arrival", "monthly_report", "generic", "revenue")
DEFAULT_COUNTRY = "Ceylara"


class Registry:
    """Sources and their kinds, read once from the registry dimension."""

    def __init__(self, registry: DataFrame):
        rows = dimension_rows(registry, "source", "kind", "base_url", "page_size", "page_param", "url_template")
        self.rows = rows
        self.kind = {r["source"]: r["kind"] for r in rows}
        self.base_url = {r["source"]: r["base_url"] for r in rows}

    def sources(self, *kinds: str) -> list[str]:
        return sorted(s for s, k in self.kind.items() if not kinds or k in kinds)

    def kind_of(self, source: Column) -> Column:
        if not self.kind:
            return F.lit(None).cast("string")
        m = F.create_map(*[x for s, k in sorted(self.kind.items()) for x in (F.lit(s), F.lit(k))])
        return F.try_element_at(m, source)

    def base_url_of(self, source: Column) -> Column:
        if not self.base_url:
            return F.lit(None).cast("string")
        m = F.create_map(*[x for s, u in sorted(self.base_url.items()) for x in (F.lit(s), F.lit(u))])
        return F.try_element_at(m, source)


# ---------------------------------------------------------------------------------
# Read-side gate and filters
# ---------------------------------------------------------------------------------

def quality_predicate(registry: Registry) -> Column:
    """True for rows the analytics may use.

    Drops junk names and cities (lower-cased, not trimmed), an empty city,
    the 'unknown' source and catalogue sources; a NULL name, city or source
    also drops the row.  An empty name passes.
    """
    unusable = ["unknown"] + registry.sources("catalogue")
    name, city, source = F.col("hotel_name"), F.col("city"), F.col("source")
    return (
        name.isNotNull() & city.isNotNull() & source.isNotNull()
        & ~F.lower(name).isin(*NONEMPTY_JUNK_WORDS)
        & ~F.lower(city).isin(*NONEMPTY_JUNK_WORDS)
        & (city != F.lit(""))
        & ~source.isin(*unusable)
    )


def quality_filter(offers: DataFrame, registry: DataFrame) -> DataFrame:
    """Read-side gate used by all analytics."""
    return offers.filter(quality_predicate(Registry(registry)))


def city_predicate(city: str | None, gazetteer: Gazetteer) -> Column | None:
    """Case-blind match on a city and all its aliases; None when no city is given."""
    if not city:
        return None
    return F.lower(F.col("city")).isin(*gazetteer.variants(city))


def filter_city(offers: DataFrame, gazetteer: DataFrame, city: str | None) -> DataFrame:
    """Keep offers whose city is ``city`` or any alias of it, ignoring case (not trimmed)."""
    if city and is_large(gazetteer):
        return offers.join(names_of_city(gazetteer, city), F.lower(offers["city"]) == F.col("name"), "left_semi")
    pred = city_predicate(city, Gazetteer(gazetteer))
    return offers if pred is None else offers.filter(pred)


def analytic_base(offers: DataFrame, gazetteer: DataFrame, registry: DataFrame,
                  city: str | None) -> DataFrame:
    """The rows every dashboard question starts from: quality gate, then city filter."""
    pred = quality_predicate(Registry(registry))
    city_pred = city_predicate(city, Gazetteer(gazetteer))
    if city_pred is not None:
        pred = pred & city_pred
    return offers.filter(pred)


def filter_offers(offers: DataFrame, source: str | None = None, city: str | None = None,
                  checkin_date: dt.date | str | None = None, month: int | None = None,
                  year: int | None = None) -> DataFrame:
    """Optional equality filters as the browse endpoints apply them.

    Source is exact; city is case-blind with no aliases; month works
    without a year.  Unset, empty or 0 parameters filter nothing.  When a
    year is given the filter is also stated as a date range so it reaches
    the Parquet scan.
    """
    preds: list[Column] = []
    if source:
        preds.append(F.col("source") == F.lit(source))
    if city:
        preds.append(F.lower(F.col("city")) == F.lit(city.lower()))
    if checkin_date:
        preds.append(F.col("checkin_date") == F.lit(checkin_date).cast("date"))
    if year:
        preds.append(F.col("checkin_date") >= F.lit(dt.date(int(year), 1, 1)))
        preds.append(F.col("checkin_date") < F.lit(dt.date(int(year) + 1, 1, 1)))
    if month:
        preds.append(F.month("checkin_date") == F.lit(int(month)))
    out = offers
    for p in preds:
        out = out.filter(p)
    return out


def year_range(col: str, year: int) -> Column:
    """``col`` falls in ``year``, written as a range the Parquet reader can push down."""
    return (F.col(col) >= F.lit(dt.date(year, 1, 1))) & (F.col(col) < F.lit(dt.date(year + 1, 1, 1)))


# ---------------------------------------------------------------------------------
# Write-side gate
# ---------------------------------------------------------------------------------

def junk_reason(registry: Registry, record_type: str | Column = "record_type",
                location_verified: str | Column = "location_verified") -> Column:
    """First write-side rule a row breaks, or NULL when it may be stored.

    Values are compared trimmed and lower-cased, NULL as ''.  The record
    type and verified flag may be read from other columns (for example
    values promoted out of raw_data).
    """
    src = F.lower(strip_ws(F.coalesce(F.col("source"), F.lit(""))))
    kind = registry.kind_of(src)
    rtype = F.lower(strip_ws(F.coalesce(record_type, F.lit(""))))
    return (
        F.when(kind.isNull() | (kind == F.lit("catalogue")), F.lit("source"))
        .when(is_junk(F.col("hotel_name")), F.lit("name"))
        .when(is_junk(F.col("city")), F.lit("city"))
        .when((kind == F.lit("government")) & rtype.isin(*STATISTICS_RECORD_TYPES), F.lit("statistics"))
        .when((kind == F.lit("travel")) & ~F.coalesce(location_verified, F.lit(False)),
              F.lit("unverified"))
    )


def tag_junk(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``junk_reason`` (NULL for rows that pass the write-side gate)."""
    return df.withColumn("junk_reason", junk_reason(Registry(registry)))


def drop_junk(df: DataFrame, gazetteer: DataFrame, registry: DataFrame) -> DataFrame:
    """Write-side gate: drop junk rows and normalise the city of the rest."""
    gaz = Gazetteer(gazetteer)
    return (
        df.filter(junk_reason(Registry(registry)).isNull())
        .withColumn("city", gaz.normalize(F.col("city")))
    )


def junk_counts(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows dropped per write-side rule (one row per rule that dropped something)."""
    return (
        tag_junk(df, registry).filter(F.col("junk_reason").isNotNull())
        .groupBy("junk_reason").agg(F.count(F.lit(1)).alias("dropped"))
    )


# ---------------------------------------------------------------------------------
# Conformance
# ---------------------------------------------------------------------------------

# Currency spellings seen in captured data and the ISO code each one means.
CURRENCY_ALIASES = {"$": "USD", "US$": "USD", "RS": "LKR", "RS.": "LKR", "₨": "LKR", "€": "EUR", "£": "GBP"}


def normalize_currency(col: Column) -> Column:
    """Trim and upper-case; map symbols to ISO codes; NULL or '' becomes USD."""
    up = F.upper(strip_ws(col))
    m = F.create_map(*[x for k, v in CURRENCY_ALIASES.items() for x in (F.lit(k), F.lit(v))])
    return (
        F.when(col.isNull() | (up == F.lit("")), F.lit("USD"))
        .otherwise(F.coalesce(F.try_element_at(m, up), up))
    )


def conformed_columns(gaz: Gazetteer) -> dict[str, Column]:
    """The canonical typed offer columns, defaults filled, as expressions over a raw offer row."""
    c = F.col
    checkin = F.coalesce(c("checkin_date"), F.to_date(c("scraped_at")))
    return {
        "hotel_name": strip_ws(c("hotel_name")),
        "source": F.lower(strip_ws(c("source"))),
        "city": gaz.normalize(c("city")),
        "country": F.coalesce(c("country"), F.lit(DEFAULT_COUNTRY)),
        "checkin_date": checkin,
        "checkout_date": F.coalesce(c("checkout_date"), checkin),
        "nightly_rate": F.coalesce(c("nightly_rate"), F.lit(0.0)),
        "currency": normalize_currency(c("currency")),
        "available_rooms": F.coalesce(c("available_rooms"), F.lit(0)),
        "occupancy_pct": F.coalesce(c("occupancy_pct"), F.lit(0.0)),
        "room_type": F.coalesce(c("room_type"), F.lit("")),
        "guest_score": F.coalesce(c("guest_score"), F.lit(0.0)),
        "review_count": F.coalesce(c("review_count"), F.lit(0).cast("bigint")),
        "url": F.coalesce(c("url"), F.lit("")),
        "address": F.coalesce(c("address"), F.lit("")),
    }


def conform_offers(offers: DataFrame, gazetteer: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bring stored offers to the canonical typed shape with defaults filled; columns to keep are passed on as they are."""
    cols = conformed_columns(Gazetteer(gazetteer))
    return offers.select("id", *[e.alias(n) for n, e in cols.items()], *keep, merged_raw_data().alias("raw_data"))


PROMOTED_KEYS = ("search_city", "record_type", "location_verified")


def merged_raw_data() -> Column:
    """JSON object of raw_data's keys plus the promoted columns that are set (columns win).

    raw_data that is NULL or not a JSON object contributes nothing; an empty
    result is NULL.  Values keep their JSON types.  Rows without raw_data
    take a fast path: the promoted columns written as one JSON object.
    """
    promoted_json = F.to_json(F.struct(*[F.col(k) for k in PROMOTED_KEYS]))
    any_promoted = F.lit(False)
    for k in PROMOTED_KEYS:
        any_promoted = any_promoted | F.col(k).isNotNull()
    empty = F.create_map().cast("map<string,variant>")
    raw = json_members(F.col("raw_data"))
    promoted = F.when(any_promoted, F.from_json(promoted_json, "map<string,variant>")).otherwise(empty)
    merged = computed_once(promoted, lambda wins: F.map_concat(F.map_filter(raw, lambda k, v: ~F.array_contains(F.map_keys(wins), k)), wins))
    return (F.when(F.col("raw_data").isNull(), F.when(any_promoted, promoted_json))
            .otherwise(computed_once(merged, lambda m: F.when(F.size(m) > 0, F.to_json(m)))))


def validate_offers(offers: DataFrame, registry: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Annotate every offer with the constraints it breaks; nothing is dropped."""
    errors = validation_errors(Registry(registry), as_of)
    return offers.select(F.col("id"), errors.alias("errors")).withColumn("is_valid", F.size("errors") == 0)


def validation_errors(reg: Registry, as_of: dt.date | str) -> Column:
    """Codes of the record constraints a row breaks, in a fixed order."""
    c = F.col
    as_of_d = F.lit(as_of).cast("date")
    name_norm = F.trim(F.regexp_replace(c("hotel_name"), r"(?U)\s+", " "))
    checks = [
        ("name", c("hotel_name").isNull() | (F.char_length(name_norm) < 1) | (F.char_length(name_norm) > 500)),
        ("source", c("source").isNull() | ~F.lower(c("source")).isin(*reg.sources())),
        ("city", c("city").isNull() | (strip_ws(c("city")) == "")),
        ("country", F.coalesce(F.char_length(c("country")) > 200, F.lit(False))),
        ("checkin", c("checkin_date").isNull()
         | (c("checkin_date") < F.date_sub(as_of_d, 365))
         | (c("checkin_date") > F.date_add(as_of_d, 730))),
        ("checkout", F.coalesce(c("checkout_date").isNotNull()
                                & ~F.coalesce(c("checkout_date") > c("checkin_date"), F.lit(False)), F.lit(False))),
        ("rate", c("nightly_rate").isNull() | (c("nightly_rate") < 0)),
        ("currency", F.coalesce((F.char_length(c("currency")) < 1) | (F.char_length(c("currency")) > 10),
                                F.lit(False))),
        ("rooms", F.coalesce(c("available_rooms") < 0, F.lit(False))),
        ("occupancy", F.coalesce((c("occupancy_pct") < 0) | (c("occupancy_pct") > 100), F.lit(False))),
        ("room_type", F.coalesce(F.char_length(c("room_type")) > 200, F.lit(False))),
        ("score", F.coalesce((c("guest_score") < 0) | (c("guest_score") > 10), F.lit(False))),
        ("reviews", F.coalesce(c("review_count") < 0, F.lit(False))),
        ("url", F.coalesce(F.char_length(c("url")) > 2000, F.lit(False))),
        ("address", F.coalesce(F.char_length(c("address")) > 500, F.lit(False))),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]))


VALIDATION_CODES = ("name", "source", "city", "country", "checkin", "checkout", "rate", "currency",
                    "rooms", "occupancy", "room_type", "score", "reviews", "url", "address")


def validation_report(offers: DataFrame, registry: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Accepted and rejected counts and failures per rule, by trimmed lower-cased source.

    Errors are computed and counted in the same pass: one partial and one
    final aggregate keyed by source, then the wide counts are turned into
    (source, measure, value) rows.
    """
    errors = validation_errors(Registry(registry), as_of)
    rows = offers.select(F.lower(strip_ws(F.col("source"))).alias("source"), errors.alias("errors"))
    valid = F.size("errors") == 0
    measures = ["accepted", "rejected", *VALIDATION_CODES]
    aggs = [F.count_if(valid).alias("m_accepted"), F.count_if(~valid).alias("m_rejected")]
    aggs += [F.count_if(F.array_contains("errors", code)).alias(f"m_{code}") for code in VALIDATION_CODES]
    per_source = rows.groupBy("source").agg(*aggs)
    long = per_source.select("source", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"m_{m}").alias("value")) for m in measures])))
    return long.filter(F.col("value") != 0)


def precheck_offers(offers: DataFrame, registry: DataFrame) -> DataFrame:
    """First failure per row on untyped input, or none."""
    reg = Registry(registry)
    c = F.col

    def missing(name: str) -> Column:
        return c(name).isNull() | (c(name).cast("string") == F.lit(""))

    reason = (
        F.when(missing("hotel_name"), F.lit("missing hotel_name"))
        .when(missing("source"), F.lit("missing source"))
        .when(missing("city"), F.lit("missing city"))
        .when(missing("checkin_date"), F.lit("missing checkin_date"))
        .when(missing("checkout_date"), F.lit("missing checkout_date"))
        .when(~F.lower(c("source")).isin(*reg.sources()), F.lit("invalid source"))
        .when(junk_reason(reg).isNotNull(), F.lit("junk"))
        .when(c("nightly_rate") < 0, F.lit("negative rate"))
    )
    return offers.select(c("id"), reason.isNull().alias("is_valid"), reason.alias("reason"))



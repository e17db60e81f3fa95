"""Declared schemas of the input tables and a loader that applies them.

Tables are never schema-inferred: each is read from Parquet and projected
onto its declared schema, so a missing column becomes NULL and a column of
a compatible type is cast once at the scan.  Catalyst prunes the columns a
query does not use, so declaring the whole schema costs nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
DATE, TS = T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


OFFERS = _schema(
    ("id", L), ("hotel_name", S), ("source", S), ("city", S), ("country", S),
    ("checkin_date", DATE), ("checkout_date", DATE), ("nightly_rate", D), ("currency", S),
    ("available_rooms", I), ("occupancy_pct", D), ("room_type", S), ("guest_score", D),
    ("review_count", L), ("scraped_at", TS), ("url", S), ("address", S), ("search_city", S),
    ("record_type", S), ("location_verified", B), ("raw_data", S),
)

LISTING_PAGES = _schema(
    ("page_id", L), ("search_id", L), ("page_no", I), ("page_kind", S), ("fetched_at", TS),
    ("fetch_ok", B), ("source", S), ("url", S), ("search_city", S), ("checkin_date", DATE),
    ("checkout_date", DATE), ("html", S),
)

API_PAYLOADS = _schema(
    ("payload_id", L), ("search_id", L), ("source", S), ("kind", S), ("fetched_at", TS), ("body", S),
)

GOV_PAGES = _schema(
    ("page_id", L), ("source", S), ("page_kind", S), ("url", S), ("year", I), ("month", I),
    ("fetched_at", TS), ("html", S),
)

RUN_EVENTS = _schema(
    ("run_id", L), ("batch_id", L), ("event", S), ("ts", TS), ("source", S), ("city", S),
    ("status", S), ("records_scraped", L), ("error_message", S), ("duration_seconds", D),
    ("data_last_scraped_at", TS),
)

FETCH_EVENTS = _schema(
    ("fetch_id", L), ("ts", TS), ("source", S), ("endpoint", S), ("method", S), ("status", S),
    ("error_type", S), ("request_seconds", D), ("parse_seconds", D),
)

CRAWL_REQUESTS = _schema(
    ("request_id", L), ("city", S), ("year", I), ("month", I), ("max_pages", I),
    ("sources", T.ArrayType(S)), ("requested_at", TS),
)

GAZETTEER = _schema(
    ("alias", S), ("city", S), ("unless_word", S), ("unless_pattern", S), ("then_city", S),
)

SOURCE_REGISTRY = _schema(
    ("source", S), ("kind", S), ("label", S), ("base_url", S), ("page_size", I),
    ("page_param", S), ("url_template", S),
)

SITE_CITY_IDS = _schema(("source", S), ("city_key", S), ("site_id", S))

EXTRACT_PROFILES = _schema(("source", S), ("field", S), ("selector", S), ("mode", S), ("attr", S))

FX_RATES = _schema(("currency", S), ("month", S), ("usd_rate", D))

SCHEMAS: dict[str, T.StructType] = {
    "offers": OFFERS,
    "listing_pages": LISTING_PAGES,
    "api_payloads": API_PAYLOADS,
    "gov_pages": GOV_PAGES,
    "run_events": RUN_EVENTS,
    "fetch_events": FETCH_EVENTS,
    "crawl_requests": CRAWL_REQUESTS,
    "gazetteer": GAZETTEER,
    "source_registry": SOURCE_REGISTRY,
    "site_city_ids": SITE_CITY_IDS,
    "extract_profiles": EXTRACT_PROFILES,
    "fx_rates": FX_RATES,
}


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: cast present columns, add absent ones as NULL."""
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.try_cast(field.dataType) if _castable(field.dataType) else c.cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _castable(dtype: T.DataType) -> bool:
    return not isinstance(dtype, (T.ArrayType, T.MapType, T.StructType))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root/name.parquet`` with its declared schema."""
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    schema = SCHEMAS.get(name)
    return conform_to(df, schema) if schema is not None else df


class Tables:
    """Lazy access to the tables under one folder: ``Tables(spark, root).offers``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def spread(df: DataFrame, key: str) -> DataFrame:
    """Give row-by-row work at least one partition per core.

    A large table already arrives in many file splits and is left alone;
    a table stored as one file (one split) is hash-spread on ``key``.
    Filters and column pruning still reach the scan below the exchange.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (remote clients) keep the input as it is
        return df
    if current >= target:
        return df
    return df.repartition(target, key)


#: Tasks per core for rows that each take milliseconds, so that no core waits long for the last task.
SLOW_ROW_TASKS = 4


def spread_slow_rows(df: DataFrame, key: str) -> DataFrame:
    """Deal out rows that take long each, such as pages to parse, in several tasks per core or file split.

    File splits don't do for them: they follow the bytes and row groups of
    a file, so one may hold many times the rows of another, or all of them.
    """
    try:
        splits = df.rdd.getNumPartitions()
    except Exception:  # streams and remote clients have no RDDs: the caller deals them out
        return df
    return df.repartition(SLOW_ROW_TASKS * max(splits, df.sparkSession.sparkContext.defaultParallelism), key)

"""Whole ingest jobs: collection pages to offers, reviews, statistics and the open-data catalogue.

Each job parses its pages once, writes that parse to a new folder under
the session's shared folder (``spark.checkpoint.dir``) to cut the lineage,
and derives every output table from the written copy, so a lost executor
re-runs at most the stage it was in and no page is parsed twice.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions.places import Gazetteer
from lodgeflow.operators import extract as E
from lodgeflow.operators import payloads as P
from lodgeflow.operators import quality as Q
from lodgeflow.operators import statistics as S
from lodgeflow.session import new_work_dir
from lodgeflow.sources.offers_store import write_table
from lodgeflow.sources.tables import Tables

AS_OF = dt.date(2027, 1, 1)
STATISTICS_YEAR = 2025

OFFER_COLUMNS = ("page_id", "item_pos", "hotel_name", "source", "city", "country", "checkin_date", "checkout_date",
                 "nightly_rate", "currency", "guest_score", "review_count", "url", "address", "location_verified",
                 "scraped_at")
JUNK_RULES = ("source", "name", "city", "statistics", "unverified")


# ---------------------------------------------------------------------------------
# Collection pages to offers
# ---------------------------------------------------------------------------------

def scan_collection_pages(pages: DataFrame, profiles: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Every search capture: parsed cards and JSON objects, or a bare row for a failed capture.

    Each page also gets its ``route`` (which extractor serves it), decided
    from its own arrays, so the decision is made once, when the scan is
    written, rather than in every branch that reads the scan.
    """
    scanned = E.scan_search_pages(pages, profiles, with_candidates=True, with_failed=True)
    return scanned.withColumn("route", E.page_route(Gazetteer(gazetteer)))


def page_offers(kept_scan: DataFrame, gazetteer: DataFrame, registry: DataFrame) -> DataFrame:
    """Offer rows of kept pages: listing cards, else JSON objects, else visible text cards.

    The choice is made per page from the page's own arrays (no join): a
    page uses its cards when one is named, else its JSON objects when one
    verifies a city, else its text cards.  A scan that already carries
    ``route`` is used as it is.
    """
    c = F.col
    routed = kept_scan if "route" in kept_scan.columns else kept_scan.withColumn(
        "route", E.page_route(Gazetteer(gazetteer)))

    cards = E.listings_from_scan(routed.filter(c("route") == "cards"), gazetteer, registry, keep_context=True)
    json_rows = E.embedded_offers(routed.filter(c("route") == "json"), gazetteer).select(
        "page_id", c("position").alias("item_pos"), "source", "hotel_name", F.lit(None).cast("string").alias("url"),
        "nightly_rate", "currency", "guest_score", F.lit(None).cast("bigint").alias("review_count"), "address",
        F.lit(None).cast("string").alias("room_type"), "city", F.lit(True).alias("location_verified"),
        "search_city", "checkin_date", "checkout_date", "fetched_at", "search_id", "page_no")
    text_rows = E.text_card_offers(routed.filter(c("route") == "text"), gazetteer).select(
        "page_id", c("card_pos").alias("item_pos"), "source", "hotel_name", F.lit(None).cast("string").alias("url"),
        F.lit(None).cast("double").alias("nightly_rate"), F.lit(None).cast("string").alias("currency"),
        F.lit(None).cast("double").alias("guest_score"), F.lit(None).cast("bigint").alias("review_count"),
        "address", F.lit(None).cast("string").alias("room_type"), "city", F.lit(True).alias("location_verified"),
        "search_city", "checkin_date", "checkout_date", "fetched_at", "search_id", "page_no")
    return cards.unionByName(json_rows).unionByName(text_rows)


def kept_page_offers(kept: DataFrame, path: str, tables: Tables) -> DataFrame:
    """Enriched offer rows of kept pages, which are first written by route, so that each extractor reads only its own."""
    kept.write.mode("overwrite").partitionBy("route").parquet(path)
    written = kept.sparkSession.read.schema(kept.schema).parquet(path)
    offers = page_offers(written, tables.gazetteer, tables.source_registry)
    return P.enrich_offers(offers, tables.api_payloads, tables.site_city_ids, tables.gazetteer)


def conform_collected(offers: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Collected rows in the stored offer shape, keyed by (page_id, item_pos), with a derived ``id``."""
    cols = Q.conformed_columns(Gazetteer(gazetteer))
    absent = {name: F.lit(None).cast(dtype) for name, dtype in
              (("country", "string"), ("available_rooms", "int"), ("occupancy_pct", "double"))
              if name not in offers.columns}
    staged = offers.withColumns({**absent, "scraped_at": F.col("fetched_at")})
    return staged.select(
        F.xxhash64("page_id", "item_pos").alias("id"), "page_id", "item_pos",
        *[e.alias(n) for n, e in cols.items()],
        F.col("location_verified"), F.col("scraped_at"), F.col("search_city"),
    )


def junk_observation(reason: Column) -> list[Column]:
    return [F.count(F.lit(1)).alias("seen")] + [F.count_if(reason == F.lit(r)).alias(r) for r in JUNK_RULES]


def collect_listing_pages(spark: SparkSession, tables: Tables, work_dir: str,
                          as_of: dt.date = AS_OF) -> dict:
    """Captured search pages to conformed offers, appended to ``work_dir/offers``.

    Steps: parse every capture once and write the parse; trim pagination
    per search; take cards, else JSON objects, else text cards per kept
    page; enrich from API payloads of the same search; drop junk rows,
    counting them per rule; conform; append partitioned by check-in
    month; then list each stored row's validation errors in a side table
    and the counts in another.  Returns the paths and counts.
    """
    paths = {n: os.path.join(work_dir, n) for n in ("scan", "kept", "offers", "validation_errors", "report")}
    write_table(scan_collection_pages(tables.listing_pages, tables.extract_profiles, tables.gazetteer), paths["scan"])
    scanned = spark.read.parquet(paths["scan"])

    kept = E.with_pagination(scanned).filter(F.col("kept")).select(*scanned.columns)
    enriched = kept_page_offers(kept, paths["kept"], tables)

    reason = Q.junk_reason(Q.Registry(tables.source_registry), record_type="_record_type")
    junk_obs, saved_obs = Observation("junk"), Observation("saved")
    gated = (enriched.withColumn("_record_type", F.lit(None).cast("string"))
             .withColumn("junk_reason", reason)
             .observe(junk_obs, *junk_observation(F.col("junk_reason")))
             .filter(F.col("junk_reason").isNull()))
    conformed = conform_collected(gated, tables.gazetteer).observe(saved_obs, F.count(F.lit(1)).alias("rows"))
    (conformed.withColumn("checkin_month", F.date_format("checkin_date", "yyyy-MM"))
     .write.mode("append").partitionBy("checkin_month").parquet(paths["offers"]))

    stored = spark.read.parquet(paths["offers"])
    errors = Q.validation_errors(Q.Registry(tables.source_registry), as_of)
    write_table(stored.select("page_id", "item_pos", errors.alias("errors")).filter(F.size("errors") > 0),
                paths["validation_errors"])
    junk = junk_obs.get
    report = {"saved": int(saved_obs.get["rows"]), "seen": int(junk["seen"])}
    dropped = {r: int(junk[r]) for r in JUNK_RULES}
    counts = [*report.items(), *((f"dropped: {rule}", n) for rule, n in dropped.items())]
    write_table(spark.createDataFrame(counts, "measure string, rows bigint"), paths["report"])
    return {"paths": paths, "dropped": dropped, **report}


def run_ingest_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = collect_listing_pages(spark, Tables(spark, tables_dir), new_work_dir(spark, "collect"))
    return spark.read.parquet(result["paths"]["offers"]).select(*OFFER_COLUMNS)


# ---------------------------------------------------------------------------------
# Reviews
# ---------------------------------------------------------------------------------

def collect_reviews(spark: SparkSession, tables: Tables, work_dir: str) -> dict[str, str]:
    """Detail and review pages to a reviews table, a hotel-details table and a per-hotel summary."""
    paths = {n: os.path.join(work_dir, n) for n in ("reviews", "hotel_details", "review_summary")}
    write_table(E.extract_reviews(tables.listing_pages, tables.extract_profiles), paths["reviews"])
    write_table(E.extract_details(tables.listing_pages, tables.extract_profiles), paths["hotel_details"])
    summary = E.review_summary(spark.read.parquet(paths["hotel_details"]), spark.read.parquet(paths["reviews"]))
    write_table(summary, paths["review_summary"])
    return paths


def run_ingest_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = collect_reviews(spark, Tables(spark, tables_dir), new_work_dir(spark, "reviews"))
    return spark.read.parquet(paths["review_summary"])


# ---------------------------------------------------------------------------------
# Statistics
# ---------------------------------------------------------------------------------

STATISTICS_COLUMNS = ("page_id", "table_no", "row_no", "record_type", "source", "country", "scraped_at",
                      "origin_country", "hotel_name", "city", "year", "month", "arrival_count", "occupancy_pct",
                      "room_nights", "revenue_usd")


def collect_statistics(spark: SparkSession, tables: Tables, work_dir: str) -> dict[str, str]:
    """Government pages to arrival, occupancy, revenue, generic and report-link tables."""
    names = ("table_rows", "arrivals", "occupancy", "revenue", "generic", "report_links")
    paths = {n: os.path.join(work_dir, n) for n in names}
    write_table(S.extract_table_rows(tables.gov_pages, carry=("page_id", "source", "fetched_at")), paths["table_rows"])
    rows = spark.read.parquet(paths["table_rows"])
    write_table(S.arrival_stats(rows), paths["arrivals"])
    write_table(S.occupancy_stats(rows), paths["occupancy"])
    write_table(S.revenue_stats(rows), paths["revenue"])
    write_table(S.generic_stats(rows), paths["generic"])
    base_url = Q.Registry(tables.source_registry).base_url_of(F.col("source"))
    write_table(S.extract_report_links(tables.gov_pages, base_url), paths["report_links"])
    return paths


def statistics_union(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Arrival, occupancy and revenue rows as one table tagged by record type."""
    parts = [("arrivals", "tourist_arrival"), ("occupancy", "hotel_occupancy"), ("revenue", "revenue")]
    out = None
    for name, rtype in parts:
        df = spark.read.parquet(paths[name]).withColumns({
            "record_type": F.lit(rtype), "country": F.lit(Q.DEFAULT_COUNTRY), "scraped_at": F.col("fetched_at")})
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out.select(*STATISTICS_COLUMNS)


def run_ingest_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = collect_statistics(spark, Tables(spark, tables_dir), new_work_dir(spark, "statistics"))
    return statistics_union(spark, paths)


# ---------------------------------------------------------------------------------
# Open-data catalogue
# ---------------------------------------------------------------------------------

def collect_catalog(spark: SparkSession, tables: Tables, work_dir: str) -> dict[str, str]:
    """Catalogue payloads to datasets, resources and previews; listing HTML when no search succeeded."""
    paths = {n: os.path.join(work_dir, n) for n in ("datasets", "resources", "previews", "catalog")}
    write_table(P.catalog_datasets(tables.api_payloads), paths["datasets"])
    write_table(P.catalog_resources(tables.api_payloads), paths["resources"])
    write_table(P.resource_previews(tables.api_payloads), paths["previews"])
    searched = not P.successful_searches(tables.api_payloads).isEmpty()
    if searched:
        catalog = spark.read.parquet(paths["resources"])
    else:
        base_url = Q.Registry(tables.source_registry).base_url_of(F.col("source"))
        items = P.extract_catalog_items(tables.gov_pages, base_url)
        catalog = items.select(
            F.lit(None).cast("string").alias("dataset_id"), F.col("title").alias("dataset_name"),
            F.col("description"), F.lit(None).cast("array<string>").alias("tags"),
            *[F.lit(None).cast(t).alias(n) for n, t in (
                ("resource_id", "string"), ("resource_name", "string"), ("resource_format", "string"),
                ("resource_url", "string"), ("created", "string"), ("last_modified", "string"), ("size", "bigint"))])
    write_table(catalog.select(*P.RESOURCE_COLUMNS), paths["catalog"])
    return paths


def run_ingest_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = collect_catalog(spark, Tables(spark, tables_dir), new_work_dir(spark, "catalog"))
    return spark.read.parquet(paths["catalog"])

"""Market and upkeep jobs over a folder of tables: hotels across sites, official figures, gaps and selectors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators import extract as E
from lodgeflow.operators import losses as L
from lodgeflow.operators import market as M
from lodgeflow.operators import planning as P
from lodgeflow.operators import statistics as S
from lodgeflow.operators.neighbours import nearest_hotels
from lodgeflow.operators.quality import Registry, quality_filter, validation_errors
from lodgeflow.plans.offers_jobs import AS_OF
from lodgeflow.session import new_work_dir
from lodgeflow.sources.offers_store import write_table
from lodgeflow.sources.pages import compare_cards, load_profiles
from lodgeflow.sources.tables import Tables, spread


def run_build_hotel_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    details = E.extract_details(t.listing_pages, t.extract_profiles, keep_time=True)
    return M.hotel_directory(M.hotel_offers(t.offers, t.gazetteer, t.source_registry), details)


def run_compare_site_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.site_prices(M.hotel_offers(t.offers, t.gazetteer, t.source_registry), t.fx_rates)


def run_convert_offer_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.with_dollar_rates(t.offers, t.fx_rates).select("id", "nightly_rate", "currency", "usd_rate", "rate_usd")


def run_nearby_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotels are written with their coordinates and mean rates first, as the search reads them several times."""
    t, path = Tables(spark, tables_dir), new_work_dir(spark, "located-hotels")
    offers = M.hotel_offers(t.offers, t.gazetteer, t.source_registry)
    directory = M.hotel_directory(offers, E.extract_details(t.listing_pages, t.extract_profiles, keep_time=True))
    located = directory.where("latitude IS NOT NULL AND longitude IS NOT NULL").select("name_key", "city", "latitude", "longitude")
    write_table(located.join(M.mean_rates(offers, t.fx_rates), ["name_key", "city"], "left"), path)
    return nearest_hotels(spark.read.parquet(path))


def run_missed_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages are parsed once; their texts and the known names are written, as the search reads both twice."""
    t, path = Tables(spark, tables_dir), new_work_dir(spark, "page-names")
    write_table(L.known_names(M.hotel_offers(t.offers, t.gazetteer, t.source_registry)), f"{path}-known")
    write_table(L.page_names(t.listing_pages, t.extract_profiles, t.gazetteer), path)
    return L.missed_hotels(spark.read.parquet(path), spark.read.parquet(f"{path}-known"))


def run_track_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.price_changes(M.hotel_offers(t.offers, t.gazetteer, t.source_registry))


def run_rescue_unverified_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every offer in question is written with its outcome; those that are settled also go to a table of their own, as verified ones."""
    t, path = Tables(spark, tables_dir), new_work_dir(spark, "rescued-offers")
    write_table(M.rescue_offers(spread(t.offers, "id"), t.gazetteer, t.source_registry), f"{path}-judged")
    judged = spark.read.parquet(f"{path}-judged")
    settled = judged.where("known_city IS NOT NULL").withColumns({"city": F.col("known_city"), "location_verified": F.lit(True)})
    write_table(settled.select(t.offers.columns), path)
    return judged.select("id", "outcome", F.col("known_city").alias("city"))


def preview_profiles(pages: DataFrame, old: DataFrame, new: DataFrame, output: str) -> DataFrame:
    """Per source and field how many card values stay, change, go or come when new selector profiles replace the old ones.

    Pages are parsed once.  Every value that differs is written to ``output`` with its old and new text.
    """
    spark, c = pages.sparkSession, F.col
    compared = compare_cards(pages.where("page_kind = 'search' AND html IS NOT NULL"), load_profiles(old), load_profiles(new), tuple(E.SEARCH_FIELDS))
    write_table(compared.select("page_id", "source", "cards", F.explode_outer("differences").alias("d")).select("page_id", "source", "cards", "d.*"), output)
    differences = spark.read.parquet(output)
    totals = differences.groupBy("source", "page_id").agg(F.first("cards").alias("cards")).groupBy("source").agg(F.sum("cards").alias("cards"))
    kinds = {"changed": c("old").isNotNull() & c("new").isNotNull(), "lost": c("new").isNull(), "gained": c("old").isNull()}
    counted = differences.where("field IS NOT NULL").groupBy("source", "field").agg(*[F.count_if(kind).alias(name) for name, kind in kinds.items()])
    every = totals.where("cards > 0").select("source", "cards", F.explode(F.array(*map(F.lit, E.SEARCH_FIELDS))).alias("field"))
    joined = every.join(counted, ["source", "field"], "left").na.fill(0, list(kinds))
    return joined.select("source", "field", "cards", (c("cards") - c("changed") - c("lost") - c("gained")).alias("same"), *kinds)


def run_city_market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.city_market(quality_filter(t.offers, t.source_registry), S.occupancy_stats(S.extract_table_rows(t.gov_pages)), t.gazetteer)


def run_review_summary_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.reviews_by_hotel(E.extract_reviews(t.listing_pages, t.extract_profiles),
                              E.extract_details(t.listing_pages, t.extract_profiles, keep_time=True))


def run_valid_offer_counts(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.valid_offer_counts(spread(t.offers, "id"), validation_errors(Registry(t.source_registry), as_of), t.gazetteer)


def run_statistics_for_month(spark: SparkSession, tables_dir: str, year: int = 2025, month: int = 7) -> DataFrame:
    """Table rows are parsed once and written, as every kind of statistics reads them."""
    t = Tables(spark, tables_dir)
    path = new_work_dir(spark, "table-rows")
    write_table(S.extract_table_rows(t.gov_pages), path)
    links = S.extract_report_links(t.gov_pages, Registry(t.source_registry).base_url_of(F.col("source")))
    return S.statistics_for_month(spark.read.parquet(path), links, year, month)


def run_crawl_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    travel = Registry(t.source_registry).sources("travel")
    searches = P.expand_searches(t.crawl_requests, t.source_registry, t.gazetteer).where(F.col("source").isin(*travel))
    manifest = P.crawl_manifest(searches, t.source_registry, t.site_city_ids)
    return P.crawl_gaps(manifest, E.scan_all_search_captures(t.listing_pages, t.extract_profiles), t.gazetteer)


def run_selector_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return E.selector_health(t.listing_pages, t.extract_profiles)

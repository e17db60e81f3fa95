"""Extraction, cleaning and statistics queries as runnable jobs over a folder of tables.

Each ``run_*`` function reads the tables it needs from ``tables_dir`` and
returns its result as a DataFrame with the query's documented columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions import text as X
from lodgeflow.operators import extract as E
from lodgeflow.operators import payloads as P
from lodgeflow.operators import statistics as S
from lodgeflow.operators.quality import Registry
from lodgeflow.plans.ingest import STATISTICS_YEAR
from lodgeflow.plans.rules_sql import city_match_sql, normalized_city_sql
from lodgeflow.sources.tables import Tables, spread_slow_rows


def _cards(t: Tables, *fields: str) -> DataFrame:
    """Raw card rows with the given fields and their page context (searched city) for the per-card cleaning queries."""
    return E.card_records(E.scan_search_pages(t.listing_pages, t.extract_profiles, only=fields))


# -- listing cards --------------------------------------------------------------------

def run_extract_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return E.extract_records(t.listing_pages, t.extract_profiles)


def run_select_listing_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of extract_records, selected in SQL through the table function."""
    t = Tables(spark, tables_dir)
    E.register_card_function(spark, t.extract_profiles)
    return spark.sql("""
        SELECT p.page_id, c.item_pos, p.source, c.name, c.url, c.price, c.score, c.review_count, c.address, c.room_type
        FROM {pages} p, LATERAL listing_cards(p.source, p.html) c
        WHERE p.page_kind = 'search' AND p.html IS NOT NULL""", pages=spread_slow_rows(t.listing_pages, "page_id"))


def run_extract_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return E.extract_listings(t.listing_pages, t.extract_profiles, t.gazetteer, t.source_registry)


def run_extract_jsonld_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return E.extract_jsonld_locations(t.listing_pages, t.extract_profiles)


def run_parse_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = _cards(Tables(spark, tables_dir), "price")
    rate, currency = X.parse_price(F.col("price"))
    return cards.select("page_id", "item_pos", F.col("price").alias("price_text"),
                        rate.alias("nightly_rate"), currency.alias("currency"))


def run_normalize_listing_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = _cards(Tables(spark, tables_dir), "score")
    return cards.select("page_id", "item_pos", F.col("score").alias("score_text"),
                        X.listing_score(F.col("score")).alias("guest_score"))


def run_parse_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = _cards(Tables(spark, tables_dir), "review_count")
    text = F.col("review_count")
    return cards.select("page_id", "item_pos", text.alias("text"), X.digits_number(text).alias("digits"),
                        X.decimal_number(text).alias("decimal"), X.integer_number(text).alias("integer"))


def run_clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = _cards(Tables(spark, tables_dir), "name", "address")
    return cards.select("page_id", "item_pos", X.clean_text(F.col("name")).alias("name_clean"),
                        X.clean_text(F.col("address")).alias("address_clean"))


def run_absolutize_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    base_url = Registry(t.source_registry).base_url_of(F.col("source"))
    return _cards(t, "url").select("page_id", "item_pos", X.absolutize(F.col("url"), base_url).alias("url"))


def run_match_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return E.match_cities(_cards(t, "address", "name", "url"), t.gazetteer)


def run_resolve_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return E.resolve_cities(t.listing_pages, t.extract_profiles, t.gazetteer, t.source_registry)


def run_trim_pagination(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return E.trim_pagination(E.scan_all_search_captures(t.listing_pages, t.extract_profiles))


def run_extract_embedded_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return E.extract_embedded_offers(t.listing_pages, t.extract_profiles, t.gazetteer)


def run_extract_text_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return E.extract_text_cards(t.listing_pages, t.extract_profiles, t.gazetteer)


def run_extraction_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return E.extraction_health(t.listing_pages, t.extract_profiles, t.gazetteer)


# -- API payloads and enrichment ------------------------------------------------------

def run_flatten_search_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.flatten_search_payloads(t.api_payloads, t.gazetteer)


def run_flatten_graphql_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.flatten_graphql_payloads(Tables(spark, tables_dir).api_payloads)


def _listings_with_search(t: Tables) -> DataFrame:
    scanned = E.scan_search_pages(t.listing_pages, t.extract_profiles)
    return E.listings_from_scan(scanned, t.gazetteer, t.source_registry, keep_context=True)


def run_backfill_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = P.backfill_offers(_listings_with_search(t), P.flatten_graphql_payloads(t.api_payloads), t.site_city_ids)
    return out.select("page_id", "item_pos", "hotel_name", "nightly_rate", "currency", "guest_score",
                      "review_count", "enriched")


def run_correct_offer_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    search = P.flatten_search_payloads(t.api_payloads, t.gazetteer)
    out = P.correct_offer_cities(_listings_with_search(t), search, t.site_city_ids, t.gazetteer)
    return out.select("page_id", "item_pos", "hotel_name", "city", "nightly_rate", "currency", "enriched")


# -- detail and review pages ----------------------------------------------------------

def run_extract_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return E.extract_details(t.listing_pages, t.extract_profiles)


def run_extract_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return E.extract_coordinates(t.listing_pages, t.extract_profiles)


def run_extract_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return E.extract_reviews(t.listing_pages, t.extract_profiles)


def run_normalize_review_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return E.normalize_review_scores(t.listing_pages, t.extract_profiles)


def run_parse_review_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return E.parse_review_dates(t.listing_pages, t.extract_profiles)


def run_review_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return E.review_histogram(E.extract_reviews(t.listing_pages, t.extract_profiles))


# -- statistics pages -----------------------------------------------------------------

def _table_rows(t: Tables) -> DataFrame:
    return S.extract_table_rows(t.gov_pages)


def run_extract_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table_rows(Tables(spark, tables_dir))


def run_classify_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.classify_table_rows(_table_rows(Tables(spark, tables_dir))).select(*S.ROW_KEY, "record_type")


def run_arrival_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.arrival_stats(_table_rows(Tables(spark, tables_dir)))


def run_occupancy_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.occupancy_stats(_table_rows(Tables(spark, tables_dir)))


def run_revenue_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.revenue_stats(_table_rows(Tables(spark, tables_dir)))


def run_generic_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.generic_stats(_table_rows(Tables(spark, tables_dir)))


def run_arrivals_by_country(spark: SparkSession, tables_dir: str, year: int = STATISTICS_YEAR) -> DataFrame:
    return S.arrivals_by_country(S.arrival_stats(_table_rows(Tables(spark, tables_dir))), year)


def run_extract_report_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return S.extract_report_links(t.gov_pages, Registry(t.source_registry).base_url_of(F.col("source")))


# -- open-data catalogue --------------------------------------------------------------

def run_catalog_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.catalog_datasets(Tables(spark, tables_dir).api_payloads)


def run_catalog_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.catalog_resources(Tables(spark, tables_dir).api_payloads)


def run_resource_previews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.resource_previews(Tables(spark, tables_dir).api_payloads)


def run_extract_catalog_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.extract_catalog_items(t.gov_pages, Registry(t.source_registry).base_url_of(F.col("source")))



# Reference SQL (DuckDB): search-API results flattened, city from the address first, else the payload city.
FLATTEN_SEARCH_PAYLOADS_SQL = f"""
WITH b AS (SELECT payload_id, search_id, json_extract(body, '$.results.hotelResults') AS hs
           FROM api_payloads WHERE kind = 'search_api' AND json_valid(body)),
e AS (SELECT payload_id, search_id, hs, unnest(range(json_array_length(hs)::BIGINT)) AS position
      FROM b WHERE json_type(hs) = 'ARRAY'),
h AS (SELECT payload_id, position, search_id, json_extract(hs, '$[' || position || ']') AS o FROM e),
f AS (SELECT payload_id, position::INTEGER AS position, search_id,
             json_extract_string(o, '$.hotelName') AS hotel_name, json_extract_string(o, '$.cityName') AS city_name,
             json_extract_string(o, '$.countryName') AS country, json_extract_string(o, '$.address') AS address,
             json_extract_string(o, '$.hotelUrl') AS url,
             TRY_CAST(json_extract(o, '$.priceDetail.displayPrice') AS DOUBLE) AS nightly_rate,
             upper(json_extract_string(o, '$.priceDetail.currency')) AS currency,
             TRY_CAST(json_extract(o, '$.reviewScore') AS DOUBLE) / 10 AS guest_score,
             TRY_CAST(json_extract(o, '$.reviewCount') AS BIGINT) AS review_count FROM h)
SELECT f.payload_id, f.position, f.search_id, f.hotel_name,
       coalesce(nullif({city_match_sql('f.address')}, ''), coalesce({normalized_city_sql('f.city_name')}, '')) AS city,
       f.country, f.address, f.url, f.nightly_rate, f.currency, f.guest_score, f.review_count
FROM f
"""

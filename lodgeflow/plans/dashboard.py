"""Dashboard questions as runnable jobs over a folder of tables.

Each ``run_*`` function reads the tables it needs from ``tables_dir`` (one
Parquet dataset per table) and returns the answer as a DataFrame.  The
keyword arguments are the question's parameters; their defaults are the
dashboard's home view (the capital, Marisport).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.operators import analytics as A
from lodgeflow.operators import quality as Q
from lodgeflow.plans.rules_sql import normalized_city_sql, trimmed_sql
from lodgeflow.sources.tables import Tables

HOME_CITY = "Marisport"


def run_quality_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.quality_filter(t.offers, t.source_registry).select("id")


def run_filter_city(spark: SparkSession, tables_dir: str, city: str = HOME_CITY) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.filter_city(t.offers, t.gazetteer, city).select("id")


def run_filter_offers(spark: SparkSession, tables_dir: str, source: str | None = "roomatlas",
                      city: str | None = "kandor", month: int | None = 7, year: int | None = None,
                      checkin_date: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.filter_offers(t.offers, source=source, city=city, checkin_date=checkin_date,
                           month=month, year=year).select("id")


def run_top_hotels(spark: SparkSession, tables_dir: str, city: str = HOME_CITY, month: int | None = None,
                   year: int | None = None, limit: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.top_hotels(t.offers, t.gazetteer, t.source_registry, city, month=month, year=year, limit=limit)


def run_rank_leaderboard(spark: SparkSession, tables_dir: str, city: str = HOME_CITY, limit: int = 10) -> DataFrame:
    return A.rank_leaderboard(run_top_hotels(spark, tables_dir, city=city, limit=limit))


def run_top_hotels_latest(spark: SparkSession, tables_dir: str, city: str = HOME_CITY, limit: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.top_hotels_latest(t.offers, city, limit=limit)


def run_monthly_checkins(spark: SparkSession, tables_dir: str, city: str = HOME_CITY, year: int = 2026) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.monthly_checkins(t.offers, t.gazetteer, t.source_registry, city, year)


def run_checkin_totals(spark: SparkSession, tables_dir: str, city: str = HOME_CITY, year: int = 2026) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.checkin_totals(t.offers, city, year)


def run_overview_kpis(spark: SparkSession, tables_dir: str, city: str = HOME_CITY) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.overview_kpis(t.offers, t.gazetteer, t.source_registry, city)


def run_records_by_source(spark: SparkSession, tables_dir: str, city: str = HOME_CITY) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.records_by_source(t.offers, t.gazetteer, t.source_registry, city)


def run_overview_winners(spark: SparkSession, tables_dir: str, city: str = HOME_CITY) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.overview_winners(t.offers, t.gazetteer, t.source_registry, city, min_score=8.0, min_reviews=50)


def run_best_rated(spark: SparkSession, tables_dir: str, city: str = HOME_CITY, min_reviews: int = 50,
                   limit: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.best_rated(t.offers, t.gazetteer, t.source_registry, city, min_reviews=min_reviews, limit=limit)


def run_best_value(spark: SparkSession, tables_dir: str, city: str = HOME_CITY, limit: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.best_value(t.offers, t.gazetteer, t.source_registry, city, limit=limit)


def run_cheapest_offers(spark: SparkSession, tables_dir: str, city: str = HOME_CITY, min_score: float = 8.0,
                        limit: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.cheapest_offers(t.offers, t.gazetteer, t.source_registry, city, min_score=min_score, limit=limit)


def run_browse_offers(spark: SparkSession, tables_dir: str, city: str = HOME_CITY, limit: int = 25,
                      offset: int = 50, after: tuple[dt.datetime, int] | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.browse_offers(t.offers, t.gazetteer, t.source_registry, city, limit=limit, offset=offset, after=after)


def run_count_offers(spark: SparkSession, tables_dir: str, city: str = HOME_CITY,
                     source: str | None = "stayfinder") -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.count_offers(t.offers, t.gazetteer, t.source_registry, city, source=source)


def run_add_report_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.add_report_columns(Tables(spark, tables_dir).offers)


def run_source_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.source_inventory(t.offers, t.source_registry)


def run_monthly_price_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.monthly_price_trends(t.offers, t.gazetteer, t.source_registry)


def run_approx_monthly_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.approx_monthly_hotels(t.offers, t.source_registry)


def run_top_hotels_per_city(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.top_hotels_per_city(t.offers, t.gazetteer, t.source_registry, k=k)


def run_normalize_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.normalize_cities(t.offers, t.gazetteer)


def run_duplicate_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.duplicate_offers(Tables(spark, tables_dir).offers)


def run_hotel_price_history(spark: SparkSession, tables_dir: str, city: str = HOME_CITY) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.hotel_price_history(t.offers, t.gazetteer, t.source_registry, city)


# Reference SQL (DuckDB) for the filters, with the parameters of the run functions above.
QUALITY_FILTER_SQL = f"SELECT id FROM offers WHERE {A.QUALITY_WHERE_SQL}"
FILTER_CITY_SQL = f"SELECT id FROM offers WHERE {A.MARISPORT_WHERE_SQL}"
FILTER_OFFERS_SQL = ("SELECT id FROM offers WHERE source = 'roomatlas' AND lower(city) = 'kandor' "
                     "AND month(checkin_date) = 7")

NORMALIZE_CITIES_SQL = f"SELECT o.id, o.city AS city_raw, {normalized_city_sql('o.city')} AS city FROM offers o"

TOP_HOTELS_PER_CITY_SQL = f"""
WITH b AS (SELECT {normalized_city_sql('o.city')} AS ncity, hotel_name, nightly_rate, guest_score
           FROM offers o WHERE {A.QUALITY_WHERE_SQL}),
g AS (SELECT ncity AS city, hotel_name, count(*) AS checkin_count,
             coalesce(floor(avg(nightly_rate) * 100 + 0.5) / 100, 0.0) AS avg_nightly_rate,
             coalesce(floor(avg(guest_score) * 100 + 0.5) / 100, 0.0) AS avg_guest_score
      FROM b WHERE ncity <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY checkin_count DESC, hotel_name ASC) AS position FROM g)
SELECT city, position::INTEGER AS position, hotel_name, checkin_count, avg_nightly_rate, avg_guest_score
FROM r WHERE position <= 3
"""

MONTHLY_PRICE_TRENDS_SQL = f"""
WITH b AS (SELECT {normalized_city_sql('o.city')} AS ncity, o.* FROM offers o
           WHERE {A.QUALITY_WHERE_SQL} AND nightly_rate > 0 AND checkin_date IS NOT NULL
             AND upper({trimmed_sql('currency')}) = 'USD')
SELECT ncity AS city, strftime(checkin_date, '%Y-%m') AS month, count(*) AS offers, count(DISTINCT hotel_name) AS hotels,
       floor(avg(nightly_rate) * 100 + 0.5) / 100 AS avg_rate, min(nightly_rate) AS min_rate, max(nightly_rate) AS max_rate
FROM b GROUP BY ALL
"""

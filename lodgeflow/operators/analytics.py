"""Dashboard analytics over the offers table.

Every question starts from :func:`lodgeflow.operators.quality.analytic_base`
(read-side gate, then the city and its aliases) and ends in a grouped
aggregate and, where the question is a top-k, ``orderBy().limit()``, which
Spark plans as a partial aggregate, one exchange on the group key, a final
aggregate and ``TakeOrderedAndProject``.  A "check-in" is a stored row, so
repeated collection counts again.  Averages are rounded half up to 2 places
and a NULL average reads 0; currencies are averaged as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.common import round_half_up
from lodgeflow.functions.places import Gazetteer, with_canonical_city
from lodgeflow.operators.quality import analytic_base, quality_predicate, Registry, year_range


def _avg2(col: str) -> Column:
    return F.coalesce(round_half_up(F.avg(col), 2), F.lit(0.0))


def _hotel_groups(base: DataFrame) -> DataFrame:
    return base.groupBy("hotel_name", "city").agg(
        F.count(F.lit(1)).alias("checkin_count"),
        F.avg("nightly_rate").alias("_avg_rate"),
        F.avg("guest_score").alias("_avg_score"),
        F.max("review_count").alias("_max_reviews"),
    )


def top_hotels(offers: DataFrame, gazetteer: DataFrame, registry: DataFrame, city: str | None = None,
               month: int | None = None, year: int | None = None, limit: int = 10) -> DataFrame:
    """Hotels with the most check-in records, grouped by exact (hotel_name, city)."""
    base = analytic_base(offers, gazetteer, registry, city)
    if year:
        base = base.filter(year_range("checkin_date", int(year)))
    if month:
        base = base.filter(F.month("checkin_date") == int(month))
    grouped = base.groupBy("hotel_name", "city").agg(
        F.count(F.lit(1)).alias("checkin_count"),
        _avg2("nightly_rate").alias("avg_nightly_rate"),
        _avg2("guest_score").alias("avg_guest_score"),
    )
    return grouped.orderBy(F.desc("checkin_count"), "hotel_name", "city").limit(limit)


def rank_leaderboard(board: DataFrame, count_col: str = "checkin_count") -> DataFrame:
    """Add a 1-based ``position`` and each count as a percentage of the leader's.

    ``board`` is an already limited leaderboard (a top-k), so the single
    unpartitioned window below sees at most k rows.
    """
    w = Window.orderBy(F.desc(count_col), "hotel_name", "city")
    ranked = board.withColumn("position", F.row_number().over(w))
    leader = F.first(F.col(count_col)).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = ranked.withColumn("pct_of_leader", F.try_divide(F.col(count_col) * F.lit(100.0), leader))
    return ranked.select("position", *[c for c in board.columns], "pct_of_leader")


def top_hotels_latest(offers: DataFrame, city: str | None = None, limit: int = 10,
                      order_col: str = "id") -> DataFrame:
    """File-backend leaderboard: group by name alone, with the fields of the latest record.

    Rows whose lower-cased city equals ``city`` exactly (no aliases, no
    gate).  "Latest" is the greatest ``order_col``; ties on count go to the
    group seen first (smallest ``order_col``).
    """
    base = offers
    if city:
        base = base.filter(F.lower(F.col("city")) == F.lit(city.lower()))
    latest = F.max_by(F.struct("city", "source", "nightly_rate", "guest_score"), F.col(order_col))
    grouped = base.groupBy("hotel_name").agg(
        F.count(F.lit(1)).alias("checkin_count"),
        latest.alias("_last"),
        F.min(order_col).alias("_first"),
    )
    top = grouped.orderBy(F.desc("checkin_count"), "_first").limit(limit)
    return top.select(
        "hotel_name", "checkin_count",
        F.col("_last.city").alias("city"), F.col("_last.source").alias("source"),
        F.col("_last.nightly_rate").alias("nightly_rate"), F.col("_last.guest_score").alias("guest_score"),
    )


def monthly_checkins(offers: DataFrame, gazetteer: DataFrame, registry: DataFrame, city: str | None,
                     year: int | None) -> DataFrame:
    """Rows and distinct hotel names per 'YYYY-MM' of a year, in month order."""
    base = analytic_base(offers, gazetteer, registry, city).filter(F.col("checkin_date").isNotNull())
    if year:
        base = base.filter(year_range("checkin_date", int(year)))
    return (
        base.groupBy(F.date_format("checkin_date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("checkins"), F.countDistinct("hotel_name").alias("unique_hotels"))
        .orderBy("month")
    )


def checkin_totals(offers: DataFrame, city: str | None, year: int | None) -> DataFrame:
    """Year totals filtered as the SQL backend does: exact lower-cased city, no gate."""
    base = offers
    if city:
        base = base.filter(F.lower(F.col("city")) == F.lit(city.lower()))
    if year:
        base = base.filter(year_range("checkin_date", int(year)))
    return base.agg(
        F.count(F.lit(1)).alias("total_checkins"),
        F.countDistinct("hotel_name").alias("total_unique_hotels"),
        F.countDistinct("city").alias("total_cities"),
    )


def overview_kpis(offers: DataFrame, gazetteer: DataFrame, registry: DataFrame, city: str | None) -> DataFrame:
    """Headline figures: rows, hotels, cities, average / min / max rate and average score."""
    base = analytic_base(offers, gazetteer, registry, city)
    return base.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.countDistinct("hotel_name").alias("total_hotels"),
        F.countDistinct("city").alias("total_cities"),
        _avg2("nightly_rate").alias("avg_nightly_rate"),
        F.coalesce(round_half_up(F.min("nightly_rate"), 2), F.lit(0.0)).alias("min_nightly_rate"),
        F.coalesce(round_half_up(F.max("nightly_rate"), 2), F.lit(0.0)).alias("max_nightly_rate"),
        _avg2("guest_score").alias("avg_guest_score"),
    )


def records_by_source(offers: DataFrame, gazetteer: DataFrame, registry: DataFrame, city: str | None) -> DataFrame:
    """Row count per exact source string."""
    base = analytic_base(offers, gazetteer, registry, city)
    return base.groupBy("source").agg(F.count(F.lit(1)).alias("records"))


def best_rated(offers: DataFrame, gazetteer: DataFrame, registry: DataFrame, city: str | None,
               min_reviews: int = 0, limit: int = 10) -> DataFrame:
    """Hotels by average score (unrounded) among groups whose largest review count meets the floor."""
    base = analytic_base(offers, gazetteer, registry, city)
    groups = _hotel_groups(base).filter(F.col("_max_reviews") >= F.lit(int(min_reviews)))
    top = groups.orderBy(F.desc_nulls_last("_avg_score"), "hotel_name", "city").limit(limit)
    return top.select(
        "hotel_name", "city",
        F.coalesce(round_half_up(F.col("_avg_score"), 2), F.lit(0.0)).alias("avg_guest_score"),
        F.coalesce(round_half_up(F.col("_avg_rate"), 2), F.lit(0.0)).alias("avg_nightly_rate"),
        F.col("_max_reviews").alias("review_count"),
        "checkin_count",
    )


def best_value(offers: DataFrame, gazetteer: DataFrame, registry: DataFrame, city: str | None,
               limit: int = 10) -> DataFrame:
    """Score per unit of price among groups averaging a score of 7 or more (rate > 0 rows only)."""
    base = analytic_base(offers, gazetteer, registry, city).filter(F.col("nightly_rate") > 0)
    groups = _hotel_groups(base).filter(F.col("_avg_score") >= 7)
    scored = groups.withColumn(
        "value_score", round_half_up(F.try_divide(F.col("_avg_score"), F.col("_avg_rate")) * F.lit(100.0), 3)
    )
    top = scored.orderBy(F.desc_nulls_last("value_score"), "hotel_name", "city").limit(limit)
    return top.select(
        "hotel_name", "city", "value_score",
        F.coalesce(round_half_up(F.col("_avg_score"), 2), F.lit(0.0)).alias("avg_guest_score"),
        F.coalesce(round_half_up(F.col("_avg_rate"), 2), F.lit(0.0)).alias("avg_nightly_rate"),
        "checkin_count",
    )


def cheapest_offers(offers: DataFrame, gazetteer: DataFrame, registry: DataFrame, city: str | None,
                    min_score: float = 0.0, limit: int = 10) -> DataFrame:
    """Cheapest single offers with a positive rate and a score at or above the floor."""
    base = analytic_base(offers, gazetteer, registry, city)
    rows = base.filter((F.col("nightly_rate") > 0) & (F.col("guest_score") >= F.lit(float(min_score))))
    return (
        rows.orderBy("nightly_rate", "id").limit(limit)
        .select("id", "hotel_name", "city", "source", "nightly_rate", "currency", "guest_score")
    )


def browse_offers(offers: DataFrame, gazetteer: DataFrame, registry: DataFrame, city: str | None,
                  source: str | None = None, checkin_date: str | None = None,
                  limit: int = 25, offset: int = 0, after: tuple[dt.datetime, int] | None = None) -> DataFrame:
    """One page of offers, newest ``scraped_at`` first (ties: larger id first).

    ``after`` takes (scraped_at, id) of the last row of the page before, which
    filters the scan, so that a page deep in the list costs no more than the
    first.  An ``offset`` has to sort the rows that it skips.
    """
    base = analytic_base(offers, gazetteer, registry, city)
    if source:
        base = base.filter(F.col("source") == F.lit(source))
    if checkin_date:
        base = base.filter(F.col("checkin_date") == F.lit(checkin_date).cast("date"))
    if after:
        at, last_id = F.lit(after[0]).cast("timestamp"), after[1]
        base = base.filter((F.col("scraped_at") <= at) & ((F.col("scraped_at") < at) | (F.col("id") < last_id)))
    ordered = base.orderBy(F.desc("scraped_at"), F.desc("id"))
    return (
        ordered.offset(int(offset)).limit(int(limit))
        .select("id", "hotel_name", "source", "city", "checkin_date", "nightly_rate", "scraped_at")
    )


def count_offers(offers: DataFrame, gazetteer: DataFrame, registry: DataFrame, city: str | None,
                 source: str | None = None) -> DataFrame:
    """The filtered row count behind paging."""
    base = analytic_base(offers, gazetteer, registry, city)
    if source:
        base = base.filter(F.col("source") == F.lit(source))
    return base.agg(F.count(F.lit(1)).alias("total"))


def overview_winners(offers: DataFrame, gazetteer: DataFrame, registry: DataFrame, city: str | None,
                     min_score: float = 8.0, min_reviews: int = 50) -> DataFrame:
    """The four dashboard winners, one row per category that has one.

    They are the first rows of :func:`top_hotels`, :func:`cheapest_offers`,
    :func:`best_rated` and :func:`best_value`, found in one pass: hotels are
    grouped once, and each winner is the least of its ordering values.
    """
    c = F.col
    priced = c("nightly_rate") > 0
    hotels = analytic_base(offers, gazetteer, registry, city).groupBy("hotel_name", "city").agg(
        F.count(F.lit(1)).alias("n"), F.avg("nightly_rate").alias("rate"), F.avg("guest_score").alias("score"),
        F.max("review_count").alias("reviews"), F.count_if(priced).alias("n_priced"),
        F.avg(F.when(priced, c("nightly_rate"))).alias("priced_rate"), F.avg(F.when(priced, c("guest_score"))).alias("priced_score"),
        F.min(F.when(priced & (c("guest_score") >= float(min_score)), F.struct("nightly_rate", "id", "guest_score"))).alias("offer"))
    value = round_half_up(F.try_divide(c("priced_score"), c("priced_rate")) * F.lit(100.0), 3)
    rounded = lambda name: F.coalesce(round_half_up(c(name), 2), F.lit(0.0))

    def winner(category: str, order: list[Column], rate: Column, score: Column, n: Column, value_score: Column, among: Column) -> Column:
        row = F.struct(F.lit(category).alias("category"), "hotel_name", "city", rate.alias("nightly_rate"), score.alias("guest_score"),
                       n.cast("bigint").alias("checkin_count"), value_score.cast("double").alias("value_score"))
        return F.min(F.when(among, F.struct(*order, c("hotel_name"), c("city"), row.alias("row")))).getField("row")

    none = F.lit(None)
    rated, cheap, valued = c("reviews") >= int(min_reviews), c("offer").isNotNull(), c("priced_score") >= 7
    found = hotels.agg(F.array(
        winner("most_checkins", [-c("n")], rounded("rate"), rounded("score"), c("n"), none, F.lit(True)),
        winner("cheapest", [c("offer.nightly_rate"), c("offer.id")], c("offer.nightly_rate"), c("offer.guest_score"), none, none, cheap),
        winner("best_rated", [c("score").isNull(), -c("score")], rounded("rate"), rounded("score"), c("n"), none, rated),
        winner("best_value", [value.isNull(), -value], rounded("priced_rate"), rounded("priced_score"), c("n_priced"), value, valued),
    ).alias("rows"))
    return found.select(F.inline(F.array_compact("rows")))


def add_report_columns(offers: DataFrame) -> DataFrame:
    """Stay length in nights, score band and an English month label such as 'Jul 2026'."""
    score = F.col("guest_score")
    band = F.when(score >= 8.5, "high").when(score >= 7, "mid").when(score.isNotNull(), "low")
    return offers.select(
        "id",
        F.datediff("checkout_date", "checkin_date").alias("length_of_stay"),
        band.alias("score_band"),
        F.date_format("checkin_date", "MMM yyyy").alias("month_label"),
    )


def source_inventory(offers: DataFrame, registry: DataFrame) -> DataFrame:
    """Per source: newest ``scraped_at`` over all rows and the rows the analytics may use."""
    usable = quality_predicate(Registry(registry))
    return offers.groupBy("source").agg(
        F.max("scraped_at").alias("latest_scraped_at"),
        F.count_if(F.coalesce(usable, F.lit(False))).alias("usable_records"),
    )


def monthly_price_trends(offers: DataFrame, gazetteer: DataFrame, registry: DataFrame) -> DataFrame:
    """Monthly rate and volume per canonical city, US-dollar offers only."""
    base = offers.filter(
        quality_predicate(Registry(registry))
        & (F.col("nightly_rate") > 0)
        & F.col("checkin_date").isNotNull()
        & (F.upper(F.trim(F.col("currency"))) == F.lit("USD"))
    )
    keyed = with_canonical_city(base, gazetteer).select(
        "city", F.date_format("checkin_date", "yyyy-MM").alias("month"), "hotel_name", "nightly_rate")
    return keyed.groupBy("city", "month").agg(
        F.count(F.lit(1)).alias("offers"),
        F.countDistinct("hotel_name").alias("hotels"),
        round_half_up(F.avg("nightly_rate"), 2).alias("avg_rate"),
        F.min("nightly_rate").alias("min_rate"),
        F.max("nightly_rate").alias("max_rate"),
    )


def approx_monthly_hotels(offers: DataFrame, registry: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct hotels per month over all cities.

    The sketch merges partial states, so no exchange carries hotel names:
    each task ships one fixed-size register array per month.
    """
    base = offers.filter(quality_predicate(Registry(registry)) & F.col("checkin_date").isNotNull())
    grouped = base.groupBy(F.date_format("checkin_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("checkins"),
        F.approx_count_distinct("hotel_name", rsd).alias("_approx"),
    )
    return grouped.select(
        "month", "checkins", F.least(F.col("_approx"), F.col("checkins")).cast("double").alias("approx_hotels")
    )


def top_hotels_per_city(offers: DataFrame, gazetteer: DataFrame, registry: DataFrame, k: int = 3) -> DataFrame:
    """The k hotels with most check-ins in every canonical city, in one pass.

    Aggregation happens first (map-side combine absorbs a hot hotel), so the
    per-city window only ranks one row per (city, hotel); Spark adds a
    ``WindowGroupLimit`` before the exchange to keep just k rows per city
    from each partition.
    """
    base = with_canonical_city(offers.filter(quality_predicate(Registry(registry))), gazetteer).select(
        "city", "hotel_name", "nightly_rate", "guest_score").filter(F.col("city") != "")
    grouped = base.groupBy("city", "hotel_name").agg(
        F.count(F.lit(1)).alias("checkin_count"),
        _avg2("nightly_rate").alias("avg_nightly_rate"),
        _avg2("guest_score").alias("avg_guest_score"),
    )
    w = Window.partitionBy("city").orderBy(F.desc("checkin_count"), F.asc("hotel_name"))
    ranked = grouped.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)
    return ranked.select("city", "position", "hotel_name", "checkin_count", "avg_nightly_rate", "avg_guest_score")


def normalize_cities(offers: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Every offer's city re-normalised through the gazetteer."""
    return with_canonical_city(offers.select("id", F.col("city").alias("city_raw"), "city"), gazetteer)


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB, over tables registered under their own names) stating what
# each question returns for the city 'Marisport'.  Tests compare the operators with it.
# ---------------------------------------------------------------------------------

def hotel_price_history(offers: DataFrame, gazetteer: DataFrame, registry: DataFrame,
                        city: str | None = None) -> DataFrame:
    """Per hotel, month and currency: offers, lowest, average and highest nightly rate.

    Rows pass the read-side gate (and the city with its aliases when one is
    given) and need a positive rate and a check-in date.  Rates are kept in
    the currency they were stored in, trimmed and upper-cased, so a hotel
    priced in two currencies has two series.  The city is the canonical
    one.  Aggregation combines map-side, so a hotel holding a large share of
    all rows is reduced per task before the exchange.
    """
    gaz = Gazetteer(gazetteer)
    base = analytic_base(offers, gazetteer, registry, city).filter(
        (F.col("nightly_rate") > 0) & F.col("checkin_date").isNotNull())
    keyed = base.select(
        "hotel_name", gaz.normalize(F.col("city")).alias("city"),
        F.date_format("checkin_date", "yyyy-MM").alias("month"),
        F.upper(F.trim(F.coalesce(F.col("currency"), F.lit("")))).alias("currency"), "nightly_rate")
    return keyed.groupBy("hotel_name", "city", "month", "currency").agg(
        F.count(F.lit(1)).alias("offers"),
        F.min("nightly_rate").alias("min_rate"),
        round_half_up(F.avg("nightly_rate"), 2).alias("avg_rate"),
        F.max("nightly_rate").alias("max_rate"),
    )


OFFER_CONTENT = ("hotel_name", "source", "city", "checkin_date", "checkout_date", "nightly_rate", "currency",
                 "room_type", "url")


def duplicate_offers(offers: DataFrame) -> DataFrame:
    """Offers stored more than once: the same content under several ids.

    Collection runs append without de-duplication, so the same offer seen
    again is stored again and counts again as a check-in.  Rows are grouped
    on their content (every column except id, collection time and raw
    extras); groups with more than one row are reported with the number of
    copies and the first and last collection times.  The grouping combines
    map-side first, so a hotel holding many rows never lands in one task
    whole.
    """
    return (offers.groupBy(*OFFER_CONTENT)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("scraped_at").alias("first_scraped_at"),
                 F.max("scraped_at").alias("last_scraped_at"))
            .filter(F.col("copies") > 1))


DUPLICATE_OFFERS_SQL = """
SELECT hotel_name, source, city, checkin_date, checkout_date, nightly_rate, currency, room_type, url,
       count(*) AS copies, min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at
FROM offers
GROUP BY hotel_name, source, city, checkin_date, checkout_date, nightly_rate, currency, room_type, url
HAVING count(*) > 1
"""

JUNK_SQL = "('unknown', 'n/a', 'na', 'none', 'null', '-', '—', 'not available', 'unnamed')"

QUALITY_WHERE_SQL = f"""
    hotel_name IS NOT NULL AND city IS NOT NULL AND source IS NOT NULL
    AND lower(hotel_name) NOT IN {JUNK_SQL}
    AND lower(city) NOT IN {JUNK_SQL}
    AND city <> ''
    AND source <> 'unknown'
    AND source NOT IN (SELECT source FROM source_registry WHERE kind = 'catalogue')
"""

MARISPORT_WHERE_SQL = """
    lower(city) IN (
        SELECT alias FROM gazetteer WHERE city = (SELECT city FROM gazetteer WHERE alias = 'marisport')
        UNION ALL
        SELECT lower(city) FROM gazetteer WHERE alias = 'marisport')
"""

MARISPORT_BASE_SQL = f"WITH base AS (SELECT * FROM offers WHERE {QUALITY_WHERE_SQL} AND {MARISPORT_WHERE_SQL})"

TOP_HOTELS_SQL = MARISPORT_BASE_SQL + """
SELECT hotel_name, city, count(*) AS checkin_count,
       coalesce(floor(avg(nightly_rate) * 100 + 0.5) / 100, 0.0) AS avg_nightly_rate,
       coalesce(floor(avg(guest_score) * 100 + 0.5) / 100, 0.0) AS avg_guest_score
FROM base GROUP BY hotel_name, city
ORDER BY checkin_count DESC, hotel_name, city LIMIT 10
"""

RANK_LEADERBOARD_SQL = MARISPORT_BASE_SQL + """,
top AS (
    SELECT hotel_name, city, count(*) AS checkin_count,
           coalesce(floor(avg(nightly_rate) * 100 + 0.5) / 100, 0.0) AS avg_nightly_rate,
           coalesce(floor(avg(guest_score) * 100 + 0.5) / 100, 0.0) AS avg_guest_score
    FROM base GROUP BY hotel_name, city
    ORDER BY checkin_count DESC, hotel_name, city LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY checkin_count DESC, hotel_name, city) AS INTEGER) AS position,
       hotel_name, city, checkin_count, avg_nightly_rate, avg_guest_score,
       checkin_count * 100.0 / max(checkin_count) OVER () AS pct_of_leader
FROM top
"""

TOP_HOTELS_LATEST_SQL = """
SELECT hotel_name, count(*) AS checkin_count,
       arg_max(city, id) AS city, arg_max(source, id) AS source,
       arg_max(nightly_rate, id) AS nightly_rate, arg_max(guest_score, id) AS guest_score
FROM offers WHERE lower(city) = 'marisport'
GROUP BY hotel_name
ORDER BY checkin_count DESC, min(id) LIMIT 10
"""

MONTHLY_CHECKINS_SQL = MARISPORT_BASE_SQL + """
SELECT strftime(checkin_date, '%Y-%m') AS month, count(*) AS checkins, count(DISTINCT hotel_name) AS unique_hotels
FROM base WHERE year(checkin_date) = 2026
GROUP BY 1 ORDER BY 1
"""

CHECKIN_TOTALS_SQL = """
SELECT count(*) AS total_checkins, count(DISTINCT hotel_name) AS total_unique_hotels,
       count(DISTINCT city) AS total_cities
FROM offers WHERE lower(city) = 'marisport' AND year(checkin_date) = 2026
"""

OVERVIEW_KPIS_SQL = MARISPORT_BASE_SQL + """
SELECT count(*) AS total_records, count(DISTINCT hotel_name) AS total_hotels, count(DISTINCT city) AS total_cities,
       coalesce(floor(avg(nightly_rate) * 100 + 0.5) / 100, 0.0) AS avg_nightly_rate,
       coalesce(floor(min(nightly_rate) * 100 + 0.5) / 100, 0.0) AS min_nightly_rate,
       coalesce(floor(max(nightly_rate) * 100 + 0.5) / 100, 0.0) AS max_nightly_rate,
       coalesce(floor(avg(guest_score) * 100 + 0.5) / 100, 0.0) AS avg_guest_score
FROM base
"""

RECORDS_BY_SOURCE_SQL = MARISPORT_BASE_SQL + "SELECT source, count(*) AS records FROM base GROUP BY source"

BEST_RATED_SQL = MARISPORT_BASE_SQL + """
SELECT hotel_name, city,
       coalesce(floor(avg(guest_score) * 100 + 0.5) / 100, 0.0) AS avg_guest_score,
       coalesce(floor(avg(nightly_rate) * 100 + 0.5) / 100, 0.0) AS avg_nightly_rate,
       max(review_count) AS review_count, count(*) AS checkin_count
FROM base GROUP BY hotel_name, city
HAVING max(review_count) >= 50
ORDER BY avg(guest_score) DESC NULLS LAST, hotel_name, city LIMIT 10
"""

BEST_VALUE_SQL = MARISPORT_BASE_SQL + """
SELECT hotel_name, city,
       floor(avg(guest_score) / avg(nightly_rate) * 100 * 1000 + 0.5) / 1000 AS value_score,
       coalesce(floor(avg(guest_score) * 100 + 0.5) / 100, 0.0) AS avg_guest_score,
       coalesce(floor(avg(nightly_rate) * 100 + 0.5) / 100, 0.0) AS avg_nightly_rate,
       count(*) AS checkin_count
FROM base WHERE nightly_rate > 0
GROUP BY hotel_name, city
HAVING avg(guest_score) >= 7
ORDER BY value_score DESC NULLS LAST, hotel_name, city LIMIT 10
"""

CHEAPEST_OFFERS_SQL = MARISPORT_BASE_SQL + """
SELECT id, hotel_name, city, source, nightly_rate, currency, guest_score
FROM base WHERE nightly_rate > 0 AND guest_score >= 8.0
ORDER BY nightly_rate, id LIMIT 10
"""

BROWSE_OFFERS_SQL = MARISPORT_BASE_SQL + """
SELECT id, hotel_name, source, city, checkin_date, nightly_rate, scraped_at
FROM base ORDER BY scraped_at DESC, id DESC LIMIT 25 OFFSET 50
"""

COUNT_OFFERS_SQL = MARISPORT_BASE_SQL + "SELECT count(*) AS total FROM base WHERE source = 'stayfinder'"

OVERVIEW_WINNERS_SQL = MARISPORT_BASE_SQL + """,
groups AS (
    SELECT hotel_name, city, count(*) AS n, avg(nightly_rate) AS ar, avg(guest_score) AS gs,
           max(review_count) AS mr
    FROM base GROUP BY hotel_name, city),
most AS (
    SELECT 'most_checkins' AS category, hotel_name, city,
           coalesce(floor(ar * 100 + 0.5) / 100, 0.0) AS nightly_rate,
           coalesce(floor(gs * 100 + 0.5) / 100, 0.0) AS guest_score,
           n AS checkin_count, CAST(NULL AS DOUBLE) AS value_score
    FROM groups ORDER BY n DESC, hotel_name, city LIMIT 1),
cheap AS (
    SELECT 'cheapest' AS category, hotel_name, city, nightly_rate, guest_score,
           CAST(NULL AS BIGINT) AS checkin_count, CAST(NULL AS DOUBLE) AS value_score
    FROM base WHERE nightly_rate > 0 AND guest_score >= 8.0 ORDER BY nightly_rate, id LIMIT 1),
rated AS (
    SELECT 'best_rated' AS category, hotel_name, city,
           coalesce(floor(ar * 100 + 0.5) / 100, 0.0), coalesce(floor(gs * 100 + 0.5) / 100, 0.0),
           n, CAST(NULL AS DOUBLE)
    FROM groups WHERE mr >= 50 ORDER BY gs DESC NULLS LAST, hotel_name, city LIMIT 1),
vgroups AS (
    SELECT hotel_name, city, count(*) AS n, avg(nightly_rate) AS ar, avg(guest_score) AS gs
    FROM base WHERE nightly_rate > 0 GROUP BY hotel_name, city HAVING avg(guest_score) >= 7),
val AS (
    SELECT 'best_value' AS category, hotel_name, city,
           coalesce(floor(ar * 100 + 0.5) / 100, 0.0), coalesce(floor(gs * 100 + 0.5) / 100, 0.0),
           n, floor(gs / ar * 100 * 1000 + 0.5) / 1000 AS vs
    FROM vgroups ORDER BY vs DESC NULLS LAST, hotel_name, city LIMIT 1)
SELECT * FROM most UNION ALL SELECT * FROM cheap UNION ALL SELECT * FROM rated UNION ALL SELECT * FROM val
"""

ADD_REPORT_COLUMNS_SQL = """
SELECT id, CAST(checkout_date - checkin_date AS INTEGER) AS length_of_stay,
       CASE WHEN guest_score >= 8.5 THEN 'high' WHEN guest_score >= 7 THEN 'mid'
            WHEN guest_score IS NOT NULL THEN 'low' END AS score_band,
       strftime(checkin_date, '%b %Y') AS month_label
FROM offers
"""

SOURCE_INVENTORY_SQL = f"""
SELECT source, max(scraped_at) AS latest_scraped_at,
       count(*) FILTER (WHERE {QUALITY_WHERE_SQL}) AS usable_records
FROM offers GROUP BY source
"""


HOTEL_PRICE_HISTORY_SQL = MARISPORT_BASE_SQL + """
SELECT hotel_name, 'Marisport' AS city, strftime(checkin_date, '%Y-%m') AS month,
       upper(trim(coalesce(currency, ''))) AS currency, count(*) AS offers, min(nightly_rate) AS min_rate,
       floor(avg(nightly_rate) * 100 + 0.5) / 100 AS avg_rate, max(nightly_rate) AS max_rate
FROM base WHERE nightly_rate > 0 AND checkin_date IS NOT NULL
GROUP BY ALL
"""

"""Hotels across sites, crawl gaps and selector health on small made-up tables with written-out answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lodgeflow.operators import extract as E
from lodgeflow.operators import market as M
from lodgeflow.operators import planning as P
from lodgeflow.operators.quality import quality_filter
from lodgeflow.plans import dashboard as D
from lodgeflow.plans import ingest as I
from lodgeflow.sources.tables import FX_RATES, LISTING_PAGES, OFFERS, Tables

SEEN = dt.datetime(2026, 3, 1, 12)
STAY = dt.date(2026, 5, 1), dt.date(2026, 5, 3)


def offers(spark, *rows):
    """Offers from dicts; what a dict leaves out has a usual value."""
    usual = {"source": "stayfinder", "city": "Marisport", "checkin_date": STAY[0], "checkout_date": STAY[1], "scraped_at": SEEN,
             "currency": "USD"}
    full = [{"id": i, **usual, **row} for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(name) for name in OFFERS.names) for r in full], OFFERS)


def test_directory_merges_spellings_and_detail_pages(spark, tables):
    later = SEEN + dt.timedelta(days=1)
    stored = offers(
        spark, {"hotel_name": "Café  Inn", "url": "u1", "address": " 1 Road "}, {"hotel_name": "Cafe\u0301 Inn", "source": " MapStay "},
        {"hotel_name": "CAFÉ INN", "scraped_at": later, "address": " "}, {"hotel_name": " N/A "}, {"hotel_name": "Café Inn", "city": "Kandor"})
    details = spark.createDataFrame(
        [(1, "u1", SEEN, "old", ["Pool"], 1.0, 2.0), (2, "u1", later, "", ["Bar", "Pool"], None, None), (3, "u2", later, "other", [], 5.0, 5.0)],
        "page_id long, url string, fetched_at timestamp, description string, facilities array<string>, latitude double, longitude double")
    found = {r["city"]: r for r in M.hotel_directory(M.hotel_offers(stored, tables.gazetteer, tables.source_registry), details).collect()}
    assert sorted(found) == ["Kandor", "Marisport"]
    assert tuple(found["Marisport"]) == ("café inn", "Marisport", "Café Inn", ["mapstay", "stayfinder"], 3, SEEN, later, "1 Road", "old",
                                         ["Bar", "Pool"], 1.0, 2.0)
    assert found["Kandor"]["facilities"] == [] and found["Kandor"]["description"] is None


def test_prices_of_sites_in_dollars(spark, tables):
    rates = spark.createDataFrame([("EUR", "2026-03", 1.25), ("EUR", "2026-03", 1.25), ("EUR", "2026-05", 9.0)], FX_RATES)
    stored = offers(
        spark, {"hotel_name": "A", "nightly_rate": 10.0}, {"hotel_name": "A", "nightly_rate": 100.0, "scraped_at": SEEN + dt.timedelta(1)},
        {"hotel_name": "a", "nightly_rate": 60.0, "currency": "€", "source": "mapstay"},
        {"hotel_name": "A", "nightly_rate": 5.0, "currency": "XYZ", "source": "tripnest"}, {"hotel_name": "B", "nightly_rate": 5.0})
    assert [r["rate_usd"] for r in M.with_dollar_rates(stored, rates).orderBy("id").collect()] == [10.0, 100.0, 75.0, None, 5.0]
    compared = M.site_prices(M.hotel_offers(stored, tables.gazetteer, tables.source_registry), rates).collect()
    assert [tuple(r) for r in compared] == [("a", "Marisport", *STAY, 2, "mapstay", 75.0, 100.0, 25.0)]


def test_market_report_counts_republished_figures_once(spark, tables):
    official = spark.createDataFrame(
        [("H", "Kandor District", 2026, 5, 50.0, 10), ("H", "Kandor", 2026, 5, 50.0, 10), ("I", "Kandor", 2026, 5, None, 5),
         ("H", "Kandor", 2026, None, 1.0, 1), ("H", "Nowhere", 2026, 5, 1.0, 1)],
        "hotel_name string, city string, year int, month int, occupancy_pct double, room_nights long")
    stored = offers(spark, {"hotel_name": "A"}, {"hotel_name": "A"}, {"hotel_name": "a"}, {"hotel_name": "A", "checkin_date": None})
    found = sorted(tuple(r) for r in M.city_market(stored, official, tables.gazetteer).collect())
    assert found == [("Kandor", "2026-05", 0, 0, 50.0, 15), ("Marisport", "2026-05", 3, 2, None, None)]


def test_reviews_of_one_hotel_on_two_sites(spark):
    reviews = spark.createDataFrame([("a", "u", 8.0), ("a", "u", 0.0), ("b", "v", 7.0), ("b", "w", None)], "source string, hotel_url string, score double")
    details = spark.createDataFrame([(1, "a", "u", SEEN, "Inn"), (2, "b", "v", SEEN, "INN"), (3, "b", "v", SEEN, "")],
                                    "page_id long, source string, url string, fetched_at timestamp, hotel_name string")
    found = sorted(tuple(r) for r in M.reviews_by_hotel(reviews, details).collect())
    assert found == [("a", "inn", 2, 1, 8.0, 2), ("b", "inn", 1, 1, 7.0, 2), ("b", "w", 1, 0, 0.0, 1)]


def test_gaps_end_at_a_last_page(spark, tables):
    plan = spark.createDataFrame([(r, "s", "Kandor", *STAY, page, f"u{r}{page}") for r, page in ((2, 0), (1, 0), (1, 1), (1, 2), (1, 3))],
                                 "request_id long, source string, city string, checkin_date date, checkout_date date, page_no int, url string")
    captures = spark.createDataFrame(
        [("s", " kandor ", *STAY, 0, False, None, None), ("s", "Kandor", *STAY, 1, True, 3, "enabled"), ("s", "Kandor", *STAY, 2, True, 3, "absent")],
        "source string, search_city string, checkin_date date, checkout_date date, page_no int, fetch_ok boolean, n_items int, next_state string")
    found = P.crawl_gaps(plan, captures, tables.gazetteer).select("page_no", "requests", "failed_captures", "url").collect()
    assert [tuple(r) for r in found] == [(0, 2, 1, "u10")]


def test_selector_health_counts_places(spark):
    profiles = spark.createDataFrame([("s", "item", "li", "text", None), ("s", "name", "b", "text", None), ("s", "next", ".next", "state", None)],
                                     "source string, field string, selector string, mode string, attr string")
    page = (1, 1, 0, "search", SEEN, True, "s", "u", "Kandor", *STAY, "<ul><li><b></b></li><li>x</li></ul>")
    pages = spark.createDataFrame([page, (2, *page[1:-1], None)], LISTING_PAGES)
    found = {r["field"]: tuple(r)[1:] for r in E.selector_health(pages, profiles).collect()}
    assert found == {"item": ("2026-03", "item", 1, 1, 1.0), "name": ("2026-03", "name", 2, 1, 0.5), "next": ("2026-03", "next", 1, 0, 0.0)}


def test_valid_offers_by_canonical_city(spark, tables):
    stored = offers(spark, {"hotel_name": "A", "city": " MARISPORT "}, {"hotel_name": "A"}, {"hotel_name": None})
    errors = F.when(F.col("hotel_name").isNull(), F.array(F.lit("name"))).otherwise(F.array().cast("array<string>"))
    assert [tuple(r) for r in M.valid_offer_counts(stored, errors, tables.gazetteer).collect()] == [("stayfinder", "Marisport", 2)]


def test_price_changes_within_one_history(spark, tables):
    at = lambda day: SEEN + dt.timedelta(day)
    stored = offers(
        spark, {"hotel_name": "Tea Inn", "nightly_rate": 100.0}, {"hotel_name": "tea  inn", "nightly_rate": 100.0, "scraped_at": at(1)},
        {"hotel_name": "TEA INN", "nightly_rate": 80.0, "scraped_at": at(2), "source": " StayFinder ", "currency": "US$"},
        {"hotel_name": "Tea Inn", "nightly_rate": 120.0, "scraped_at": at(2)}, {"hotel_name": "Tea Inn", "nightly_rate": 0.0, "scraped_at": at(3)},
        {"hotel_name": "Tea Inn", "nightly_rate": 90.0, "scraped_at": at(4), "currency": "EUR"},
        {"hotel_name": "Tea Inn", "nightly_rate": 70.0, "scraped_at": at(4), "source": "mapstay"},
        {"hotel_name": "Tea Inn", "nightly_rate": 60.0, "scraped_at": at(4), "checkout_date": STAY[0]})
    found = M.price_changes(M.hotel_offers(stored, tables.gazetteer, tables.source_registry)).orderBy("id").collect()
    assert [(r.id, r.source, r.previous_rate, r.nightly_rate, r.change_pct, r.previous_seen_at) for r in found] == [
        (2, "stayfinder", 100.0, 80.0, -20.0, at(1)), (3, "stayfinder", 80.0, 120.0, 50.0, at(2))]


def test_unverified_offers_are_settled_by_the_hotels_other_offers(spark, tables):
    yes = {"location_verified": True}
    stored = offers(
        spark, {"hotel_name": "Tea Inn", **yes}, {"hotel_name": "TEA  INN ", "city": "marisport city"}, {"hotel_name": "Tea Inn", "city": "Kandor"},
        {"hotel_name": "Tea Inn", "city": " n/a ", **yes}, {"hotel_name": "Bay House", **yes}, {"hotel_name": "Bay House", "city": "Kandor", **yes},
        {"hotel_name": "Bay House", "city": None}, {"hotel_name": "Bay House", "city": "KANDOR"}, {"hotel_name": "Lone House"},
        {"hotel_name": "unknown"}, {"hotel_name": "Tea Inn", "source": "tourstat", "city": ""}, {"hotel_name": "Tea Inn", "source": "nosuchsite"})
    found = M.rescue_offers(stored, tables.gazetteer, tables.source_registry).orderBy("id").collect()
    assert [(r.id, r.outcome, r.known_city) for r in found] == [
        (1, "confirmed", "Marisport"), (2, "unresolved", None), (3, "filled", "Marisport"), (6, "unresolved", None), (7, "confirmed", "Kandor"),
        (8, "unresolved", None)]


def test_review_job_against_its_reviews(spark, tables, mid_dir):
    t = Tables(spark, mid_dir)
    scores = {}
    for r in E.extract_reviews(t.listing_pages, t.extract_profiles).collect():
        scores.setdefault(r.hotel_url, []).append(r.score or 0)
    hotels = {r.url for r in E.extract_details(t.listing_pages, t.extract_profiles).collect() if r.url is not None}
    found = {r.url: r for r in I.run_ingest_reviews(spark, mid_dir).collect()}
    assert found.keys() == hotels
    for url, r in found.items():
        own = scores.get(url, [])
        rated = [s for s in own if s > 0]
        assert (r.total_reviews, r.reviews_with_scores) == (len(own), len(rated))
        assert abs(r.average_score - (sum(rated) / len(rated) if rated else 0)) <= 0.0051


def test_approximate_hotels_stay_near_the_exact_count(spark, mid_dir):
    t = Tables(spark, mid_dir)
    exact = {r.month: (r.rows, r.hotels) for r in quality_filter(t.offers, t.source_registry).where("checkin_date IS NOT NULL").groupBy(
        F.date_format("checkin_date", "yyyy-MM").alias("month")).agg(F.count("*").alias("rows"), F.countDistinct("hotel_name").alias("hotels")).collect()}
    found = {r.month: r for r in D.run_approx_monthly_hotels(spark, mid_dir).collect()}
    assert {month: r.checkins for month, r in found.items()} == {month: rows for month, (rows, _) in exact.items()}
    near = [abs(r.approx_hotels - exact[month][1]) <= 0.05 * exact[month][1] for month, r in found.items()]
    assert sum(near) >= 0.95 * len(near) and all(r.approx_hotels <= r.checkins for r in found.values())

"""Extraction from hand-written pages.

Every page below is made up for these tests: invented hotels on invented
sites, with deliberately broken markup where a case needs it.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodgeflow.functions.places import Gazetteer
from lodgeflow.operators import extract as E
from lodgeflow.plans import extraction as X
from lodgeflow.sources.tables import LISTING_PAGES

FETCHED = dt.datetime(2026, 3, 1, 12, 0)

CARDS_BY_ATTRIBUTE = """<html><body><div id='search_results'>
<div data-testid="property-card"><a data-testid="title-link" href="/hotel/palm-house.html">
<div data-testid="title"> Palm  House &amp; Spa </div></a>
<span data-testid="price-and-discounted-price">US$ 150</span>
<div data-testid="review-score"><div class="score">8.7</div><div>1,250 reviews</div></div>
<span data-testid="address">12 Beach Road, Marisport</span><span class="room">Deluxe Room</span></div>
<div data-testid="property-card"><script type="application/ld+json">[{"@type": "Restaurant", "address": "1 Lake Drive, Eastmere"},
{"@type": "Hotel", "geo": {"latitude": 7.5, "longitude": 80.25},
 "address": {"streetAddress": "4 Temple Lane", "addressLocality": "Coral Bay", "addressRegion": "South"}}]</script>
<script type="application/ld+json">{not json</script>
<a data-testid="title-link" href="https://stayfinder.example/hotel/quiet-nook"><div data-testid="title">Quiet Nook</div></a>
<span data-testid="price-and-discounted-price">Rs. 25,000</span>
<div data-testid="review-score"><div class="score">4.5/5</div><div>No reviews yet</div></div>
<span data-testid="address"></span></div>
<div data-testid="property-card"><div data-testid="title">Unknown</div></div>
<div data-testid="property-card"><span data-testid="price-and-discounted-price">$40</span></div>
<div data-testid="property-card"><div data-testid="title">Hidden Gem</div>
<p>Lovely stay near Kandor lake<p>with views</div>
</div><button class="pagination-next" disabled>Next</button></body></html>"""

CARDS_BY_CLASS = """<html><body><ul class='results'><li class="PropertyCard"><h3 class="PropertyCard__Name">  tea  view inn  </h3>
<a class="PropertyCard__Link" href="/hotel/tea-view-inn.html">view</a><div class="PropertyCard__Price"><span>€1.234,50</span></div>
<span class="ReviewScore">85%</span><span class="ReviewCount">(368)</span><p class="Address">3 Hill Street, Tea Hills<br></li>
<li class="PropertyCard"><h3 class="PropertyCard__Name">Broken Card"""

DETAIL = """<html><body><div id="hp"><h1 class="pp-header__title"> Palm House </h1>
<span class="hp_address_subtitle">12 Beach Road, Marisport</span><div class="review-score-badge">Excellent 8.8</div>
<div id="property_description_content"><p>Quiet <b>garden</b> rooms.</p></div>
<ul class="facilities"><li>Pool</li><li> </li><li>Free WiFi</li></ul>
<a class="map-link" href="https://maps.example/place/@6.9271,79.8612,15z">map</a></div></body></html>"""

REVIEWS = """<html><body><div id="review_list">
<div class="review_item"><p class="reviewer_name">Guest A</p><div class="review-score">4.5/5</div>
<p class="review_date">Reviewed: July 15, 2025</p><h3 class="review_title">Great</h3><p class="review_text">Lovely</p></div>
<div class="review_item"><p class="reviewer_name"> </p><div class="review-score">9</div></div>
<div class="review_item"><p class="reviewer_name">Guest B</p><div class="review-score">85</div>
<p class="review_date">yesterday</p></div>
<div class="review_item"><p class="reviewer_name">Guest C</p><div class="review-score">Superb</div>
<p class="review_date">03/04/2025</p></div></div></body></html>"""

MAP_PAGE = """<html><body><script>window.__APP_STATE__ = {"a": {"hotels": [{"name": "Cove Lodge", "rating": 12,
"displayPrice": "$1,220", "address": "5 Bay Road, Sandcove"}, {"title": "Hut", "rating": 7},
{"name": "Far Away Inn", "price": "$50", "address": "somewhere"}, {"name": "Ridge Inn Highpeak", "userRating": 8.1}]}};</script>
<script>AF_initDataCallback({data: [{"name": "Lake Pearl", "price": 45.0, "formattedAddress": ""}, {"name": "Lakeside Pearl", "price": "$45"}]});</script>
</body></html>"""

TEXT_CARDS = """<html><body><main><div class="card">Cove Lodge · 8.2 · Sandcove</div>
<div class="card">cove lodge · 8.0 · Sandcove</div><div class="card">Nowhere Inn · 7 · the hills</div>
<div class="card">Abc</div><div class="card">Ridge Inn — near Highpeak</div></main></body></html>"""


def page(page_id, source, html, kind="search", search_id=None, page_no=0, ok=True, city="Marisport",
         fetched=FETCHED, url="https://x.example/p"):
    return (page_id, search_id, page_no, kind, fetched, ok, source, url, city, dt.date(2026, 7, 1),
            dt.date(2026, 7, 3), html)


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        page(1, "stayfinder", CARDS_BY_ATTRIBUTE, search_id=10),
        page(2, "islandtrips", CARDS_BY_CLASS, search_id=11),
        page(3, "stayfinder", "<html><body><div data-testid='property-card'><div data-testid='title'>X", search_id=12),
        page(4, "stayfinder", DETAIL, kind="detail", url="https://stayfinder.example/hotel/palm-house.html"),
        page(5, "stayfinder", REVIEWS, kind="reviews", url="https://stayfinder.example/hotel/palm-house.html/reviews?page=1"),
        page(6, "mapstay", MAP_PAGE, search_id=13),
        page(7, "mapstay", TEXT_CARDS, search_id=14),
        page(8, "nosuchsite", CARDS_BY_ATTRIBUTE, search_id=15),
    ]
    return spark.createDataFrame(rows, LISTING_PAGES)


def by_key(rows, *key):
    return {tuple(r[k] for k in key): r for r in rows}


def test_records(pages, tables):
    recs = by_key(E.extract_records(pages, tables.extract_profiles).collect(), "page_id", "item_pos")
    assert set(k[0] for k in recs) == {1, 2, 3, 7}         # unknown source: no profile; page 6 has no cards
    first = recs[(1, 0)]
    assert first["name"] == "Palm  House & Spa"             # entities decoded, inner spaces kept
    assert first["url"] == "/hotel/palm-house.html"
    assert first["review_count"] == "1,250 reviews"
    assert recs[(1, 2)]["name"] == "Unknown"
    assert recs[(1, 3)]["name"] is None
    assert recs[(2, 0)]["address"] == "3 Hill Street, Tea Hills"   # unclosed tag tolerated
    assert (2, 1) in recs and recs[(2, 1)]["name"] == "Broken Card"
    assert recs[(3, 0)]["name"] == "X"                       # truncated page keeps what was read


def test_records_in_sql(spark, small_dir):
    rows = lambda frame: sorted(map(tuple, frame.collect()))
    assert rows(X.run_select_listing_cards(spark, small_dir)) == rows(X.run_extract_records(spark, small_dir)) != []


def test_listings(pages, tables):
    got = by_key(E.extract_listings(pages, tables.extract_profiles, tables.gazetteer, tables.source_registry)
                 .collect(), "page_id", "item_pos")
    assert (1, 2) not in got and (1, 3) not in got           # junk and nameless cards are dropped
    palm = got[(1, 0)]
    assert palm["hotel_name"] == "Palm House & Spa"
    assert palm["url"] == "https://stayfinder.example/hotel/palm-house.html"
    assert (palm["nightly_rate"], palm["currency"], palm["guest_score"], palm["review_count"]) == (150.0, "USD", 8.7, 1250)
    assert (palm["city"], palm["location_verified"]) == ("Marisport", True)
    nook = got[(1, 1)]                                       # empty CSS address: JSON-LD decides
    assert (nook["city"], nook["address"]) == ("Coral Bay", "4 Temple Lane, Coral Bay, South")
    assert (nook["nightly_rate"], nook["currency"], nook["guest_score"]) == (25000.0, "LKR", 9.0)
    gem = got[(1, 4)]                                        # card text decides and fills the address
    assert (gem["city"], gem["location_verified"]) == ("Kandor", True)
    assert gem["address"].startswith("Hidden Gem Lovely stay near Kandor lake")
    tea = got[(2, 0)]
    assert (tea["hotel_name"], tea["nightly_rate"], tea["currency"], tea["guest_score"], tea["review_count"]) == \
        ("tea view inn", 1.2345, "EUR", 8.5, 368)
    assert tea["room_type"] == ""


def test_jsonld(pages, tables):
    got = by_key(E.extract_jsonld_locations(pages, tables.extract_profiles).collect(), "page_id", "item_pos")
    assert list(got) == [(1, 1)]
    ld = got[(1, 1)]
    assert (ld["address"], ld["locality"], ld["latitude"], ld["longitude"]) == \
        ("4 Temple Lane, Coral Bay, South", "Coral Bay", 7.5, 80.25)


def test_details_and_coordinates(pages, tables):
    d = E.extract_details(pages, tables.extract_profiles).collect()
    assert len(d) == 1
    row = d[0]
    assert (row["hotel_name"], row["address"], row["guest_score"]) == ("Palm House", "12 Beach Road, Marisport", 8.8)
    assert row["description"] == "Quietgardenrooms."         # text nodes are joined with no separator
    assert row["facilities"] == ["Pool", "Free WiFi"]
    assert (row["latitude"], row["longitude"]) == (6.9271, 79.8612)


def test_reviews(spark, pages, tables):
    got = by_key(E.extract_reviews(pages, tables.extract_profiles).collect(), "review_pos")
    assert sorted(got) == [(0,), (2,), (3,)]                 # nameless reviewer dropped
    a = got[(0,)]
    assert (a["score"], a["review_date"], a["hotel_url"]) == \
        (9.0, dt.date(2025, 7, 15), "https://stayfinder.example/hotel/palm-house.html")
    assert (got[(2,)]["score"], got[(2,)]["review_date"]) == (10.0, dt.date(2026, 2, 28))
    assert (got[(3,)]["score"], got[(3,)]["review_date"]) == (0.0, dt.date(2025, 4, 3))
    hist = {(r["bucket"]): r["reviews"] for r in E.review_histogram(E.extract_reviews(pages, tables.extract_profiles))
            .collect()}
    assert hist == {9: 1, 10: 1}
    details = E.extract_details(pages, tables.extract_profiles)
    summary = E.review_summary(details, E.extract_reviews(pages, tables.extract_profiles)).first()
    assert (summary["total_reviews"], summary["reviews_with_scores"], summary["average_score"]) == (3, 2, 9.5)


def test_embedded_offers(pages, tables):
    got = by_key(E.extract_embedded_offers(pages, tables.extract_profiles, tables.gazetteer).collect(),
                 "page_id", "position")
    # 'Hut' is too short to count; 'Far Away Inn' and 'Lake Pearl' name no city
    assert sorted(got) == [(6, 0), (6, 2), (6, 4)]
    cove = got[(6, 0)]
    assert (cove["city"], cove["nightly_rate"], cove["guest_score"]) == ("Sandcove", 1220.0, 10.0)
    ridge = got[(6, 2)]
    assert (ridge["city"], ridge["address"], ridge["nightly_rate"]) == ("Highpeak", "Highpeak, Ceylara", 0.0)
    pearl = got[(6, 4)]
    assert (pearl["hotel_name"], pearl["city"], pearl["nightly_rate"]) == ("Lakeside Pearl", "Lakeside", 45.0)


def test_text_cards(pages, tables):
    got = E.extract_text_cards(pages, tables.extract_profiles, tables.gazetteer).collect()
    kept = sorted((r["page_id"], r["card_pos"], r["hotel_name"], r["city"]) for r in got)
    assert kept == [(7, 0, "Cove Lodge", "Sandcove"), (7, 4, "Ridge Inn", "Highpeak")]


def test_pagination(spark, tables):
    rows = []
    nxt = '<button class="pagination-next">Next</button>'
    off = '<button class="pagination-next disabled">Next</button>'
    card = '<div data-testid="property-card"><div data-testid="title">A</div></div>'
    html = lambda n: f"<html><body>{card}{n}</body></html>"
    # search 1: pages 0 and 1 chain, page 1 says it is last, page 2 is ignored
    rows += [page(100, "stayfinder", html(nxt), search_id=1, page_no=0),
             page(101, "stayfinder", html(off), search_id=1, page_no=1),
             page(102, "stayfinder", html(nxt), search_id=1, page_no=2)]
    # search 2: page 0 captured twice (earliest wins), page 1 empty stops the walk
    rows += [page(200, "stayfinder", html(nxt), search_id=2, page_no=0, fetched=FETCHED + dt.timedelta(hours=1)),
             page(201, "stayfinder", html(nxt), search_id=2, page_no=0),
             page(202, "stayfinder", "<html><body>captcha</body></html>", search_id=2, page_no=1)]
    # search 3: page 0 failed; search 4: page 1 missing
    rows += [page(300, "stayfinder", None, search_id=3, page_no=0, ok=False),
             page(301, "stayfinder", html(nxt), search_id=3, page_no=1),
             page(400, "stayfinder", html(nxt), search_id=4, page_no=0),
             page(402, "stayfinder", html(nxt), search_id=4, page_no=2)]
    pages = spark.createDataFrame(rows, LISTING_PAGES)
    got = sorted(tuple(r) for r in E.trim_pagination(E.scan_all_search_captures(pages, tables.extract_profiles))
                 .collect())
    assert got == [(1, 0, 100, False), (1, 1, 101, True), (2, 0, 201, True), (4, 0, 400, True)]


def test_extraction_health(spark, tables):
    nameless = '<html><body><div data-testid="property-card"><b>x</b></div></body></html>'
    blob = '<script>window.__APP_STATE__ = {"a": [{"name": "Palm House", "rating": 4, "address": "1 Road, Marisport"}]};</script>'
    html = {"stayfinder": [CARDS_BY_ATTRIBUTE, nameless, nameless + " " * 10_001, None],
            "mapstay": [f"<html><body>{blob}</body></html>", '<div class="card">Tea Inn · Kandor</div>', '<div class="card">Tea Inn</div>']}
    captures = [(source, text) for source, texts in html.items() for text in texts]
    frame = spark.createDataFrame([(i, 1, i, "search", FETCHED, text is not None, source, "u", "Marisport", None, None, text)
                                   for i, (source, text) in enumerate(captures)], LISTING_PAGES)
    found = E.extraction_health(frame, tables.extract_profiles, tables.gazetteer)
    assert sorted(map(tuple, found.collect())) == [("mapstay", 3, 2, 2 / 3, 0), ("stayfinder", 4, 1, 0.25, 1)]


def test_places_of_cards_are_looked_up_once(spark, tables):
    """Regular expressions over names and addresses, and JSON-LD texts, are evaluated once however often their result is used."""
    gaz, c = Gazetteer(tables.gazetteer), F.col
    rows = spark.createDataFrame([("Inn, Marisport", None, None), (None, "by Velmar road, Marisport", []), ("x", "", [None, "{", '{"address": "A"}']), (None, None, ["[]"])],
                                 "address string, name string, blocks array<string>")
    read = rows.select(E.first_nonempty(gaz.match_text(c("address")), gaz.match_text(c("name")), F.lit(None)).alias("city"), E.jsonld_location(c("blocks")).alias("ld"))
    plan = read._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("regexp_extract_all"), plan.count("from_json")) == (2, 2)
    assert [(r.city, r.ld and tuple(r.ld)) for r in read.collect()] == [
        ("Marisport", None), ("Marisport", None), ("", (True, "A", None, None, None)), ("", (False, None, None, None, None))]

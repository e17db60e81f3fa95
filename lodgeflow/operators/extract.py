"""Extraction jobs over captured listing pages: cards, JSON-LD, details, reviews, pagination.

Each page is parsed once (:func:`lodgeflow.sources.pages.scan_pages`), and
the raw strings it yields are typed and cleaned here with native column
expressions.  Page context (source, searched city, stay dates, capture
time) is carried through the parse, so no job joins back to the page
table.  Nothing here groups or shuffles except pagination, which windows
over one search's pages, and the review summary, which aggregates by
hotel.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import udtf

from lodgeflow.functions.common import JUNK_WORDS, computed_once, round_half_up
from lodgeflow.functions.html import parse_html
from lodgeflow.functions.places import Gazetteer, strip_ws, url_text, with_places
from lodgeflow.functions import text as X
from lodgeflow.operators.quality import Registry
from lodgeflow.session import ship_package
from lodgeflow.sources.pages import card_values, explode_items, load_profiles, map_pages, scan_pages, selector_matches, visible_texts

SEARCH_FIELDS = {f: f for f in ("name", "url", "price", "score", "review_count", "address", "room_type")}
PAGE_CONTEXT = ("page_id", "search_id", "page_no", "source", "search_city", "checkin_date", "checkout_date",
                "fetched_at", "fetch_ok")
CARD_TEXT_CHARS = 800
CARD_ADDRESS_CHARS = 200


def pages_of_kind(pages: DataFrame, kind: str) -> DataFrame:
    return pages.filter((F.col("page_kind") == F.lit(kind)) & F.col("html").isNotNull())


# ---------------------------------------------------------------------------------
# Search pages
# ---------------------------------------------------------------------------------

def scan_search_pages(pages: DataFrame, profiles: DataFrame, with_candidates: bool = False,
                      with_failed: bool = False, only: tuple[str, ...] | None = None, with_texts: bool = False) -> DataFrame:
    """One row per search page: context, item count, next-control state and the raw cards.

    ``only`` names what is read of each card, among the search fields,
    ``card_text`` and ``jsonld``; by default everything.

    ``with_candidates`` also reads the hotel-like objects of JSON blobs in
    the page's scripts (map-site pages) in the same pass; ``with_texts``
    also the page's distinct visible texts; ``with_failed``
    keeps captures with no html as bare rows (for pagination).
    """
    extras = {}
    if with_candidates:
        extras["candidates"] = (T.ArrayType(HOTEL_CANDIDATE), lambda page: hotel_objects(find_blobs(page["html"])))
    if with_texts:
        extras["texts"] = (T.ArrayType(T.StringType()), lambda page: visible_texts(page["tree"]))
    search = pages.filter(F.col("page_kind") == F.lit("search"))
    if not with_failed:
        search = search.filter(F.col("html").isNotNull())
    return scan_pages(
        search, load_profiles(profiles), item_field="item", fields={f: f for f in SEARCH_FIELDS if only is None or f in only},
        page_fields={"next_state": "next"}, with_card_text=only is None or "card_text" in only,
        with_jsonld=only is None or "jsonld" in only, carry=PAGE_CONTEXT,
        extras=extras, keep_unparsed=with_failed)


def texts_without_profile(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """page_id, source and visible texts of the search pages that scan_search_pages() leaves out, as their site has no card selector."""
    known = [source for source, profile in load_profiles(profiles).items() if "item" in profile]
    others = pages_of_kind(pages, "search").filter(~F.coalesce(F.col("source").isin(known), F.lit(False)))
    texts = T.StructType([T.StructField("texts", T.ArrayType(T.StringType()))])
    return map_pages(others, ("page_id", "source"), texts, lambda page: [{"texts": visible_texts(parse_html(page["html"]))}])


def card_records(scanned: DataFrame) -> DataFrame:
    """One row per card of a search-page scan: page context, raw field strings, card text, JSON-LD."""
    return explode_items(scanned, *[c for c in PAGE_CONTEXT if c != "page_id"])


def extract_records(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Raw listing-card field strings, one row per item element of each search page."""
    return card_records(scan_search_pages(pages, profiles, only=tuple(SEARCH_FIELDS))).select(
        "page_id", "item_pos", "source", *SEARCH_FIELDS)


def register_card_function(spark: SparkSession, profiles: DataFrame, name: str = "listing_cards") -> None:
    """Make the cards of a page selectable in SQL, by a table function over its source and html.

    SELECT p.page_id, c.* FROM listing_pages p, LATERAL listing_cards(p.source, p.html) c
    """
    rules = load_profiles(profiles)
    ship_package(spark)

    @udtf(returnType="item_pos int, " + ", ".join(f"{field} string" for field in SEARCH_FIELDS))
    class ListingCards:
        def eval(self, source: str, html: str):
            yield from ((pos, *values) for pos, values in enumerate(card_values(html, rules.get(source, {}), "item", tuple(SEARCH_FIELDS))))

    spark.udtf.register(name, ListingCards)


# ---------------------------------------------------------------------------------
# JSON-LD
# ---------------------------------------------------------------------------------

JSONLD_SCHEMA = ("array<struct<`@type`:string, address:string, "
                 "geo:struct<latitude:double, longitude:double>>>")
JSONLD_ADDRESS_SCHEMA = "struct<streetAddress:string, addressLocality:string, addressRegion:string>"
JSONLD_TYPES = ("Hotel", "LodgingBusiness", "Place")


def _last_nonempty(values: Column) -> Column:
    kept = F.filter(values, lambda v: v.isNotNull() & (v != F.lit("")))
    return F.try_element_at(kept, F.lit(-1))


def jsonld_location(blocks: Column, clean: bool = True) -> Column:
    """Struct (counted, address, locality, latitude, longitude) from a card's JSON-LD blocks; NULL without blocks.

    Each block holds an object or a list of objects; invalid JSON counts
    for nothing.  Entries count when their ``@type`` is a lodging type or
    absent.  The address is a string, or street, locality and region joined
    by ', '; it and the locality are cleaned unless ``clean`` is off.
    Coordinates need both values non-zero.  Per field, the last
    non-empty value in document order wins.
    """
    entries = F.flatten(F.transform(
        F.coalesce(blocks, F.array().cast("array<string>")),
        lambda b: F.coalesce(F.from_json(b, JSONLD_SCHEMA), F.array().cast(JSONLD_SCHEMA))))
    counting = F.filter(entries, lambda e: e.isNotNull() & (
        e.getField("@type").isNull() | e.getField("@type").isin(*JSONLD_TYPES)))

    def text(value: Column) -> Column:
        return X.clean_text(value) if clean else value

    def parts(e: Column) -> Column:
        raw = e.getField("address")
        return computed_once(F.when(raw.startswith("{"), F.from_json(raw, JSONLD_ADDRESS_SCHEMA)), lambda obj: parts_of(e, raw, obj))

    def parts_of(e: Column, raw: Column, obj: Column) -> Column:
        joined = F.concat_ws(", ", F.filter(F.array(
            obj.getField("streetAddress"), obj.getField("addressLocality"), obj.getField("addressRegion")),
            lambda p: p.isNotNull() & (p != F.lit(""))))
        address = F.when(raw.isNull(), F.lit(None)).when(obj.isNotNull(), joined).otherwise(raw)
        geo = e.getField("geo")
        lat, lng = geo.getField("latitude"), geo.getField("longitude")
        pair = F.when(lat.isNotNull() & lng.isNotNull() & (lat != 0) & (lng != 0), F.struct(lat.alias("lat"), lng.alias("lng")))
        return F.struct(
            text(address).alias("address"), text(obj.getField("addressLocality")).alias("locality"),
            pair.alias("pair"))

    def location(per_entry: Column) -> Column:
        pair = F.try_element_at(F.filter(F.transform(per_entry, lambda p: p.getField("pair")), lambda p: p.isNotNull()),
                                F.lit(-1))
        return F.struct(
            (F.size(per_entry) > 0).alias("counted"),
            _last_nonempty(F.transform(per_entry, lambda p: p.getField("address"))).alias("address"),
            _last_nonempty(F.transform(per_entry, lambda p: p.getField("locality"))).alias("locality"),
            pair.getField("lat").alias("latitude"),
            pair.getField("lng").alias("longitude"),
        )

    decoded = computed_once(F.transform(counting, parts), location)
    # most cards carry no JSON-LD at all; they skip the decoding and get a NULL struct
    return F.when(F.size(F.coalesce(blocks, F.array().cast("array<string>"))) > 0, decoded)


def extract_jsonld_locations(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Address, locality and coordinates of every card with a counting JSON-LD entry."""
    cards = card_records(scan_search_pages(pages, profiles))
    ld = cards.select("page_id", "item_pos", jsonld_location(F.col("jsonld"), clean=False).alias("ld"))
    return ld.filter(F.col("ld.counted")).select(
        "page_id", "item_pos", "ld.address", "ld.locality", "ld.latitude", "ld.longitude")


# ---------------------------------------------------------------------------------
# Cities of cards
# ---------------------------------------------------------------------------------

def first_nonempty(*cities: Column) -> Column:
    """The first city that is neither NULL nor '', else ''; each is looked up once, and only if those before it gave none."""
    return F.coalesce(*[computed_once(city, lambda found: F.when(found != F.lit(""), found)) for city in cities], F.lit(""))


def match_cities(cards: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """City tags of each card's address (location mode), name (text mode) and link (URL mode)."""
    c = F.col
    cards, gaz = with_places(cards.select("page_id", "item_pos", "address", "name", "url", "search_city"), gazetteer,
                             ("page_id", "item_pos"), [c("address"), c("name"), url_text(c("url"))], [c("search_city")])
    return cards.select(
        "page_id", "item_pos",
        gaz.match_location(F.col("address"), F.col("search_city")).alias("by_address"),
        gaz.match_text(F.col("name")).alias("by_name"),
        gaz.match_url(F.col("url")).alias("by_url"),
    )


def resolve_card_cities(cards: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add ``city``, ``location_verified`` and the final ``address`` to cleaned cards.

    ``cards`` has ``hotel_name``, ``url`` (absolute), ``address`` (cleaned
    CSS address), ``card_text`` and ``ld`` (see :func:`jsonld_location`).
    Pass 1 resolves the CSS address, then name, then link; pass 2, when the
    CSS address is empty and JSON-LD has one, resolves the JSON-LD locality
    and address (then name and link); the JSON-LD address stays, its city only
    when verified; pass 3, when
    still unverified, resolves the first 800 characters of the card text,
    which also fill an empty address.  Alias scans sit inside conditional
    expressions, so a card stops scanning once a pass verifies it; name and
    link are scanned at most once.  Pass 3 needs only the text: a card
    reaching it has already failed on its name and link.
    """
    c = F.col
    ld_address = c("ld.address")
    text800 = X.clean_text(F.substring(F.coalesce(c("card_text"), F.lit("")), 1, CARD_TEXT_CHARS))
    cards, gaz = with_places(cards, gazetteer, ("page_id", "item_pos"), [
        c("address"), c("hotel_name"), url_text(c("url")), c("ld.locality"), ld_address, text800])
    use_ld = (c("address") == F.lit("")) & F.coalesce(ld_address != F.lit(""), F.lit(False))
    staged = cards.withColumn("_m_addr", gaz.match_text(c("address")))
    staged = staged.withColumn("_tail", F.when(
        (c("_m_addr") == F.lit("")) | use_ld,
        first_nonempty(gaz.match_text(c("hotel_name")), gaz.match_url(c("url")))))
    staged = staged.withColumn("_p2", F.when(use_ld, first_nonempty(
        gaz.match_text(c("ld.locality")), gaz.match_text(ld_address), c("_tail"))))
    ld_wins = F.coalesce(c("_p2") != F.lit(""), F.lit(False))
    staged = staged.withColumns({
        "_city": F.when(ld_wins, c("_p2")).otherwise(first_nonempty(c("_m_addr"), c("_tail"))),
        "_address": F.when(use_ld, ld_address).otherwise(c("address")),
    })
    staged = staged.withColumn("_text", F.when(c("_city") == F.lit(""), text800))
    staged = staged.withColumn("_p3", F.when(c("_city") == F.lit(""), gaz.match_text(c("_text"))))
    text_wins = F.coalesce(c("_p3") != F.lit(""), F.lit(False))
    return staged.withColumns({
        "city": F.when(text_wins, c("_p3")).otherwise(c("_city")),
        "address": F.when(text_wins & (c("_address") == F.lit("")),
                          F.substring(c("_text"), 1, CARD_ADDRESS_CHARS)).otherwise(c("_address")),
    }).withColumn("location_verified", c("city") != F.lit("")).drop(
        "_m_addr", "_tail", "_p2", "_city", "_address", "_text", "_p3")


def is_junk_name(col: Column) -> Column:
    return F.lower(strip_ws(col)).isin(*JUNK_WORDS)


def clean_cards(cards: DataFrame, registry: Registry) -> DataFrame:
    """Typed, cleaned card columns before city resolution (junk and nameless cards dropped)."""
    c = F.col
    rate, currency = X.parse_price(c("price"))
    return cards.select(
        *PAGE_CONTEXT, "item_pos",
        X.clean_text(c("name")).alias("hotel_name"),
        X.absolutize(c("url"), registry.base_url_of(c("source"))).alias("url"),
        rate.alias("nightly_rate"), currency.alias("currency"),
        X.listing_score(c("score")).alias("guest_score"),
        X.digits_number(c("review_count")).alias("review_count"),
        X.clean_text(c("address")).alias("address"),
        X.clean_text(c("room_type")).alias("room_type"),
        "card_text", jsonld_location(c("jsonld")).alias("ld"),
    ).filter(~is_junk_name(c("hotel_name")))


LISTING_COLUMNS = ("page_id", "item_pos", "source", "hotel_name", "url", "nightly_rate", "currency",
                   "guest_score", "review_count", "address", "room_type", "city", "location_verified",
                   "search_city", "checkin_date", "checkout_date", "fetched_at")


def listings_from_scan(scanned: DataFrame, gazetteer: DataFrame, registry: DataFrame,
                       keep_context: bool = False) -> DataFrame:
    """Typed listing offers of an already scanned set of search pages."""
    cleaned = clean_cards(card_records(scanned), Registry(registry))
    resolved = resolve_card_cities(cleaned, gazetteer)
    extra = ("search_id", "page_no") if keep_context else ()
    return resolved.select(*LISTING_COLUMNS, *extra)


def extract_listings(pages: DataFrame, profiles: DataFrame, gazetteer: DataFrame, registry: DataFrame) -> DataFrame:
    """One typed listing offer per named card on captured search pages."""
    return listings_from_scan(scan_search_pages(pages, profiles), gazetteer, registry)


def resolve_cities(pages: DataFrame, profiles: DataFrame, gazetteer: DataFrame, registry: DataFrame) -> DataFrame:
    """City, verified flag and final address of every card (unnamed and junk cards included)."""
    cards = card_records(scan_search_pages(pages, profiles, only=("name", "url", "address", "card_text", "jsonld")))
    reg = Registry(registry)
    c = F.col
    cleaned = cards.select(
        "page_id", "item_pos",
        X.clean_text(c("name")).alias("hotel_name"),
        X.absolutize(c("url"), reg.base_url_of(c("source"))).alias("url"),
        X.clean_text(c("address")).alias("address"),
        "card_text", jsonld_location(c("jsonld")).alias("ld"),
    )
    return resolve_card_cities(cleaned, gazetteer).select(
        "page_id", "item_pos", "city", "location_verified", "address")


# ---------------------------------------------------------------------------------
# Pagination
# ---------------------------------------------------------------------------------

def with_pagination(scanned: DataFrame) -> DataFrame:
    """Flag the pages a sequential crawler would have used, keeping every column of ``scanned``.

    ``scanned`` is a search-page scan over all captures (failed ones
    included, as rows with no parse).  Each page number is represented by
    its earliest capture; pages are walked in order and the walk stops
    before a missing, failed or empty page and after a page whose next
    control is absent or disabled.  Adds ``kept``, ``is_last`` and
    ``ends_walk`` (the page where the walk stops for good; a missing page
    only pauses it, since it may still arrive).  Both
    windows are partitioned by search alone, so the whole decision costs
    one exchange, and each search's handful of pages is ordered in one task.
    """
    c = F.col
    by_search = Window.partitionBy("search_id")
    captures = by_search.orderBy("page_no", "fetched_at", "page_id")
    firsts = (scanned.filter(c("search_id").isNotNull() & c("page_no").isNotNull())
              .withColumn("_prev_no", F.lag("page_no").over(captures))
              .filter(c("_prev_no").isNull() | (c("_prev_no") != c("page_no"))).drop("_prev_no"))
    usable = is_usable()
    walk = by_search.orderBy("page_no")
    before = walk.rowsBetween(Window.unboundedPreceding, -1)
    flagged = firsts.withColumns({
        "_ok": usable,
        # Pages must be contiguous from 0: page k sits at row k of its search.
        "_row": F.row_number().over(walk) - 1,
        "_bad_before": F.coalesce(F.max(~usable).over(before), F.lit(False)),
        "_stop_before": F.coalesce(F.max(stops_after()).over(before), F.lit(False)),
    })
    reached = ~c("_bad_before") & ~c("_stop_before") & (c("_row") == c("page_no"))
    marked = flagged.withColumns({
        "kept": c("_ok") & reached,
        # the walk ends here for good: a failed or empty page, or a kept page that is the last
        "ends_walk": reached & (~c("_ok") | stops_after()),
    })
    last_kept = F.max(F.when(c("kept"), c("page_no"))).over(by_search)
    return marked.withColumn("is_last", c("kept") & (c("page_no") == last_kept)).drop(
        "_ok", "_row", "_bad_before", "_stop_before")


def trim_pagination(scanned: DataFrame) -> DataFrame:
    """One row per kept search page: search, page number, the capture used and whether it is the last."""
    return with_pagination(scanned).filter(F.col("kept")).select("search_id", "page_no", "page_id", "is_last")


def scan_all_search_captures(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """What pagination needs of every search capture, failed ones included: item count and next control, no card fields."""
    return scan_pages(pages.filter(F.col("page_kind") == F.lit("search")), load_profiles(profiles), item_field="item", fields={},
                      page_fields={"next_state": "next"}, max_items=0, carry=PAGE_CONTEXT, keep_unparsed=True)


def is_usable() -> Column:
    """The capture of a scanned search page succeeded and has items."""
    return F.coalesce(F.col("fetch_ok") & (F.col("n_items") > 0), F.lit(False))


def stops_after() -> Column:
    """No page follows a scanned search page: its next control is absent or disabled."""
    return F.coalesce(F.col("next_state").isin("absent", "disabled"), F.lit(True))


# ---------------------------------------------------------------------------------
# Detail pages
# ---------------------------------------------------------------------------------

DETAIL_FIELDS = {"name": "detail_name", "address": "detail_address", "score": "detail_score",
                 "description": "detail_description", "facilities": "detail_facilities", "map_url": "detail_map"}


def scan_detail_pages(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    return scan_pages(pages_of_kind(pages, "detail"), load_profiles(profiles), item_field=None, fields={},
                      page_fields=DETAIL_FIELDS, list_fields=("facilities",),
                      carry=("page_id", "url", "source", "fetched_at"))


def extract_details(pages: DataFrame, profiles: DataFrame, keep_time: bool = False) -> DataFrame:
    """One hotel-detail row per captured detail page, with the capture time if asked for."""
    c = F.col
    scanned = scan_detail_pages(pages, profiles)
    lat, lng = X.coordinates(c("map_url"))
    facilities = F.filter(F.transform(F.coalesce(c("facilities"), F.array().cast("array<string>")), X.clean_text),
                          lambda f: f != F.lit(""))
    return scanned.select(
        "page_id", "url", "source", *(["fetched_at"] if keep_time else []),
        X.clean_text(c("name")).alias("hotel_name"),
        X.clean_text(c("address")).alias("address"),
        X.listing_score(c("score")).alias("guest_score"),
        X.clean_text(c("description")).alias("description"),
        facilities.alias("facilities"),
        lat.alias("latitude"), lng.alias("longitude"),
    )


def extract_coordinates(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Latitude and longitude from each detail page's map link."""
    scanned = scan_detail_pages(pages, profiles)
    map_url = F.coalesce(F.col("map_url"), F.lit(""))
    lat, lng = X.coordinates(map_url)
    return scanned.select("page_id", map_url.alias("map_url"), lat.alias("latitude"), lng.alias("longitude"))


# ---------------------------------------------------------------------------------
# Review pages
# ---------------------------------------------------------------------------------

REVIEW_FIELDS = {"reviewer": "reviewer", "score_text": "review_score", "date_text": "review_date",
                 "title": "review_title", "text": "review_text", "positive": "review_positive",
                 "negative": "review_negative", "reviewer_country": "reviewer_country"}


def review_elements(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per review element of review pages, raw strings, before any filter."""
    scanned = scan_pages(pages_of_kind(pages, "reviews"), load_profiles(profiles), item_field="review_item",
                         fields=REVIEW_FIELDS, carry=("page_id", "url", "source", "fetched_at"))
    return explode_items(scanned, "url", "source", "fetched_at").withColumnRenamed("item_pos", "review_pos")


def normalize_review_scores(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    return review_elements(pages, profiles).select(
        "page_id", "review_pos", "score_text", X.review_score(F.col("score_text")).alias("score"))


def parse_review_dates(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    as_of = F.to_date(F.col("fetched_at"))
    return review_elements(pages, profiles).select(
        "page_id", "review_pos", "date_text", X.review_date(F.col("date_text"), as_of).alias("review_date"))


def extract_reviews(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per guest review with a reviewer name, score normalised and date parsed."""
    c = F.col
    raw = review_elements(pages, profiles)
    out = raw.select(
        "page_id", "review_pos",
        F.substring_index(c("url"), "/reviews", 1).alias("hotel_url"),
        "source",
        X.clean_text(c("reviewer")).alias("reviewer_name"),
        X.review_score(c("score_text")).alias("score"),
        X.review_date(c("date_text"), F.to_date(c("fetched_at"))).alias("review_date"),
        X.clean_text(c("title")).alias("title"),
        X.clean_text(c("text")).alias("text"),
        X.clean_text(c("positive")).alias("positive"),
        X.clean_text(c("negative")).alias("negative"),
        X.clean_text(c("reviewer_country")).alias("reviewer_country"),
    )
    return out.filter(c("reviewer_name") != F.lit(""))


def review_histogram(reviews: DataFrame) -> DataFrame:
    """Per hotel, positive review scores counted by their integer part."""
    return (reviews.filter(F.col("score") > 0)
            .groupBy("hotel_url", F.floor("score").cast("int").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("reviews")))


def review_summary(details: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per hotel (distinct detail url): all reviews, scored reviews and their mean score.

    Reviews are aggregated by hotel first (partial aggregation before the
    exchange), then joined to the distinct hotel urls, so the join sees one
    row per hotel on each side.
    """
    per_hotel = reviews.groupBy(F.col("hotel_url").alias("url")).agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_if(F.col("score") > 0).alias("reviews_with_scores"),
        F.avg(F.when(F.col("score") > 0, F.col("score"))).alias("_avg"),
    )
    hotels = details.select("url").filter(F.col("url").isNotNull()).distinct()
    joined = hotels.join(per_hotel, "url", "left")
    return joined.select(
        "url",
        F.coalesce(F.col("total_reviews"), F.lit(0).cast("bigint")).alias("total_reviews"),
        F.coalesce(F.col("reviews_with_scores"), F.lit(0).cast("bigint")).alias("reviews_with_scores"),
        F.coalesce(round_half_up(F.col("_avg"), 2), F.lit(0.0)).alias("average_score"),
    )


# ---------------------------------------------------------------------------------
# Map-site fallbacks: JSON blobs in scripts, then visible card text
# ---------------------------------------------------------------------------------

# Script patterns holding hotel JSON on map-site search pages.
APP_STATE_BLOB = re.compile(r"window\.__APP_STATE__ = (.*?);</script>", re.S)
CALLBACK_BLOB = re.compile(r"AF_initDataCallback\(\{data: (\[.*?\])\}\);", re.S)
HOTEL_CANDIDATE = T.StructType([
    T.StructField("position", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("rating", T.StringType()), T.StructField("price", T.StringType()),
    T.StructField("address", T.StringType()),
])


def find_blobs(html: str | None) -> list[str]:
    """JSON text of every app-state and data-callback blob of a page, in document order."""
    found = [m for pattern in (APP_STATE_BLOB, CALLBACK_BLOB) for m in pattern.finditer(html or "")]
    return [m.group(1) for m in sorted(found, key=lambda m: m.start())]


#: The keys that may hold each field of a hotel; the first one with a value counts.
HOTEL_KEYS = {"name": ("name", "title"), "rating": ("rating", "userRating"), "price": ("price", "displayPrice"),
              "address": ("address", "formattedAddress")}
SHORTEST_HOTEL_NAME = 4


def json_objects(value) -> Iterator[dict]:
    """Every object of a decoded JSON value, outer ones before those inside."""
    if isinstance(value, dict):
        yield value
        value = value.values()
    elif not isinstance(value, list):
        return
    for part in value:
        yield from json_objects(part)


def decoded_blobs(blobs: list[str] | None) -> Iterator:
    """The values of those blobs that are valid JSON."""
    for blob in blobs or []:
        try:
            yield json.loads(blob)
        except (ValueError, RecursionError):
            pass


def hotel_objects(blobs: list[str]) -> list[dict]:
    """The hotels among all objects of the blobs, numbered: they have a name and at least one other field."""
    fields = ({field: next((str(node[k]) for k in keys if node.get(k)), None) for field, keys in HOTEL_KEYS.items()}
              for value in decoded_blobs(blobs) for node in json_objects(value))
    hotels = (f for f in fields if len(f["name"] or "") >= SHORTEST_HOTEL_NAME and (f["rating"] or f["price"] or f["address"]))
    return [{**hotel, "position": position, "address": hotel["address"] or ""} for position, hotel in enumerate(hotels)]


def embedded_candidates(scanned: DataFrame) -> DataFrame:
    """One row per hotel-like JSON object of a scan made with candidates, page context carried."""
    context = [x for x in PAGE_CONTEXT if x in scanned.columns]
    return scanned.select(*context, F.explode("candidates").alias("h")).select(*context, "h.*")


FALLBACK_COLUMNS = ("page_id", "item_pos", "source", "hotel_name", "url", "nightly_rate", "currency",
                    "guest_score", "review_count", "address", "room_type", "city", "location_verified",
                    "search_city", "checkin_date", "checkout_date", "fetched_at", "search_id", "page_no")


def candidate_city(gaz: Gazetteer, name: Column, address: Column) -> Column:
    """City of a JSON hotel object: its cleaned address, else its cleaned name ('' when none)."""
    return first_nonempty(gaz.match_text(X.clean_text(address)), gaz.match_text(X.clean_text(name)))


def embedded_offers(scanned: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Verified hotel offers from the JSON objects of a scan made with candidates."""
    gaz = Gazetteer(gazetteer)
    c = F.col
    cands = embedded_candidates(scanned)
    named = cands.select(
        *[x for x in PAGE_CONTEXT if x in cands.columns], "position",
        X.clean_text(c("name")).alias("hotel_name"),
        X.clean_text(c("address")).alias("address"),
        # capped at 10; least() skips NULLs, so an absent rating is kept NULL explicitly
        F.when(c("rating").try_cast("double").isNotNull(),
               F.least(c("rating").try_cast("double"), F.lit(10.0))).alias("guest_score"),
        F.coalesce(F.regexp_replace(F.coalesce(c("price"), F.lit("")), r"[^0-9.]", "").try_cast("double"),
                   F.lit(0.0)).alias("nightly_rate"),
    )
    resolved = named.withColumn("city", first_nonempty(gaz.match_text(c("address")), gaz.match_text(c("hotel_name"))))
    return resolved.filter(c("city") != F.lit("")).withColumns({
        "address": F.when(c("address") == F.lit(""), F.concat(c("city"), F.lit(", Ceylara"))).otherwise(c("address")),
        "currency": F.lit("USD"),
    })


def extract_embedded_offers(pages: DataFrame, profiles: DataFrame, gazetteer: DataFrame,
                            source: str = "mapstay") -> DataFrame:
    """Hotel offers inside JSON blobs of map-site search page scripts."""
    mapsite = pages.filter(F.col("source") == F.lit(source))
    scanned = scan_search_pages(mapsite, profiles, with_candidates=True)
    return embedded_offers(scanned, gazetteer).select(
        "page_id", "position", "hotel_name", "address", "city", "nightly_rate", "currency", "guest_score")


TEXT_CARDS_PER_PAGE = 40
MIN_CARD_TEXT = 5
MIN_CARD_NAME = 4
MAX_CARD_NAME = 120


def text_card_array(items: Column, gaz: Gazetteer) -> Column:
    """Kept text cards of one page's card array: (card_pos, name, city, text).

    Cards are cleaned, named and resolved in place; a name is used up only
    by a kept card, so later cards with the same name (case-blind) are
    skipped.  Works within the page's row, so it needs no shuffle.
    """
    def card(it: Column) -> Column:
        text = X.clean_text(it.getField("card_text"))
        name = F.substring(strip_ws(F.substring_index(F.substring_index(text, "·", 1), "—", 1)), 1, MAX_CARD_NAME)
        return F.struct(it.getField("item_pos").alias("card_pos"), text.alias("text"), name.alias("name"))

    first = F.filter(F.coalesce(items, F.array()), lambda it: it.getField("item_pos") < TEXT_CARDS_PER_PAGE)
    named = F.filter(F.transform(first, card), lambda x: (F.char_length(x.getField("text")) >= MIN_CARD_TEXT)
                     & (F.char_length(x.getField("name")) >= MIN_CARD_NAME))
    resolved = F.transform(named, lambda x: F.struct(
        x.getField("card_pos").alias("card_pos"), x.getField("text").alias("text"), x.getField("name").alias("name"),
        first_nonempty(gaz.match_text(x.getField("text")), gaz.match_text(x.getField("name"))).alias("city")))
    verified = F.filter(resolved, lambda x: x.getField("city") != F.lit(""))
    return F.filter(verified, lambda x, i: ~F.exists(
        F.slice(verified, 1, i), lambda y: F.lower(y.getField("name")) == F.lower(x.getField("name"))))


def text_card_offers(scanned: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Verified hotel names from the visible text of each page's first 40 cards."""
    gaz = Gazetteer(gazetteer)
    c = F.col
    context = [x for x in PAGE_CONTEXT if x in scanned.columns]
    kept = scanned.select(*context, F.explode(text_card_array(c("items"), gaz)).alias("k"))
    return kept.select(
        *context, c("k.card_pos").alias("card_pos"), c("k.name").alias("hotel_name"), c("k.city").alias("city"),
        F.substring(c("k.text"), 1, CARD_ADDRESS_CHARS).alias("address"))


def has_named_card(items: Column) -> Column:
    """The page has a card whose cleaned name is neither empty nor a junk word."""
    return F.exists(F.coalesce(items, F.array()), lambda it: ~is_junk_name(X.clean_text(it.getField("name"))))


def has_verified_object(candidates: Column, gaz: Gazetteer) -> Column:
    """The page has a JSON hotel object whose address or name names a city."""
    return F.exists(F.coalesce(candidates, F.array()), lambda h: candidate_city(
        gaz, h.getField("name"), h.getField("address")) != F.lit(""))


def page_route(gaz: Gazetteer, map_source: str = "mapstay") -> Column:
    """Which extractor serves a scanned page: 'cards'; on the map site else 'json', else 'text'; elsewhere 'none'."""
    c = F.col
    return (F.when(has_named_card(c("items")), F.lit("cards"))
            .when(~c("source").eqNullSafe(F.lit(map_source)), F.lit("none"))
            .when(has_verified_object(c("candidates"), gaz), F.lit("json"))
            .otherwise(F.lit("text")))


LARGE_PAGE_CHARS = 10_000


def extraction_health(pages: DataFrame, profiles: DataFrame, gazetteer: DataFrame, map_source: str = "mapstay") -> DataFrame:
    """Per source: search pages, pages that yield records, their share, and large pages yielding none.

    Every capture counts.  The yield of a page is decided from its own
    parsed arrays; the per-page flags are then joined back to all captures
    (one row per page on each side) and aggregated by source.
    """
    gaz = Gazetteer(gazetteer)
    c = F.col
    scanned = scan_search_pages(pages, profiles, with_candidates=True, only=("name", "card_text"))
    productive = scanned.select(
        "page_id",
        F.when(has_named_card(c("items")), F.lit(True)).when(c("source").eqNullSafe(F.lit(map_source)), has_verified_object(
            c("candidates"), gaz) | (F.size(text_card_array(c("items"), gaz)) > 0)).otherwise(F.lit(False)).alias("productive"))
    captures = pages.filter(c("page_kind") == F.lit("search")).select(
        "page_id", "source", F.coalesce(F.char_length("html"), F.lit(0)).alias("chars"))
    flagged = captures.join(productive, "page_id", "left").withColumn(
        "productive", F.coalesce(c("productive"), F.lit(False)))
    per_source = flagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(c("productive")).alias("productive_pages"),
        F.count_if(~c("productive") & (c("chars") > LARGE_PAGE_CHARS)).alias("large_empty_pages"),
    )
    return per_source.select("source", "pages", "productive_pages",
                             (c("productive_pages") / c("pages")).alias("yield_share"), "large_empty_pages")


def extract_text_cards(pages: DataFrame, profiles: DataFrame, gazetteer: DataFrame,
                       source: str = "mapstay") -> DataFrame:
    """Last-resort hotel names from the visible text of map-site cards."""
    mapsite = pages.filter(F.col("source") == F.lit(source))
    cards = text_card_offers(scan_search_pages(mapsite, profiles), gazetteer)
    return cards.select("page_id", "card_pos", "hotel_name", "city",
                        F.lit(None).cast("double").alias("nightly_rate"),
                        F.lit(None).cast("double").alias("guest_score"))


def selector_health(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per source, month and profile field: places where the field is looked for, and the share where its selector matches."""
    rules = load_profiles(profiles)
    details = sorted({field for profile in rules.values() for field in profile if field.startswith("detail_")})
    places = {"search": {"item": None, "next": None, **{field: "item" for field in SEARCH_FIELDS}},
              "detail": {field: None for field in details},
              "reviews": {"review_item": None, **{field: "review_item" for field in REVIEW_FIELDS.values()}}}
    fetched = pages.where(F.col("fetch_ok") & F.col("html").isNotNull())
    return selector_matches(fetched, rules, places).groupBy("source", F.date_format("fetched_at", "yyyy-MM").alias("month"), "field").agg(
        F.sum("places").alias("places"), F.sum("matched").alias("matched")).withColumn("match_share", F.col("matched") / F.col("places"))

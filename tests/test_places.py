"""Gazetteer lookups and whole-word alias matching."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodgeflow.functions import places
from lodgeflow.functions.places import Gazetteer, title_case, with_places
from lodgeflow.operators import extract as E
from lodgeflow.operators import quality as Q
from conftest import one_column


def matches(spark, gaz, values, mode="text"):
    df = one_column(spark, values)
    fn = {"text": gaz.match_text, "url": gaz.match_url}[mode]
    return {r["t"]: r["c"] for r in df.select("t", fn(F.col("t")).alias("c")).collect()}


def test_text_mode(spark, tables):
    gaz = Gazetteer(tables.gazetteer)
    got = matches(spark, gaz, ["Velmar Road, Marisport", "Marisport to Old Capital", "2 km from the beach",
                               "12 Harbour Walk, KANDOR", "Kandor City Centre", "Marisport 03", "Lakeside Lodge",
                               "Velmar Fort", "velmar"])
    assert got["Velmar Road, Marisport"] == "Marisport"      # override row: Velmar road with Marisport
    assert got["Marisport to Old Capital"] == "Old Capital"  # the longer alias wins
    assert got["2 km from the beach"] == ""
    assert got["12 Harbour Walk, KANDOR"] == "Kandor"
    assert got["Kandor City Centre"] == "Kandor"
    assert got["Marisport 03"] == "Marisport"
    assert got["Lakeside Lodge"] == "Lakeside"
    assert got["Velmar Fort"] == "Velmar"                    # overlapping aliases: 'velmar fort' is longest
    assert got["velmar"] == "Velmar"


def test_url_mode(spark, tables):
    gaz = Gazetteer(tables.gazetteer)
    got = matches(spark, gaz, ["https://stayfinder.example/hotel/teak-breeze-hostel-kandor",
                               "/hotel/sea_view_old_town.html", "/hotel/plain.html"], mode="url")
    assert got["https://stayfinder.example/hotel/teak-breeze-hostel-kandor"] == "Kandor"
    assert got["/hotel/sea_view_old_town.html"] == "Old Capital"
    assert got["/hotel/plain.html"] == ""


def test_location_mode_and_normalize(spark, tables):
    gaz = Gazetteer(tables.gazetteer)
    df = spark.createDataFrame([("", "marisport city"), (None, "kandor"), ("near the sea", "Kandor"),
                                ("x", None)], "t string, s string")
    got = [r[0] for r in df.select(gaz.match_location(F.col("t"), F.col("s"))).collect()]
    assert got == ["Marisport", "Kandor", "", ""]
    norm = [r[0] for r in one_column(spark, ["  KANDOR ", "sigiriya/dambulla", "", None])
            .select(gaz.normalize(F.col("t"))).collect()]
    assert norm == ["Kandor", "Sigiriya/Dambulla", "", None]


def test_title_case(spark):
    got = [r[0] for r in one_column(spark, ["o'neil bay", "ÉCOLE town"]).select(title_case(F.col("t"))).collect()]
    assert got == ["O'Neil Bay", "École Town"]


def test_variants(tables):
    gaz = Gazetteer(tables.gazetteer)
    assert "marisport city" in gaz.variants("Marisport")
    assert "harbourside" in gaz.variants("harbourside")
    assert gaz.variants("Nowhere") == ["nowhere"]


def test_a_large_gazetteer_gives_the_answers_of_a_small_one(spark, tables):
    texts = ["Velmar Road, Marisport", "Marisport to Old Capital", "2 km from the beach", "Kandor City Centre", "Velmar Fort", "velmar",
             "old-town kandor, marisport 03", "Marisporter", "", None, "ÉMarisport kandor_x", "Kandor " * 40]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    answers = []
    for max_rows in (20_000, 0):
        found, gaz = with_places(rows, tables.gazetteer, ("id",), [F.col("t"), places.url_text(F.col("t"))], [F.col("t")], max_rows)
        answers.append(sorted(map(tuple, found.select(
            "id", gaz.match_text(F.col("t")), gaz.match_url(F.col("t")), gaz.normalize(F.col("t"))).collect())))
    assert isinstance(gaz, places.NamedPlaces) and answers[0] == answers[1]


def test_names_are_normalised_alike_with_any_gazetteer(spark, tables):
    stored = tables.offers.select("id", "city").union(spark.createDataFrame([(-1, None), (-2, " "), (-3, "\u00a0KANDOR "), (-4, "st. élan-bay")], "id long, city string"))
    small, joined = ({r.id: r.city for r in places.with_canonical_city(stored, tables.gazetteer, max_rows=n).collect()} for n in (20_000, 0))
    assert small == joined and [joined[i] for i in (-1, -2, -3, -4)] == [None, "", "Kandor", "St. Élan-Bay"]


def test_cards_and_filters_with_a_million_aliases(spark, tables):
    more = spark.range(1_000_000).select(F.concat(F.lit("hamlet "), "id").alias("alias"), F.concat(F.lit("Hamlet "), "id").alias("city"),
                                         *[F.lit(None).cast("string").alias(n) for n in ("unless_word", "unless_pattern", "then_city")])
    large = tables.gazetteer.unionByName(more)
    rows = lambda frame: sorted(map(tuple, frame.collect()))
    cards = E.card_records(E.scan_search_pages(tables.listing_pages, tables.extract_profiles))
    assert rows(E.match_cities(cards, large)) == rows(E.match_cities(cards, tables.gazetteer))
    resolve = lambda gazetteer: E.resolve_cities(tables.listing_pages, tables.extract_profiles, gazetteer, tables.source_registry)
    assert rows(resolve(large)) == rows(resolve(tables.gazetteer))
    for city in ("Marisport", " marisport CITY ", "Nowhere"):
        keep = lambda gazetteer: rows(Q.filter_city(tables.offers, gazetteer, city).select("id"))
        assert keep(large) == keep(tables.gazetteer)
    assert Q.filter_city(spark.createDataFrame([("HAMLET 77",)], "city string"), large, "hamlet 77").count() == 1

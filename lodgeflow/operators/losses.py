"""Silent extraction losses: known hotels that a captured page names, but extraction did not return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions import text as X
from lodgeflow.functions.places import Gazetteer
from lodgeflow.operators import extract as E
from lodgeflow.operators.market import spelling

SHORTEST_NAME = 4
WORD = r"[\p{L}\p{Nd}_]"
PIECE = rf"{WORD}+|[^\p{{L}}\p{{Nd}}_]"


def comparable(text: Column) -> Column:
    """Text as names are compared: cleaned, in composed Unicode, with single spaces, lower-cased."""
    return F.lower(spelling(X.clean_text(text)))


def known_names(offers: DataFrame) -> DataFrame:
    """Distinct comparable names (``name``) of hotels with a name_key, without very short ones.

    Names that are long enough are counted, not filtered: Spark would move a filter on the name ahead of the first distinct(),
    and drop that one beside a second distinct(), and so clean the name of every offer.
    """
    names = offers.select("name_key").distinct().select(comparable(F.col("name_key")).alias("name"))
    return names.groupBy("name").agg(F.count_if(F.char_length("name") >= SHORTEST_NAME).alias("long")).where("long > 0").select("name")


def pieces(text: Column) -> Column:
    """Words and single other characters of a text, in order."""
    return F.regexp_extract_all(text, F.lit(f"(?s){PIECE}"), 0)


def names_in_texts(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Rows (text, name): the known names that stand in each of the distinct texts.

    A name stands where no letter, digit or underscore touches it and no longer known name covers it.  Runs of as many
    pieces as some known name has are joined to the names, so there may be millions of these.  known is read twice.
    """
    lengths = sorted(r[0] for r in known.select(F.size(pieces(F.col("name")))).distinct().collect())
    if not lengths:
        return texts.select("text", F.lit("").alias("name")).where("false")
    c = F.col
    # Texts are not filtered by their pieces: Spark would move that filter ahead of distinct() and joins, and split every copy of a text
    split = texts.select("text", pieces(comparable(c("text"))).alias("pieces"))

    def is_free(at: Column) -> Column:
        return ~F.coalesce(F.get("pieces", at).rlike(f"^{WORD}"), F.lit(False))

    def runs_from(start: Column) -> Column:
        fitting = F.filter(F.array(*map(F.lit, lengths)), lambda n: (start + n <= F.size("pieces")) & is_free(start + n))
        return F.transform(fitting, lambda n: F.struct(
            start.alias("start"), (start + n).alias("end"), F.array_join(F.slice("pieces", start + 1, n), "").alias("name")))

    starts = F.filter(F.sequence(F.lit(0), F.greatest(F.size("pieces") - 1, F.lit(0))), lambda i: is_free(i - 1))
    runs = split.select("text", F.explode(starts).alias("start"), "pieces").select("text", F.inline(runs_from(c("start"))))
    before = Window.partitionBy("text").orderBy("start", c("end").desc()).rowsBetween(Window.unboundedPreceding, -1)
    found = runs.join(known, "name").withColumn("covered_to", F.max("end").over(before))
    return found.where("covered_to IS NULL OR covered_to < end").select("text", "name").distinct()


def extracted_names(scanned: DataFrame, gazetteer: DataFrame) -> Column:
    """Names that a scanned search page yields: those of its cards, else of its JSON objects, else of its text cards."""
    gaz, route = Gazetteer(gazetteer), F.col("route")
    cards = F.filter(F.transform("items", lambda item: X.clean_text(item["name"])), lambda name: ~E.is_junk_name(name))
    objects = F.filter("candidates", lambda hotel: E.candidate_city(gaz, hotel["name"], hotel["address"]) != "")
    return (F.when(route == "cards", cards).when(route == "json", F.transform(objects, lambda hotel: X.clean_text(hotel["name"])))
            .when(route == "text", F.transform(E.text_card_array(F.col("items"), gaz), lambda card: card["name"])))


def page_names(pages: DataFrame, profiles: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per search page with html its distinct visible texts and the hotel names extracted from it.

    Pages of a site without a card selector have texts, but no extracted names.
    """
    scanned = E.scan_search_pages(pages, profiles, with_candidates=True, with_texts=True, only=("name", "card_text"))
    routed = scanned.withColumn("route", E.page_route(Gazetteer(gazetteer)))
    read = routed.select("page_id", "source", "texts", extracted_names(routed, gazetteer).alias("extracted"))
    return read.unionByName(E.texts_without_profile(pages, profiles), allowMissingColumns=True)


def missed_hotels(named: DataFrame, known: DataFrame) -> DataFrame:
    """One row per page and known name that stands in a text of the page, but in none of its extracted names.

    named is a stored table of page_names().  A text that is on many pages is searched once.
    """
    c = F.col
    texts = named.select("page_id", "source", F.explode("texts").alias("text"), F.lit(False).alias("extracted")).union(
        named.select("page_id", "source", F.explode(F.array_distinct("extracted")), F.lit(True)))
    found = names_in_texts(texts.select("text").distinct(), known)
    return texts.join(found, "text").groupBy("page_id", "name").agg(
        F.first("source").alias("source"), F.bool_or("extracted").alias("extracted")).where(~c("extracted")).select("page_id", "source", "name")

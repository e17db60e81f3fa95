"""Hotels across sites: a directory of hotels, prices in one currency, and collected against official figures.

A hotel is told apart by its name, ignoring case, white space and Unicode form, and by its canonical city.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.common import JUNK_WORDS, is_junk, round_half_up
from lodgeflow.functions.places import Gazetteer, strip_ws, with_canonical_city
from lodgeflow.operators.quality import Registry, junk_reason, normalize_currency, quality_filter


def spelling(name: Column) -> Column:
    """A hotel's name in composed Unicode (NFC, for which Spark has no function) with single spaces."""

    @F.pandas_udf("string")
    def composed(names: pd.Series) -> pd.Series:
        return names.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")

    return strip_ws(F.regexp_replace(composed(name), r"(?U)\s+", " "))


def hotel_offers(offers: DataFrame, gazetteer: DataFrame, registry: DataFrame) -> DataFrame:
    """Usable offers of named hotels in named cities, with spelling, name_key, canonical city and site."""
    named = with_canonical_city(quality_filter(offers, registry), gazetteer).withColumns({
        "spelling": spelling(F.col("hotel_name")), "site": F.lower(strip_ws(F.col("source")))}).withColumn("name_key", F.lower("spelling"))
    return named.where(~F.col("name_key").isin(*JUNK_WORDS) & ~F.lower("city").isin(*JUNK_WORDS))


def hotel_directory(offers: DataFrame, details: DataFrame) -> DataFrame:
    """One row per hotel of hotel_offers(), merged over all sites and the detail pages that its offers link to.

    Offers are folded by spelling and detail pages by URL before they meet, so a hotel with very many of either moves
    few rows.  Of addresses, descriptions and coordinates the newest counts.
    """
    c = F.col
    by_spelling = offers.groupBy("name_key", "city", "spelling").agg(
        F.count("*").alias("n"), F.collect_set("site").alias("sites"), F.min("scraped_at").alias("first"), F.max("scraped_at").alias("last"),
        F.max(F.when(strip_ws(c("address")) != "", F.struct("scraped_at", "id", strip_ws(c("address")).alias("text")))).alias("address"))
    hotels = by_spelling.groupBy("name_key", "city").agg(
        F.min(F.struct((-c("n")).alias("order"), "spelling")).alias("name"), F.flatten(F.collect_set("sites")).alias("sites"),
        F.sum("n").alias("offers"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"), F.max("address").alias("address"))
    by_url = details.groupBy("url").agg(
        F.max(F.when(c("description") != "", F.struct("fetched_at", "page_id", "description"))).alias("text"),
        F.max(F.when(c("latitude").isNotNull() & c("longitude").isNotNull(), F.struct("fetched_at", "page_id", "latitude", "longitude"))).alias("place"),
        F.array_distinct(F.flatten(F.collect_set("facilities"))).alias("facilities"))
    found = offers.select("name_key", "city", "url").distinct().join(by_url, "url").groupBy("name_key", "city").agg(
        F.max("text").alias("text"), F.max("place").alias("place"), F.flatten(F.collect_set("facilities")).alias("facilities"))
    return hotels.join(found, ["name_key", "city"], "left").select(
        "name_key", "city", c("name.spelling").alias("hotel_name"), F.array_sort(F.array_distinct("sites")).alias("sources"), "offers",
        "first_seen", "last_seen", c("address.text").alias("address"), c("text.description").alias("description"),
        F.coalesce(F.array_sort(F.array_distinct("facilities")), F.array().cast("array<string>")).alias("facilities"),
        c("place.latitude").alias("latitude"), c("place.longitude").alias("longitude"))


def with_dollar_rates(offers: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Offers with currency normalised, usd_rate of the month in which the price was seen, and rate_usd.

    A currency without a rate for that month gives NULL.  Spark broadcasts the rates while they are small.
    """
    rates = fx_rates.dropDuplicates(["currency", "month"]).select(
        F.col("currency").alias("_currency"), F.col("month").alias("_month"), F.col("usd_rate").alias("_rate"))
    priced = offers.withColumn("currency", normalize_currency(F.col("currency")))
    seen = (F.col("currency") == F.col("_currency")) & (F.date_format("scraped_at", "yyyy-MM") == F.col("_month"))
    rate = F.when(F.col("currency") == "USD", F.lit(1.0)).otherwise(F.col("_rate"))
    return priced.join(rates, seen, "left").withColumn("usd_rate", rate).withColumn(
        "rate_usd", F.col("nightly_rate") * F.col("usd_rate")).drop("_currency", "_month", "_rate")


def mean_rates(offers: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Mean nightly rate in US dollars of each hotel of hotel_offers(), over its offers with a rate above 0."""
    return with_dollar_rates(offers, fx_rates).where("rate_usd > 0").groupBy("name_key", "city").agg(F.avg("rate_usd").alias("rate_usd"))


def site_prices(offers: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """For each hotel and stay that several sites price: the cheapest site and the saving against the dearest.

    offers are those of hotel_offers(); a site's price is that of its newest offer.
    """
    stay = ["name_key", "city", "checkin_date", "checkout_date"]
    priced = with_dollar_rates(offers.where("checkout_date > checkin_date"), fx_rates).where("rate_usd > 0")
    newest = priced.groupBy(*stay, "site").agg(F.max(F.struct("scraped_at", "id", "rate_usd"))["rate_usd"].alias("price"))
    compared = newest.groupBy(*stay).agg(
        F.count("*").alias("sites"), F.min(F.struct("price", "site")).alias("best"), F.max("price").alias("highest_usd")).where("sites > 1")
    return compared.select(
        *stay, "sites", F.col("best.site").alias("cheapest_source"), F.col("best.price").alias("lowest_usd"), "highest_usd",
        ((F.col("highest_usd") - F.col("best.price")) / F.col("highest_usd") * 100).alias("saving_pct"))


def price_changes(offers: DataFrame) -> DataFrame:
    """One row for every offer whose nightly rate differs from the one before it for the same hotel, site, stay and currency.

    offers are those of hotel_offers().  A hotel with very many offers has them spread over its stays.
    """
    priced = offers.where("checkout_date > checkin_date AND nightly_rate > 0").withColumn("currency", normalize_currency(F.col("currency")))
    history = ["name_key", "city", "site", "checkin_date", "checkout_date", "currency"]
    order = Window.partitionBy(*history).orderBy("scraped_at", "id")
    seen = priced.select("id", *history, "nightly_rate", "scraped_at", F.lag("nightly_rate").over(order).alias("previous_rate"),
                         F.lag("scraped_at").over(order).alias("previous_seen_at"))
    return seen.where("nightly_rate != previous_rate").select(
        "id", "name_key", "city", F.col("site").alias("source"), "checkin_date", "checkout_date", "currency", "previous_rate", "nightly_rate",
        ((F.col("nightly_rate") - F.col("previous_rate")) / F.col("previous_rate") * 100).alias("change_pct"), "previous_seen_at", "scraped_at")


def rescue_offers(offers: DataFrame, gazetteer: DataFrame, registry: DataFrame) -> DataFrame:
    """Offers of travel sites that the write-side gate drops for their city alone, with the city that the hotel's other offers settle.

    Adds outcome: 'confirmed' if a stored offer of the hotel has the same city, 'filled' if the offer names none and the hotel
    is known in one city only, else 'unresolved'; and known_city, NULL if unresolved.
    """
    sites = Registry(registry)
    travel = with_canonical_city(offers.where((sites.kind_of(F.lower(strip_ws(F.coalesce("source", F.lit(""))))) == "travel") & ~is_junk(F.col("hotel_name"))).withColumns({
        "_key": F.lower(spelling(F.col("hotel_name"))), "_city": F.col("city")}), gazetteer, "_city")
    dropped = junk_reason(sites).isNotNull()
    known = travel.where(~dropped).groupBy("_key").agg(F.collect_set("_city").alias("_known"))
    unsettled = travel.where(dropped).join(known, "_key", "left")
    nameless = is_junk(F.col("city"))
    outcome = (F.when(~nameless & F.array_contains("_known", F.col("_city")), "confirmed")
               .when(nameless & (F.size("_known") == 1), "filled").otherwise("unresolved"))
    city = F.when(F.col("outcome") == "confirmed", F.col("_city")).when(F.col("outcome") == "filled", F.col("_known")[0])
    return unsettled.withColumn("outcome", outcome).withColumn("known_city", city).drop("_key", "_city", "_known")


def city_market(offers: DataFrame, occupancy: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per city and month the collected check-ins and hotels beside official occupancy and room nights.

    offers have passed the quality filter; official figures that were published again count once.
    """
    gaz, key = Gazetteer(gazetteer), ["city", "month"]
    collected = offers.where("checkin_date IS NOT NULL").select(
        gaz.normalize(F.col("city")).alias("city"), F.date_format("checkin_date", "yyyy-MM").alias("month"), "hotel_name").where(
        "city != ''").groupBy(*key).agg(F.count("*").alias("checkins"), F.countDistinct("hotel_name").alias("hotels"))
    official = occupancy.where("year > 0 AND month BETWEEN 1 AND 12").select(
        "hotel_name", gaz.match_text(F.col("city")).alias("city"), F.format_string("%04d-%02d", "year", "month").alias("month"),
        "occupancy_pct", "room_nights").where("city != ''").distinct().groupBy(*key).agg(
        F.avg("occupancy_pct").alias("official_occupancy_pct"), F.sum("room_nights").alias("official_room_nights"))
    return collected.join(official, key, "full").select(
        *key, F.coalesce("checkins", F.lit(0).cast("long")).alias("checkins"), F.coalesce("hotels", F.lit(0).cast("long")).alias("hotels"),
        "official_occupancy_pct", "official_room_nights")


def reviews_by_hotel(reviews: DataFrame, details: DataFrame) -> DataFrame:
    """Per source and hotel the number of reviews, their mean score, and how many sites have reviews of that hotel.

    A hotel goes by its name on the newest detail page of the reviewed URL, so that sites compare; without one by the URL.
    """
    names = details.withColumn("name_key", F.lower(spelling(F.col("hotel_name")))).where("name_key != ''").groupBy(
        "source", F.col("url").alias("hotel_url")).agg(F.max(F.struct("fetched_at", "page_id", "name_key"))["name_key"].alias("name_key"))
    scored = F.when(F.col("score") > 0, F.col("score"))
    by_url = reviews.groupBy("source", "hotel_url").agg(F.count("*").alias("n"), F.count(scored).alias("scored"), F.sum(scored).alias("total"))
    by_hotel = by_url.join(names, ["source", "hotel_url"], "left").groupBy("source", F.coalesce("name_key", "hotel_url").alias("hotel")).agg(
        F.sum("n").alias("review_count"), F.sum("scored").alias("scored_reviews"), F.sum("total").alias("total"))
    mean = F.when(F.col("scored_reviews") > 0, round_half_up(F.col("total") / F.col("scored_reviews"), 2)).otherwise(F.lit(0.0))
    return by_hotel.select("source", "hotel", "review_count", "scored_reviews", mean.alias("average_score"),
                           F.count("*").over(Window.partitionBy("hotel")).alias("sites"))


def valid_offer_counts(offers: DataFrame, errors: Column, gazetteer: DataFrame) -> DataFrame:
    """Offers without validation errors by source and canonical city."""
    return with_canonical_city(offers.where(F.size(errors) == 0), gazetteer).groupBy(
        F.lower(strip_ws(F.col("source"))).alias("source"), "city").agg(
        F.count("*").alias("valid_offers"))

"""Known hotels that a page names but extraction missed, on made-up pages, and the name search against a direct one."""

from __future__ import annotations

import datetime as dt
import random

from lodgeflow.operators import losses as L
from lodgeflow.sources.tables import EXTRACT_PROFILES, LISTING_PAGES

SEEN, STAY = dt.datetime(2026, 3, 1), (dt.date(2026, 5, 1), dt.date(2026, 5, 3))


def is_word(char: str) -> bool:
    return char.isalpha() or char.isdecimal() or char == "_"


def direct_search(text: str, names: set[str]) -> set[str]:
    """Every place of every name, then those that no larger place covers."""
    places = [(at, at + len(name), name) for name in names for at in range(len(text) - len(name) + 1) if text.startswith(name, at)
              and not (at and is_word(text[at - 1])) and not (at + len(name) < len(text) and is_word(text[at + len(name)]))]
    return {name for a, b, name in places if not any(c <= a and b <= d and d - c > b - a for c, d, _ in places)}


def test_names_in_texts_equal_a_direct_search(spark):
    rng = random.Random(3)
    words = ["sea", "view", "inn", "the", "é_1", "(old)", "-", "&", "හෝටල්", "bay"]
    phrase = lambda most: "".join(rng.choice(words) + rng.choice([" ", " ", " ", ""]) for _ in range(rng.randint(1, most))).strip()
    names = {name for name in (phrase(4) for _ in range(120)) if len(name) >= 4}
    texts = {phrase(14) for _ in range(400)} | {"", "sea", "sea view inn " * 400 + "x"}
    found = {}
    for r in L.names_in_texts(spark.createDataFrame([(t,) for t in sorted(texts)], "text string"),
                              spark.createDataFrame([(n,) for n in sorted(names)], "name string")).collect():
        found.setdefault(r.text, set()).add(r.name)
    assert found == {text: hits for text in texts if (hits := direct_search(text.strip(), names))}


def test_no_known_names(spark):
    texts = spark.createDataFrame([("Sea View Inn",)], "text string")
    assert L.names_in_texts(texts, spark.createDataFrame([], "name string")).collect() == []


def test_missed_hotels_of_each_kind_of_page(spark, tables):
    profiles = spark.createDataFrame([(site, field, selector, "text", None) for site in ("s", "mapstay")
                                      for field, selector in (("item", "div.card"), ("name", "b"))], EXTRACT_PROFILES)
    html = {
        1: ("s", "<div class=card><b>Tea  Inn</b></div><p>Near: SEA VIEW (new), Bay Inn Annex</p><script>Bay Inn</script>"),
        2: ("s", "<div class=card><b> </b><i>Tea Inn</i></div>"),
        3: ("other", "<p>Tea Inn</p><p>tea inn</p><template>Sea View</template>"),
        4: ("mapstay", "<script>window.__APP_STATE__ = {\"name\": \"Tea Inn\", \"address\": \"1 Road, Marisport\"};</script><p>Tea Inn</p><p>Sea View</p>"),
        5: ("mapstay", "<div class=card><i>Bay Inn · Marisport</i></div><p>Bay Inn</p><p>Tea Inns</p><p>Sea View</p>"),
        6: ("s", None), 7: ("s", "")}
    pages = spark.createDataFrame([(i, 1, 0, "search", SEEN, True, site, "u", "Kandor", *STAY, page) for i, (site, page) in html.items()], LISTING_PAGES)
    offers = spark.createDataFrame([(n,) for n in ("tea inn", "sea view", "bay inn", "bay inn annex", "inn", "<b></b>", "tea inn")], "name_key string")
    named = L.page_names(pages, profiles, tables.gazetteer)
    found = L.missed_hotels(named, L.known_names(offers)).collect()
    assert sorted(map(tuple, found)) == [
        (1, "s", "bay inn annex"), (1, "s", "sea view"), (2, "s", "tea inn"), (3, "other", "sea view"), (3, "other", "tea inn"),
        (4, "mapstay", "sea view"), (5, "mapstay", "sea view")]


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_each_text_and_name_is_cleaned_once(spark):
    """Copies are dropped before the costly cleaning, not after it."""
    offers = spark.range(20).selectExpr("concat('Sea View ', id % 3) AS name_key")
    known = L.known_names(offers)
    assert "composed" not in optimized(known).rpartition("Aggregate [name_key")[2]
    named = spark.createDataFrame([(1, "s", ["Sea View 1", None, "", "-"], None), (2, "s", ["Sea View 1"], ["sea view 1"]), (3, None, None, None)],
                                  "page_id bigint, source string, texts array<string>, extracted array<string>")
    stored = spark.createDataFrame(known.collect(), "name string")
    missed = L.missed_hotels(named, stored)
    assert optimized(missed).count("ArrowEvalPython") == 1
    assert [tuple(r) for r in missed.collect()] == [(1, "s", "sea view 1")]

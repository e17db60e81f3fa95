"""Property tests: brute-force checks of city matching, and results that do not depend on partitioning."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodgeflow.functions.places import Gazetteer
from lodgeflow.operators import analytics as A
from lodgeflow.operators import quality as Q


def brute_force_city(text: str, rows) -> str:
    """Longest whole-word alias in the lower-cased text; ties to the last city; override rows applied."""
    lowered = text.lower()
    best = None
    for r in rows:
        if re.search(r"(?=\b" + re.escape(r["alias"]) + r"\b)", lowered):
            cand = (len(r["alias"]), r["city"], r["alias"])
            best = cand if best is None or cand[:2] > best[:2] else best
    if best is None:
        return ""
    row = next(r for r in rows if r["alias"] == best[2])
    if row["unless_word"] and row["unless_pattern"] and re.search(r"\b" + re.escape(row["unless_word"]) + r"\b", lowered) \
            and re.search(row["unless_pattern"], lowered):
        return row["then_city"]
    return best[1]


WORDS = ["marisport", "Marisport City", "old", "capital", "Old Town", "velmar", "road", "fort", "coral", "bay",
         "coral bay", "kandor", "tea hills", "teahills", "lake", "side", "lakeside", "surf point", "near", "the",
         "beach", "marisport 03", "hotel", "inn", "-", ",", "velmar road", "2 km", "south marisport", "gemtown"]


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(WORDS), min_size=0, max_size=6).map(" ".join), min_size=1, max_size=20))
def test_city_matching_equals_brute_force(spark, tables, texts):
    gaz = Gazetteer(tables.gazetteer)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["c"] for r in df.select("i", gaz.match_text(F.col("t")).alias("c")).collect()}
    assert got == {i: brute_force_city(t, gaz.rows) for i, t in enumerate(texts)}


def test_kept_plus_rejected_equals_input(spark, tables):
    offers = tables.offers
    kept = Q.drop_junk(offers, tables.gazetteer, tables.source_registry).count()
    rejected = sum(r["dropped"] for r in Q.junk_counts(offers, tables.source_registry).collect())
    assert kept + rejected == offers.count()
    report = Q.validation_report(offers, tables.source_registry, "2027-01-01")
    totals = report.filter(F.col("measure").isin("accepted", "rejected")).agg(F.sum("value")).first()[0]
    assert totals == offers.count()


def test_results_do_not_depend_on_partitioning(spark, tables):
    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    one = tables.offers.coalesce(1)
    many = tables.offers.repartition(7, "hotel_name")
    for fn in (lambda o: A.top_hotels_per_city(o, tables.gazetteer, tables.source_registry),
               lambda o: A.monthly_checkins(o, tables.gazetteer, tables.source_registry, "Marisport", 2026),
               lambda o: A.best_value(o, tables.gazetteer, tables.source_registry, "Marisport"),
               lambda o: A.duplicate_offers(o)):
        assert rows(fn(one)) == rows(fn(many))

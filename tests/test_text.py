"""Column-cleaning expressions against worked examples, including odd input."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodgeflow.functions import text as X
from conftest import one_column


def run(spark, values, *exprs):
    df = one_column(spark, values)
    out = df.select("t", *[e(F.col("t")).alias(f"c{i}") for i, e in enumerate(exprs)]).collect()
    return {r["t"]: tuple(r[f"c{i}"] for i in range(len(exprs))) for r in out}


def test_parse_price(spark):
    got = run(spark, ["Rs. 25,000", "offers from 90", "2 nights US$ 300", "€1.234,50", "Approx. $120", "",
                      "LKR 18000", "£28", "GBP 1,200.50", "EUR 99"],
              lambda c: X.parse_price(c)[0], lambda c: X.parse_price(c)[1])
    assert got["Rs. 25,000"] == (25000.0, "LKR")
    assert got["offers from 90"] == (90.0, "LKR")        # 'rs' inside a word counts
    assert got["2 nights US$ 300"] == (2.0, "USD")      # the first number wins
    assert got["€1.234,50"] == (1.2345, "EUR")          # a decimal comma is dropped
    assert got["Approx. $120"] == (0.0, "USD")          # the first run is a lone dot
    assert got[""] == (0.0, "USD")
    assert got["LKR 18000"] == (18000.0, "LKR")
    assert got["£28"] == (28.0, "GBP")
    assert got["GBP 1,200.50"] == (1200.5, "GBP")
    assert got["EUR 99"] == (99.0, "EUR")


def test_parse_price_null(spark):
    row = one_column(spark, [None]).select(*X.parse_price(F.col("t"))).first()
    assert tuple(row) == (0.0, "USD")


def test_listing_scores(spark):
    cases = {"8.5": 8.5, "8.5/10": 8.5, "85%": 8.5, "85": 8.5, "4.5/5": 9.0, "Excellent 9.2": 9.2, "8%": 0.8,
             "6/5": 10.0, "85/100": 10.0, "8,7": 8.7, "": 0.0, "New to the site": 0.0}
    got = run(spark, list(cases), X.listing_score)
    assert {k: v[0] for k, v in got.items()} == pytest.approx(cases)


def test_review_scores(spark):
    cases = {"8.5": 8.5, "85%": 8.5, "4.5/5": 9.0, "85": 10.0, "8%": 8.0, "6/5": 12.0, "85/100": 85.0, "": 0.0,
             "Superb": 0.0}
    got = run(spark, list(cases), X.review_score)
    assert {k: v[0] for k, v in got.items()} == pytest.approx(cases)


def test_numbers(spark):
    got = run(spark, ["1,250 reviews", "(368)", "8.7 from 1,250 reviews", "No reviews yet", "1.2.3", "9" * 30],
              X.digits_number, X.decimal_number, X.integer_number)
    assert got["1,250 reviews"] == (1250, 1250.0, 1250)
    assert got["(368)"] == (368, 368.0, 368)
    assert got["8.7 from 1,250 reviews"][0] == 871250
    assert got["No reviews yet"] == (0, 0.0, 0)
    assert got["1.2.3"] == (123, 0.0, 0)                 # two dots do not read as a decimal
    assert got["9" * 30][0] == 0                         # too large for 64 bits


def test_clean_text(spark):
    got = run(spark, ["<b>Spa</b> 50%!", " Café  Côte ", "a b", "x:y! z", "Hôtel 😀 ok", "tab\there"],
              X.clean_text)
    assert got["<b>Spa</b> 50%!"] == ("Spa 50",)
    assert got[" Café  Côte "] == ("Café Côte",)
    assert got["a b"] == ("a b",)                  # a no-break space is white space
    assert got["x:y! z"] == ("xy z",)
    assert got["Hôtel 😀 ok"] == ("Hôtel  ok",)          # a removed symbol leaves two spaces
    assert got["tab\there"] == ("tab here",)
    assert one_column(spark, [None]).select(X.clean_text(F.col("t"))).first()[0] == ""


def test_review_dates(spark):
    as_of = F.lit(dt.date(2027, 1, 1))
    got = run(spark, ["03/04/2026", "07/15/2026", "July 15, 2026", "15 July 2026", "2026-7-5", "Jul 5, 2026",
                      "5 jul 2026", "posted: 19/11/2024", "Reviewed:  july 1, 2025", "today", "Yesterday",
                      "invalid", "", "31/02/2026", "SUBMITTED: a while ago"],
              lambda c: X.review_date(c, as_of))
    assert got["03/04/2026"][0] == dt.date(2026, 4, 3)   # day first
    assert got["07/15/2026"][0] == dt.date(2026, 7, 15)  # month first only when day first fails
    assert got["July 15, 2026"][0] == dt.date(2026, 7, 15)
    assert got["15 July 2026"][0] == dt.date(2026, 7, 15)
    assert got["2026-7-5"][0] == dt.date(2026, 7, 5)
    assert got["Jul 5, 2026"][0] == dt.date(2026, 7, 5)
    assert got["5 jul 2026"][0] == dt.date(2026, 7, 5)
    assert got["posted: 19/11/2024"][0] == dt.date(2024, 11, 19)
    assert got["Reviewed:  july 1, 2025"][0] == dt.date(2025, 7, 1)
    assert got["today"][0] == dt.date(2027, 1, 1)
    assert got["Yesterday"][0] == dt.date(2026, 12, 31)
    for bad in ("invalid", "", "31/02/2026", "SUBMITTED: a while ago"):
        assert got[bad][0] is None


def test_coordinates(spark):
    got = run(spark, ["https://maps.example/place/@6.9271,79.8612,15z", "https://maps.example/?q=name-of-hotel",
                      "https://m.example/?q=7.1,80.2&ll=1,2", "https://m.example/?ll=-6.5,80", ""],
              lambda c: X.coordinates(c)[0], lambda c: X.coordinates(c)[1])
    assert got["https://maps.example/place/@6.9271,79.8612,15z"] == (6.9271, 79.8612)
    assert got["https://maps.example/?q=name-of-hotel"] == (None, None)
    assert got["https://m.example/?q=7.1,80.2&ll=1,2"] == (7.1, 80.2)
    assert got["https://m.example/?ll=-6.5,80"] == (-6.5, 80.0)
    assert got[""] == (None, None)


def test_absolutize(spark):
    df = spark.createDataFrame([("/hotel/x.html", "https://a.example"), ("https://b.example/y", "https://a.example"),
                                ("", "https://a.example"), (None, "https://a.example"), ("/z", None)],
                               "link string, base string")
    got = [r[0] for r in df.select(X.absolutize(F.col("link"), F.col("base"))).collect()]
    assert got == ["https://a.example/hotel/x.html", "https://b.example/y", "", "", "/z"]

"""Gates, conformance, validation and file round trips on made-up offer rows, odd ones included."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from lodgeflow.operators import quality as Q
from lodgeflow.sources import offers_store as store
from lodgeflow.sources.tables import OFFERS

T0 = dt.datetime(2026, 6, 1, 8, 30, 0, 123456)


def offer(i, name="Palm House", source="stayfinder", city="Marisport", verified=True, rate=100.0, currency="USD",
          checkin=dt.date(2026, 7, 1), checkout=dt.date(2026, 7, 3), score=8.0, record_type=None, raw=None,
          search_city=None, address=None):
    return (i, name, source, city, None, checkin, checkout, rate, currency, None, None, None, score, 10, T0,
            None, address, search_city, record_type, verified, raw)


def rows(spark):
    return spark.createDataFrame([
        offer(1),
        offer(2, name="  unknown "),                      # junk name, padded
        offer(3, source="nosuchsite"),                    # unregistered source
        offer(4, source="opendata"),                      # catalogue source
        offer(5, verified=False),                         # unverified travel row
        offer(6, verified=None),
        offer(7, source="tourstat", record_type="tourist_arrival", verified=None),
        offer(8, source="tourstat", record_type="hotel_occupancy", verified=None),
        offer(9, city="marisport city"),
        offer(10, city=None),
        offer(11, name=None),
        offer(12, name="", city="—"),
        offer(13, source=" StayFinder ", city="  kandor ", currency="Rs", rate=None, score=15.0,
              checkout=dt.date(2026, 6, 30), raw='{"page": 2, "search_city": "Old"}', search_city="Kandor"),
        offer(14, currency=" €", raw="[1, 2]", checkin=None, checkout=None),
        offer(15, rate=-5.0, currency="", name="x" * 501),
    ], OFFERS)


def test_write_gate(spark, tables):
    kept = Q.drop_junk(rows(spark), tables.gazetteer, tables.source_registry)
    got = {r["id"]: r["city"] for r in kept.collect()}
    assert sorted(got) == [1, 8, 9, 13, 14, 15]
    assert got[9] == "Marisport" and got[13] == "Kandor"
    reasons = {r["junk_reason"]: r["dropped"] for r in Q.junk_counts(rows(spark), tables.source_registry).collect()}
    assert reasons == {"name": 3, "source": 2, "unverified": 2, "statistics": 1, "city": 1}


def test_read_gate(spark, tables):
    kept = sorted(r["id"] for r in Q.quality_filter(rows(spark), tables.source_registry).collect())
    # the read gate does not trim, ignores the verified flag and lets an empty name pass
    assert kept == [1, 2, 3, 5, 6, 7, 8, 9, 13, 14, 15]


def test_conform(spark, tables):
    out = {r["id"]: r for r in Q.conform_offers(rows(spark), tables.gazetteer).collect()}
    r13 = out[13]
    assert (r13["source"], r13["city"], r13["currency"], r13["nightly_rate"], r13["country"]) == \
        ("stayfinder", "Kandor", "LKR", 0.0, "Ceylara")
    assert json.loads(r13["raw_data"]) == {"page": 2, "search_city": "Kandor", "location_verified": True}
    r14 = out[14]
    assert (r14["currency"], r14["checkin_date"], r14["checkout_date"]) == ("EUR", dt.date(2026, 6, 1), dt.date(2026, 6, 1))
    assert json.loads(r14["raw_data"]) == {"location_verified": True}     # a JSON array contributes nothing
    assert out[15]["currency"] == "USD"
    assert out[10]["raw_data"] == '{"location_verified":true}'


def test_validate(spark, tables):
    got = {r["id"]: list(r["errors"]) for r in Q.validate_offers(rows(spark), tables.source_registry,
                                                                  dt.date(2026, 1, 1)).collect()}
    assert got[1] == []
    assert got[13] == ["source", "checkout", "rate", "score"]   # the source is lower-cased, not trimmed
    assert got[15] == ["name", "rate", "currency"]
    assert "source" in got[3] and "city" in got[10] and "name" in got[11]
    assert got[14] == ["checkin"]
    report = {(r["source"], r["measure"]): r["value"] for r in
              Q.validation_report(rows(spark), tables.source_registry, dt.date(2026, 1, 1)).collect()}
    assert report[("stayfinder", "accepted")] + report[("stayfinder", "rejected")] == 11


def test_precheck(spark, tables):
    got = {r["id"]: r["reason"] for r in Q.precheck_offers(rows(spark), tables.source_registry).collect()}
    assert got[1] is None
    assert got[10] == "missing city" and got[11] == "missing hotel_name" and got[12] == "missing hotel_name"
    assert got[3] == "invalid source" and got[2] == "junk" and got[14] == "missing checkin_date"
    assert got[15] == "negative rate"


def test_csv_and_json_round_trip(spark, tmp_path):
    odd = spark.createDataFrame([offer(90, name=' Quote "Inn", by the\nsea ', city=" "),
                                 offer(91, name="Café Côte", city="")], OFFERS)
    df = rows(spark).unionByName(odd)
    store.write_csv(df, str(tmp_path / "csv"), mode="overwrite")
    back = store.read_csv(spark, str(tmp_path / "csv"))
    want = df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                       for c, t in df.select(*store.CSV_COLUMNS).dtypes])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    store.write_json(df, str(tmp_path / "json"), mode="overwrite")
    again = sorted(tuple(r) for r in store.read_json(spark, str(tmp_path / "json")).collect())
    assert again == sorted(tuple(r) for r in df.collect())


def test_write_gate_trims_any_white_space(spark, tables):
    df = spark.createDataFrame([offer(1, name="\tUnknown "), offer(2, city="　n/a "), offer(3)], OFFERS)
    kept = [r["id"] for r in Q.drop_junk(df, tables.gazetteer, tables.source_registry).collect()]
    assert kept == [3]


def parses(frame, capsys):
    """How often the executed plan of a frame parses JSON text."""
    capsys.readouterr()
    frame.explain()
    return capsys.readouterr().out.count("from_json(")


def test_json_is_parsed_once_for_all_uses(spark, tables, tmp_path, capsys):
    (tmp_path / "a.json").write_text('[{"id": 1}]')
    offers, _ = store.read_json_arrays(spark, str(tmp_path))
    gated = Q.drop_junk(offers, tables.gazetteer, tables.source_registry)
    assert 0 < parses(gated, capsys) == parses(offers, capsys)  # the gate reads parsed values
    merged = spark.createDataFrame([offer(1)], OFFERS).select(Q.merged_raw_data())
    assert parses(merged, capsys) == 2  # raw_data and the promoted columns


def test_arrays_with_elements_that_are_no_objects(spark, tmp_path):
    # made-up files
    texts = ['[{"id": 1}, null, {"id": 2}]', ' \n[null]', '[{"id": 3}, [{"id": 4}], "text", {"id": "5", "raw_data": {"a": [1]}}]', '[{}]', '1, [2]', '[{"id": 6}], 7']
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.json").write_text(text)
    offers, unreadable = store.read_json_arrays(spark, str(tmp_path))
    assert sorted((r.id or 0, r.raw_data) for r in offers.collect()) == [(0, None), (1, None), (2, None), (3, None), (5, '{"a":[1]}')]
    assert {r.file for r in unreadable.collect()} == {"4.json", "5.json"}

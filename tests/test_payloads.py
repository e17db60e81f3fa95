"""API payload flattening, enrichment and catalogue jobs on made-up bodies."""

from __future__ import annotations

import datetime as dt
import json
from lodgeflow.sources.tables import API_PAYLOADS

T0 = dt.datetime(2026, 1, 1)


def payloads(spark, rows):
    return spark.createDataFrame([(pid, sid, src, kind, T0, body) for pid, sid, src, kind, body in rows], API_PAYLOADS)


SEARCH = json.dumps({"results": {"hotelResults": [
    {"hotelName": "Palm House", "cityName": "", "countryName": "Ceylara", "reviewScore": 87, "reviewCount": 12,
     "hotelUrl": "/h/palm", "address": "1 Beach Road, MARISPORT", "priceDetail": {"displayPrice": 150.0, "currency": "usd"}},
    {"hotelName": "Quiet Nook", "cityName": " kandor city ", "reviewScore": None, "address": "2 km from the beach",
     "priceDetail": {"displayPrice": 0, "currency": None}}]}})
GRAPHQL = json.dumps({"data": {"propertySearch": {"properties": [
    {"name": "Palm House", "price": {"lead": {"amount": 140.0}}, "reviews": {"score": 8.1, "total": 40}},
    {"name": "Quiet Nook", "price": None, "reviews": {"score": 7.0, "total": 3}}]}}})


def offers(spark):
    cols = "page_id bigint, item_pos int, search_id bigint, source string, search_city string, hotel_name string, " \
           "nightly_rate double, currency string, guest_score double, review_count bigint, city string"
    return spark.createDataFrame([
        (1, 0, 7, "tripnest", "Marisport", "palm house ", 0.0, "USD", 0.0, 0, "Marisport"),
        (1, 1, 7, "tripnest", "Marisport", "Other", 90.0, "LKR", 8.0, 5, "Kandor"),
        (2, 0, 7, "tripnest", "Marisport", "Quiet Nook", 50.0, "USD", 0.0, 0, ""),
        (3, 0, 7, "tripnest", "Atlantis", "Palm House", None, None, None, None, ""),
    ], cols)


CKAN_SEARCH = json.dumps({"success": True, "result": {"results": [{"id": "d1", "name": "arrivals", "title": "Arrivals"},
                                                                   {"id": "d2", "name": "x", "title": "X"}]}})
CKAN_FAIL = json.dumps({"success": False, "result": {"results": [{"id": "d9"}]}})
CKAN_LIST = json.dumps({"success": True, "result": ["arrivals", "hotels"]})
DATASET_OLD = json.dumps({"success": True, "result": {"id": "d1", "name": "old", "resources": []}})
DATASET = json.dumps({"success": True, "result": {"id": "d1", "name": "arrivals", "notes": "n", "tags": [{"name": "t1"}],
                      "resources": [{"id": "r1", "name": "csv", "format": "CSV", "url": "u1", "size": 10},
                                    {"id": "r2", "name": "json"}]}})


def test_catalogue_job_falls_back_to_listing_html(spark, tables, tmp_path):
    """No catalogue search succeeds, so datasets come from the listing page; made-up tables."""
    from lodgeflow.plans.ingest import collect_catalog
    from lodgeflow.sources.tables import GOV_PAGES, Tables

    folder = str(tmp_path / "tables")
    payloads(spark, [(1, None, "opendata", "ckan_search", CKAN_FAIL), (2, None, "opendata", "ckan_dataset", DATASET)]) \
        .write.parquet(f"{folder}/api_payloads.parquet")
    html = ('<ul><li class="dataset-item"><h3 class="dataset-heading"><a href="/dataset/a">Arrivals</a></h3>'
            '<div class="notes">Monthly</div></li></ul>')
    spark.createDataFrame([(9, "opendata", "catalogue", "u", None, None, T0, html)], GOV_PAGES) \
        .write.parquet(f"{folder}/gov_pages.parquet")
    tables.source_registry.write.parquet(f"{folder}/source_registry.parquet")
    paths = collect_catalog(spark, Tables(spark, folder), str(tmp_path / "out"))
    rows = spark.read.parquet(paths["catalog"]).collect()
    assert [(r["dataset_id"], r["dataset_name"], r["description"], r["resource_id"]) for r in rows] == \
        [(None, "Arrivals", "Monthly", None)]
    assert spark.read.parquet(paths["resources"]).count() == 0    # the dataset was never found by a search

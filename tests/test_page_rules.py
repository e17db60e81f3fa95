"""Rules for pages and payloads on small made-up inputs, with the expected values written out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.functions.html import parse_html, selector
from lodgeflow.operators import extract as E
from lodgeflow.operators import quality as Q
from lodgeflow.session import is_folder
from lodgeflow.sources.pages import map_rows


def test_hotels_at_any_depth_in_document_order():
    page = ('<script>AF_initDataCallback({data: [{"title": "Palm House", "userRating": 4.5}]});</script>'
            '<script>window.__APP_STATE__ = {"name": "Reef Inn", "price": "$80", "near": [{"name": "Bay", "price": 1}, '
            '{"name": "Hill Lodge", "formattedAddress": "Fort 1", "rating": 0}, {"name": "No details"}]};</script>'
            '<script>window.__APP_STATE__ = {broken;</script>')
    assert E.hotel_objects(E.find_blobs(page)) == [
        {"position": 0, "name": "Palm House", "rating": "4.5", "price": None, "address": ""},
        {"position": 1, "name": "Reef Inn", "rating": None, "price": "$80", "address": ""},
        {"position": 2, "name": "Hill Lodge", "rating": None, "price": None, "address": "Fort 1"}]
    assert E.hotel_objects(E.find_blobs(None)) == []


def _tags(node, tag):
    found = [] if isinstance(node, str) else [node.get_text()] if node.tag == tag else []
    return found + ([] if isinstance(node, str) else [t for child in node.children for t in _tags(child, tag)])


def test_unclosed_items_and_cells_end_where_the_next_begins():
    assert _tags(parse_html("<ul><li>A 10<li>B 20</ul>"), "li") == ["A 10", "B 20"]
    assert _tags(parse_html("<table><tr><td>1<td>2<tr><td>3</table>"), "td") == ["1", "2", "3"]
    assert _tags(parse_html("<ul><li>A<ul><li>inner</ul><li>B</ul>"), "li")[-1] == "B"


def test_fallbacks_serve_only_the_map_site(spark, tables):
    from lodgeflow.functions.places import Gazetteer
    city = tables.gazetteer.select("city").first()[0]
    rows = [(site, [("Harbour Rest", f"1 Road, {city}")]) for site in ("mapstay", "stayfinder")]
    pages = spark.createDataFrame(rows, "source string, candidates array<struct<name: string, address: string>>").withColumn(
        "items", F.array().cast("array<struct<name: string>>"))
    routes = {r.source: r.route for r in pages.withColumn("route", E.page_route(Gazetteer(tables.gazetteer))).collect()}
    assert routes == {"mapstay": "json", "stayfinder": "none"}


def test_repeated_raw_data_key_keeps_its_last_value(spark):
    rows = spark.createDataFrame([('{"a": 1, "b": 2, "a": 3}', None, None, None)], "raw_data string, search_city string, record_type string, location_verified boolean")
    merged = rows.select(F.from_json(Q.merged_raw_data(), "a int, b int").alias("m")).first().m
    assert (merged.a, merged.b) == (3, 2)


def test_folders_are_found_by_path_and_uri(spark, tmp_path):
    (tmp_path / "file").write_text("x")
    assert is_folder(spark, str(tmp_path)) and is_folder(spark, tmp_path.as_uri())
    assert not is_folder(spark, str(tmp_path / "file")) and not is_folder(spark, str(tmp_path / "none"))


def test_results_of_few_rows_are_held_at_a_time(spark):
    class Result(dict):
        held = 0

        def __init__(self, **values):
            super().__init__(**values)
            Result.held += 1

        def __del__(self):
            Result.held -= 1

    rows = spark.range(0, 1000, 1, 1)
    out = map_rows(rows, ("id",), ("id",), T.StructType([T.StructField("held", T.IntegerType())]), lambda row: [Result(held=Result.held)])
    found = out.collect()
    assert sorted(r["id"] for r in found) == list(range(1000))
    assert max(r["held"] for r in found) < 200


def test_pages_of_one_file_split_are_dealt_out(spark):
    rows = spark.range(0, 8000, 1, 8).where("id < 1000")  # all in the first of eight splits
    out = map_rows(rows, ("id",), ("id",), T.StructType([T.StructField("same", T.LongType())]), lambda row: [{"same": row["id"]}], spread_on="id")
    tasks = out.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in tasks) == 1000
    assert max(r["count"] for r in tasks) < 200


def test_elements_inside_another_are_a_slice_of_the_page():
    page = parse_html("<div id='a'><p class='x'>1<b>2</b><p>3</div><div><p class='x y'>4</div><br><i>5")
    first, second = (node for node in page.elements() if node.tag == "div")
    assert [node.get_text() for node in first.iter_descendants()] == ["12", "2", "3"]
    assert [node.get_text() for node in second.iter_descendants()] == ["4"]
    assert [node.get_text() for node in selector(".x, i").select(page)] == ["12", "4", "5"]
    assert selector("#a").select(second) == [] and selector("p + p").select_one(first).get_text() == "3"

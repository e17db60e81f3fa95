"""Streams equal their batch twins over several micro-batches, after a restart and with late input."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from lodgeflow.operators import analytics as A
from lodgeflow.operators import health as H
from lodgeflow.plans import ingest as I
from lodgeflow.sources.tables import Tables
from lodgeflow.streaming import jobs as R


def split_table(src_dir: str, dst_dir: str, name: str, parts: list, key=None) -> list[str]:
    """Write ``name`` as several files: rows are assigned to parts by ``key`` (default: row order)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    paths = []
    n = len(parts)
    for i in range(n):
        if key is None:
            size = (table.num_rows + n - 1) // n
            chunk = table.slice(i * size, size)
        else:
            chunk = table.filter(key(table, n, i))
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path) if parts[i] else None
        paths.append(path)
    return paths


def rows_of(df, cols=None):
    out = df.select(*(cols or df.columns)).collect()
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in out), key=repr)


@pytest.fixture
def work(tmp_path):
    return str(tmp_path)


def test_source_status_in_three_batches_with_restart(spark, mid_dir, work):
    src = os.path.join(work, "in")
    # reversed arrival order: completions arrive before their starts
    table = pq.read_table(os.path.join(mid_dir, "run_events.parquet"))
    table = table.take(list(range(table.num_rows - 1, -1, -1)))
    os.makedirs(os.path.join(src, "run_events.parquet"))
    third = table.num_rows // 3 + 1
    for i in range(2):
        pq.write_table(table.slice(i * third, third), os.path.join(src, "run_events.parquet", f"p{i}.parquet"))
    out = os.path.join(work, "out")
    R.stream_source_status(R.read_stream(spark, src, "run_events", max_files_per_trigger=1), out)
    # restart from the checkpoint after the last third arrives
    pq.write_table(table.slice(2 * third, third), os.path.join(src, "run_events.parquet", "p2.parquet"))
    paths = R.stream_source_status(R.read_stream(spark, src, "run_events", max_files_per_trigger=1), out)
    got = R.current_status(spark, paths["status"])
    want = H.source_status(H.build_runs(Tables(spark, mid_dir).run_events))
    assert rows_of(got, want.columns) == rows_of(want)
    batches = spark.read.parquet(paths["runs"]).select("batch_id").distinct().count()
    assert batches == 3


def test_monthly_checkins_stream(spark, mid_dir, work):
    src = os.path.join(work, "in")
    split_table(mid_dir, src, "offers", [1, 1, 1])
    t = Tables(spark, mid_dir)
    paths = R.stream_monthly_checkins(R.read_stream(spark, src, "offers", max_files_per_trigger=1),
                                      t.gazetteer, t.source_registry, os.path.join(work, "out"))
    got = R.current_status(spark, paths["months"])
    want = A.monthly_checkins(t.offers, t.gazetteer, t.source_registry, "Marisport", 2026)
    assert rows_of(got, want.columns) == rows_of(want)


def test_request_rate_counts_late_rows_once(spark, mid_dir, work):
    src = os.path.join(work, "in")
    split_table(mid_dir, src, "fetch_events", [1, 1, 1, 1])
    paths = R.stream_request_rate(R.read_stream(spark, src, "fetch_events", max_files_per_trigger=1),
                                  os.path.join(work, "out"))
    got = R.latest_per_key(spark, paths["windows"], ["source", "window_start"])
    batch = R.request_rate(Tables(spark, mid_dir).fetch_events)   # the same query, run as a batch
    assert rows_of(got, batch.columns) == rows_of(batch)


def test_fetch_rollup_counts_every_fetch_once(spark, mid_dir, work, monkeypatch):
    monkeypatch.setattr(R, "COMPACT_EVERY", 2)  # so that a few batches make snapshots
    src, out = os.path.join(work, "in"), os.path.join(work, "out")
    files = split_table(mid_dir, src, "fetch_events", [1, 1, 1, 1])
    shutil.copy(files[0], files[0].replace("part-000", "part-004"))  # delivered again as a whole
    R.stream_fetch_rollup(R.read_stream(spark, src, "fetch_events", max_files_per_trigger=1), out)
    shutil.copy(files[1], files[1].replace("part-001", "part-005"))  # and again after a restart
    paths = R.stream_fetch_rollup(R.read_stream(spark, src, "fetch_events", max_files_per_trigger=1), out)
    log, rollup = Tables(spark, mid_dir).fetch_events, R.current_rollup(spark, paths["rollup"])
    assert rows_of(rollup) == rows_of(H.roll_up_fetches(H.unique_fetches(log)), rollup.columns)
    assert rows_of(H.counters_of(rollup)) == rows_of(H.ingest_counters(log))
    assert rows_of(H.histograms_of(rollup)) == rows_of(H.duration_histograms(log))


def test_ingest_pages_stream_equals_batch(spark, mid_dir, work):
    src = os.path.join(work, "in")
    # each search's pages arrive in one file; detail and review pages in their own
    def by_search(table, n, i):
        sid = pc.fill_null(table.column("search_id"), -1)
        return pc.equal(pc.bit_wise_and(pc.add(sid, 1), 1 if n == 2 else 3), i)
    split_table(mid_dir, src, "listing_pages", [1, 1, 1, 1], key=by_search)
    t = Tables(spark, mid_dir)
    paths = R.stream_ingest_pages(R.read_stream(spark, src, "listing_pages", max_files_per_trigger=1), t,
                                  os.path.join(work, "out"))
    got = spark.read.parquet(paths["offers"]).select(*I.OFFER_COLUMNS)
    result = I.collect_listing_pages(spark, t, os.path.join(work, "batch"))
    want = spark.read.parquet(result["paths"]["offers"]).select(*I.OFFER_COLUMNS)
    assert rows_of(got) == rows_of(want)
    assert result["saved"] == want.count()


def ingest_arrivals(spark, work, small_dir, arrivals):
    """Stream made-up pages (page_id, page_no, hotel, next control, minute) that arrive one group after the other.

    The stream is stopped and started again between them.  Returns the appended rows (batch, page_id, hotel).
    """
    from lodgeflow.sources.tables import LISTING_PAGES

    card = ('<div data-testid="property-card"><div data-testid="title">{}</div>'
            '<span data-testid="address">1 Beach Road, Marisport</span></div>')

    def page(pid, no, name, button, minute):
        html = f"<html><body>{card.format(name)}<button class='pagination-next' {button}>Next</button></body></html>" if name else None
        return (pid, 1, no, "search", dt.datetime(2026, 3, 1, 12, minute), name is not None, "stayfinder",
                "https://stayfinder.example/s", "Marisport", dt.date(2026, 7, 1), dt.date(2026, 7, 3), html)

    stream_dir = os.path.join(work, "flat", "listing_pages.parquet")
    os.makedirs(stream_dir)
    for i, rows in enumerate(arrivals):
        spark.createDataFrame([page(*row) for row in rows], LISTING_PAGES).coalesce(1).write.parquet(os.path.join(work, f"part{i}"))
        for f in glob.glob(os.path.join(work, f"part{i}", "*.parquet")):
            shutil.copy(f, os.path.join(stream_dir, f"p{i}-{os.path.basename(f)}"))
        # folders given as URIs, as on shared storage
        paths = R.stream_ingest_pages(R.read_stream(spark, f"file://{work}/flat", "listing_pages"),
                                      Tables(spark, small_dir), f"file://{work}/out")
    return sorted(map(tuple, spark.read.parquet(paths["offers"]).select("batch_id", "page_id", "hotel_name").collect()))


def test_ingest_pages_search_split_across_batches(spark, work, small_dir):
    found = ingest_arrivals(spark, work, small_dir, [
        [(11, 1, "Second Page Inn", "disabled", 2)],        # page 0 is missing, nothing is kept
        [(10, 0, "First Page Inn", "", 1)],                 # pages 0 and 1 are kept
        [(12, 2, "Beyond The End Inn", "", 3)],             # after the last page, ignored
        [(13, 0, "First Page Inn", "", 9)],                 # captured again after the search finished
        [(14, 0, "First Page Inn", "", 0)]])                # a late capture with an earlier time
    assert found == [(1, 10, "First Page Inn"), (1, 11, "Second Page Inn")]


def test_ingest_pages_after_a_search_has_ended_early(spark, work, small_dir):
    found = ingest_arrivals(spark, work, small_dir, [
        [(20, 0, "First Page Inn", "", 1), (21, 1, None, "", 5), (22, 2, "Third Page Inn", "disabled", 6)],  # page 1 failed
        [(23, 1, "Second Page Inn", "", 4)]])               # an earlier capture of page 1 arrives late
    assert found == [(0, 20, "First Page Inn"), (1, 22, "Third Page Inn"), (1, 23, "Second Page Inn")]


@pytest.mark.parametrize("compact_every", [1, 16])
def test_source_status_when_a_latest_run_is_corrected(spark, work, monkeypatch, compact_every):
    """A run's completion is followed, one batch later, by a later failed completion of the same run.

    The events are made up for this test.
    """
    from lodgeflow.sources.tables import RUN_EVENTS

    monkeypatch.setattr(R, "COMPACT_EVERY", compact_every)
    t = lambda minute: dt.datetime(2026, 5, 1, 10, minute)

    def ev(run, event, minute, source, status, records=0, data=None, duration=None, error=None):
        return (run, 1, event, t(minute), source, "Marisport", status, records, error, duration, data)

    batches = [
        [ev(1, "start", 0, "stayfinder", "running"), ev(1, "complete", 5, "stayfinder", "success", 10, t(4), 3.0),
         ev(2, "start", 1, "tripnest", "running"), ev(2, "complete", 6, "tripnest", "failed", 0, t(2), None, "boom")],
        [ev(1, "complete", 9, "stayfinder", "failed", 0, t(8), None, "blocked"),
         ev(3, "complete", 7, "tripnest", "success", 4, t(7), 1.234)],          # run 3 has no start yet
        [ev(3, "start", 2, "tripnest", "running"), ev(4, "start", 3, "stayfinder", "running")],
    ]
    folder = os.path.join(work, "in", "run_events.parquet")
    os.makedirs(folder)
    out = os.path.join(work, "out")
    events = []
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RUN_EVENTS).coalesce(1).write.parquet(os.path.join(work, f"b{i}"))
        for name in os.listdir(os.path.join(work, f"b{i}")):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(work, f"b{i}", name), os.path.join(folder, f"b{i}-{name}"))
        events += rows
        paths = R.stream_source_status(R.read_stream(spark, os.path.join(work, "in"), "run_events"), out)
        got = R.current_status(spark, paths["status"])
        want = H.source_status(H.build_runs(spark.createDataFrame(events, RUN_EVENTS)))
        assert rows_of(got, want.columns) == rows_of(want)
    final = {r["source"]: r for r in got.collect()}
    assert final["stayfinder"]["status"] == "failed" and final["stayfinder"]["last_success_at"] is None
    assert final["tripnest"]["status"] == "success" and final["tripnest"]["duration_seconds"] == 1.23

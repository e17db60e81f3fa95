"""Structured Streaming jobs: source status, fetch-log roll-up, request rates, health alerts, monthly figures, page ingest.

Every job reads its table as a file stream, keeps its state in Spark's
checkpointed state store or in per-micro-batch folders under the job's
output folder, and is restartable: each micro-batch writes to a folder
named by its batch id with overwrite, so a replayed batch replaces its own
output instead of adding to it.  The final answer is read back from those
folders.  Runners use ``trigger(availableNow=True)`` to process what has
arrived and stop; the same functions run continuously with another trigger.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lodgeflow.operators import extract as E
from lodgeflow.operators import health as H
from lodgeflow.operators import quality as Q
from lodgeflow.plans import ingest as I
from lodgeflow.session import is_folder, new_work_dir
from lodgeflow.sources.tables import SCHEMAS, SLOW_ROW_TASKS, Tables, conform_to

FETCH_LATENESS = "7 hours"
RATE_WINDOW, RATE_SLIDE = "60 seconds", "30 seconds"
ALERT_WINDOW = "1 hour"
ERROR_SHARE_LIMIT = 0.10
SILENCE_HOURS = 24
ALERT_AS_OF = dt.datetime(2027, 1, 1)
HOME_CITY, HOME_YEAR = "Marisport", 2026
COMPACT_EVERY = 16  # micro-batches between two snapshots of what a stream has stored


# ---------------------------------------------------------------------------------
# Reading and writing
# ---------------------------------------------------------------------------------

def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` under ``root``: a folder of Parquet files, or one Parquet file.

    New files dropped into the folder are picked up by later micro-batches.
    Columns are projected onto the table's declared schema.
    """
    path = os.path.join(root, f"{name}.parquet")
    file_schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(file_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        stream = reader.parquet(path)
    else:
        stream = reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    schema = SCHEMAS.get(name)
    return conform_to(stream, schema) if schema is not None else stream


def batch_folder(out_dir: str, batch_id: int) -> str:
    return os.path.join(out_dir, f"batch_id={batch_id}")


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a replayed attempt."""
    df.write.mode("overwrite").parquet(batch_folder(out_dir, batch_id))


def _snapshot_folder(out_dir: str, batch_id: int) -> str:
    return batch_folder(f"{out_dir}-snapshots", batch_id)


def written_until(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """What all micro-batches up to ``batch_id`` wrote: the newest snapshot (:func:`compact`) and the batches after it."""
    newest = batch_id - batch_id % COMPACT_EVERY
    parts = [_snapshot_folder(out_dir, newest)] if newest else [batch_folder(out_dir, 0)]
    return spark.read.parquet(*parts, *[batch_folder(out_dir, b) for b in range(newest + 1, batch_id + 1)])


def compact(spark: SparkSession, out_dir: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """After every COMPACT_EVERY-th batch write all that counts so far as one snapshot, so that reads don't grow with the batches."""
    if batch_id and batch_id % COMPACT_EVERY == 0:
        rows = written_until(spark, out_dir, batch_id - 1).unionByName(spark.read.parquet(batch_folder(out_dir, batch_id)))
        merge(rows).write.mode("overwrite").parquet(_snapshot_folder(out_dir, batch_id))


def latest_per_key(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Across all micro-batch folders, the row each key had in the newest batch that wrote it."""
    rows = spark.read.parquet(out_dir)
    cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, "_v.*")


def run_until_caught_up(stream_writer, checkpoint: str) -> None:
    """Process everything that has arrived, then stop (restartable from ``checkpoint``)."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _folders(work_dir: str, *names: str) -> dict[str, str]:
    return {n: os.path.join(work_dir, n) for n in names}


# ---------------------------------------------------------------------------------
# Source status from run events
# ---------------------------------------------------------------------------------

def latest_versions(runs: DataFrame) -> DataFrame:
    """The newest stored version of each run."""
    return runs.groupBy("run_id").agg(F.max_by(F.struct("s", "c", "source", "version"), "version").alias("v")).select("run_id", "v.*")


def stream_source_status(run_events: DataFrame, work_dir: str) -> dict[str, str]:
    """Keep every source's collection state current as run events arrive in any order.

    Events are paired per run in the state store (update mode: one small
    state per run, spread over executors by run id).  Each micro-batch
    stores the new versions of the runs it changed
    and merges them into the per-source fold of the previous batch.  The
    fold records which run holds each of its extremes; a source is
    re-folded from its stored run versions only when one of those runs
    changed (a repeated or corrected completion), so the answer stays
    exactly the batch one while a trigger normally reads only its own runs.
    Snapshots keep the latest version of each run, so a re-fold reads no
    more than that and the latest few batches.
    """
    paths = _folders(work_dir, "runs", "state", "status", "checkpoint")
    spark = run_events.sparkSession

    def fold(changed: DataFrame, batch_id: int) -> None:
        versions = changed.withColumns({"source": F.col("s.source"), "version": F.lit(batch_id)})
        write_batch(versions, paths["runs"], batch_id)
        compact(spark, paths["runs"], batch_id, latest_versions)
        current = spark.read.parquet(batch_folder(paths["runs"], batch_id)).drop("source", "version")
        delta = H.status_state(H.runs_from_pairs(current))
        previous = batch_folder(paths["state"], batch_id - 1)
        if batch_id > 0 and is_folder(spark, previous):
            before = spark.read.parquet(previous)
            touched = (H.state_run_ids(before).join(current.select("run_id"), "run_id", "left_semi")
                       .select("source").distinct())
            redo = sorted(r["source"] for r in touched.collect())
            kept = before.filter(~F.col("source").isin(*redo)) if redo else before
            fresh = delta.filter(~F.col("source").isin(*redo)) if redo else delta
            state = H.merge_status_states(kept, fresh)
            if redo:
                stored = written_until(spark, paths["runs"], batch_id).filter(F.col("source").isin(*redo))
                state = state.unionByName(H.status_state(H.runs_from_pairs(latest_versions(stored))))
        else:
            state = delta
        write_batch(state, paths["state"], batch_id)
        write_batch(H.status_from_state(spark.read.parquet(batch_folder(paths["state"], batch_id))),
                    paths["status"], batch_id)

    writer = H.pair_run_events(run_events).writeStream.outputMode("update").foreachBatch(fold)
    run_until_caught_up(writer, paths["checkpoint"])
    return paths


def current_status(spark: SparkSession, status_dir: str) -> DataFrame:
    """The status table written by the newest micro-batch."""
    written = spark.read.parquet(status_dir)
    newest = written.agg(F.max("batch_id")).first()[0]
    return written.filter(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def run_stream_source_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = stream_source_status(read_stream(spark, tables_dir, "run_events"), new_work_dir(spark, "stream-status"))
    return current_status(spark, paths["status"])


# ---------------------------------------------------------------------------------
# Fetch log: request rate and health alerts
# ---------------------------------------------------------------------------------

def unique_fetches(fetch_events: DataFrame, lateness: str = FETCH_LATENESS) -> DataFrame:
    """Fetches with an event-time watermark, each fetch id once (its copies share the timestamp)."""
    return fetch_events.withWatermark("ts", lateness).dropDuplicates(["fetch_id", "ts"])


def request_rate(fetch_events: DataFrame) -> DataFrame:
    """Requests per source in 60-second windows sliding every 30 seconds."""
    windows = unique_fetches(fetch_events).groupBy("source", F.window("ts", RATE_WINDOW, RATE_SLIDE).alias("w"))
    return windows.agg(F.count(F.lit(1)).alias("requests")).select(
        "source", F.col("w.start").alias("window_start"), "requests")


def stream_request_rate(fetch_events: DataFrame, work_dir: str) -> dict[str, str]:
    """Windowed request counts in update mode; each micro-batch writes the windows it changed."""
    paths = _folders(work_dir, "windows", "checkpoint")
    writer = request_rate(fetch_events).writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, paths["windows"], batch_id))
    run_until_caught_up(writer, paths["checkpoint"])
    return paths


def run_stream_request_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = stream_request_rate(read_stream(spark, tables_dir, "fetch_events"), new_work_dir(spark, "stream-rate"))
    return latest_per_key(spark, paths["windows"], ["source", "window_start"])


def hourly_health(fetch_events: DataFrame) -> DataFrame:
    """Per source and hour: requests, failures (status other than 200), rate-limit hits, latest time."""
    c = F.col
    windows = unique_fetches(fetch_events).groupBy("source", F.window("ts", ALERT_WINDOW).alias("w"))
    return windows.agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(c("status") != F.lit("200")).alias("failures"),
        F.count_if(c("status") == F.lit("429")).alias("rate_limited"),
        F.max("ts").alias("last_ts"),
    ).select("source", c("w.start").alias("window_start"), "requests", "failures", "rate_limited", "last_ts")


def health_alerts(hourly: DataFrame, as_of: dt.datetime = ALERT_AS_OF) -> DataFrame:
    """Alert rows from hourly figures: error rate over 10%, any rate limiting, silence over 24 hours."""
    c = F.col
    share = c("failures") / c("requests")
    error_rate = hourly.filter(share > ERROR_SHARE_LIMIT).select(
        "source", "window_start", F.lit("error_rate").alias("alert"), share.alias("value"))
    limited = hourly.filter(c("rate_limited") > 0).select(
        "source", "window_start", F.lit("rate_limited").alias("alert"), c("rate_limited").cast("double").alias("value"))
    as_of_ts = F.lit(as_of).cast("timestamp")
    last = hourly.groupBy("source").agg(F.max("last_ts").alias("last_ts"))
    hours = (F.unix_micros(as_of_ts) - F.unix_micros(c("last_ts"))) / F.lit(3_600_000_000.0)
    silent = last.filter(c("last_ts") < as_of_ts - F.expr(f"INTERVAL {SILENCE_HOURS} HOURS")).select(
        "source", F.lit(None).cast("timestamp").alias("window_start"), F.lit("no_data").alias("alert"),
        hours.alias("value"))
    return error_rate.unionByName(limited).unionByName(silent)


def stream_health_alerts(fetch_events: DataFrame, work_dir: str) -> dict[str, str]:
    """Hourly health figures in update mode; each micro-batch writes the hours it changed."""
    paths = _folders(work_dir, "hours", "checkpoint")
    writer = hourly_health(fetch_events).writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, paths["hours"], batch_id))
    run_until_caught_up(writer, paths["checkpoint"])
    return paths


def run_stream_health_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = stream_health_alerts(read_stream(spark, tables_dir, "fetch_events"), new_work_dir(spark, "stream-health"))
    return health_alerts(latest_per_key(spark, paths["hours"], ["source", "window_start"]))


# ---------------------------------------------------------------------------------
# Hourly roll-up of the fetch log
# ---------------------------------------------------------------------------------

def stream_fetch_rollup(fetch_events: DataFrame, work_dir: str) -> dict[str, str]:
    """Keep the hourly roll-up of the fetch log current as events arrive, however late.

    Every micro-batch adds the counts of its new fetches.  Copies of a fetch
    have the same time, so a batch is compared only with the ids stored for
    the weeks that it touches.  A replayed batch ignores and replaces what its
    first attempt wrote.
    """
    paths = _folders(work_dir, "ids", "rollup", "checkpoint")
    spark = fetch_events.sparkSession

    def fold(batch: DataFrame, batch_id: int) -> None:
        week = F.date_format(F.date_trunc("week", "ts"), "yyyyMMdd")
        fetches = H.unique_fetches(batch).withColumns({"week": week, "batch": F.lit(batch_id)})
        weeks = [r["week"] for r in batch.select(week.alias("week")).distinct().collect()]
        known = [folder for start in weeks if is_folder(spark, folder := f"{paths['ids']}/week={start}")]
        if known:
            before = spark.read.option("basePath", paths["ids"]).parquet(*known).filter(F.col("batch") < batch_id)
            fetches = fetches.join(before.select("fetch_id"), "fetch_id", "left_anti")
        fetches = fetches.persist()
        try:
            (fetches.select("fetch_id", "week", "batch").repartition("week").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("week", "batch").parquet(paths["ids"]))
            write_batch(H.roll_up_fetches(fetches), paths["rollup"], batch_id)
        finally:
            fetches.unpersist()
        compact(spark, paths["rollup"], batch_id, H.merge_rollups)

    run_until_caught_up(fetch_events.writeStream.foreachBatch(fold), paths["checkpoint"])
    return paths


def current_rollup(spark: SparkSession, rollup_dir: str) -> DataFrame:
    """The roll-up over all micro-batches so far."""
    newest = spark.read.parquet(rollup_dir).agg(F.max("batch_id")).first()[0]
    return H.merge_rollups(written_until(spark, rollup_dir, newest))


def run_stream_fetch_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = stream_fetch_rollup(read_stream(spark, tables_dir, "fetch_events"), new_work_dir(spark, "fetch-rollup"))
    return current_rollup(spark, paths["rollup"])


# ---------------------------------------------------------------------------------
# Monthly check-ins of a city
# ---------------------------------------------------------------------------------

def monthly_hotel_counts(offers: DataFrame, gazetteer: DataFrame, registry: DataFrame,
                         city: str, year: int) -> DataFrame:
    """Check-in rows per (month, hotel) of ``city`` in ``year`` after the read-side gate."""
    base = Q.analytic_base(offers, gazetteer, registry, city).filter(Q.year_range("checkin_date", year))
    return base.groupBy(F.date_format("checkin_date", "yyyy-MM").alias("month"), "hotel_name").agg(
        F.count(F.lit(1)).alias("checkins"))


def fold_months(per_hotel: DataFrame) -> DataFrame:
    """Per month: all check-ins and the number of distinct hotels."""
    return per_hotel.groupBy("month").agg(
        F.sum("checkins").cast("bigint").alias("checkins"),
        F.count_if(F.col("hotel_name").isNotNull()).alias("unique_hotels"))


def stream_monthly_checkins(offers: DataFrame, gazetteer: DataFrame, registry: DataFrame, work_dir: str,
                            city: str = HOME_CITY, year: int = HOME_YEAR) -> dict[str, str]:
    """Monthly figures kept current as offers are appended.

    State is one count per (month, hotel) — bounded by the hotels of one
    city and year — kept in complete mode; every trigger folds it into
    per-month totals, so distinct hotels stay exact across micro-batches.
    """
    paths = _folders(work_dir, "months", "checkpoint")
    writer = monthly_hotel_counts(offers, gazetteer, registry, city, year).writeStream.outputMode(
        "complete").foreachBatch(lambda df, batch_id: write_batch(fold_months(df), paths["months"], batch_id))
    run_until_caught_up(writer, paths["checkpoint"])
    return paths


def run_stream_monthly_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    paths = stream_monthly_checkins(read_stream(spark, tables_dir, "offers"), t.gazetteer, t.source_registry,
                                    new_work_dir(spark, "stream-months"))
    return current_status(spark, paths["months"])


# ---------------------------------------------------------------------------------
# Collection pages as a stream
# ---------------------------------------------------------------------------------

PAGE_RECORD = {"page_no": "int", "at": "bigint", "page_id": "bigint", "usable": "boolean", "last": "boolean",
               "appended": "boolean", "arrived": "string"}
WALK_STATE = ", ".join(f"{name} array<{dtype}>" for name, dtype in PAGE_RECORD.items())


def walk_search(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pages of one search to append now that further captures have arrived, by the rules of pagination.

    The state has a small record for each page number, that of its earliest
    capture so far, and is never dropped, so a capture may arrive at any
    time.  A page number is appended once, whatever captures follow.
    """
    pages = {row[0]: list(row) for row in zip(*state.get)} if state.exists else {}
    for frame in frames:
        for page_no, at, page_id, usable, last, _, arrived in zip(*(frame[name] for name in PAGE_RECORD)):
            old = pages.get(page_no)
            if old is None or (at, page_id) < (old[1], old[2]):
                pages[page_no] = [int(page_no), int(at), int(page_id), bool(usable), bool(last), old is not None and old[5], arrived]
    due, number = [], 0
    while number in pages and pages[number][3]:
        page = pages[number]
        if not page[5]:
            due.append((key[0], page[2], page[6]))
            page[5] = True
        if page[4]:
            break
        number += 1
    state.update(tuple(list(column) for column in zip(*pages.values())))
    yield pd.DataFrame(due, columns=["search_id", "page_id", "arrived"])


def stream_page_scan(pages: DataFrame, tables: Tables, path: str, checkpoint: str) -> None:
    """Parse new captures as they arrive and append the result to ``path``, in a folder for each hour of arrival."""
    tasks = SLOW_ROW_TASKS * pages.sparkSession.sparkContext.defaultParallelism
    spread = pages.repartition(tasks, "page_id")  # one file of pages is one task
    parsed = I.scan_collection_pages(spread, tables.extract_profiles, tables.gazetteer).withColumn(
        "arrived", F.date_format(F.current_timestamp(), "'h'yyyyMMddHH"))
    run_until_caught_up(parsed.writeStream.partitionBy("arrived").option("path", path), checkpoint)


def stream_ingest_pages(pages: DataFrame, tables: Tables, work_dir: str) -> dict[str, str]:
    """Extract, clean and append new captured pages as they arrive.

    A first stream parses each capture once.  A second one keeps a record of
    every page in Spark's state store and decides per search, over all pages
    that have arrived so far, which are due (:func:`walk_search`).  Only
    these are looked up among the parsed pages, in the hours in which they
    arrived, and become offers exactly as in the batch job.  So late pages
    count however late they are, rows already appended are never withdrawn,
    and a page number is never appended twice.  Each micro-batch writes
    under its batch id with overwrite, so a replay replaces its own output.
    """
    paths = _folders(work_dir, "scan", "kept", "offers", "scan-checkpoint", "checkpoint")
    spark = pages.sparkSession
    stream_page_scan(pages, tables, paths["scan"], paths["scan-checkpoint"])
    schema = spark.read.parquet(paths["scan"]).schema

    def append_due(due: DataFrame, batch_id: int) -> None:
        chosen = due.persist()
        try:
            hours = [r["arrived"] for r in chosen.select("arrived").distinct().collect()]
            scanned = spark.read.schema(schema).parquet(paths["scan"]).filter(F.col("arrived").isin(hours))
            kept = scanned.join(chosen, ["search_id", "page_id", "arrived"], "left_semi").drop("arrived")
            enriched = I.kept_page_offers(kept, batch_folder(paths["kept"], batch_id), tables)
        finally:
            chosen.unpersist()
        reason = Q.junk_reason(Q.Registry(tables.source_registry), record_type="_record_type")
        gated = enriched.withColumn("_record_type", F.lit(None).cast("string")).filter(reason.isNull())
        write_batch(I.conform_collected(gated, tables.gazetteer).select(*I.OFFER_COLUMNS), paths["offers"], batch_id)

    records = spark.readStream.schema(schema).parquet(paths["scan"]).filter("search_id IS NOT NULL AND page_no IS NOT NULL").select(
        "search_id", "page_no", F.unix_micros("fetched_at").alias("at"), "page_id", E.is_usable().alias("usable"),
        E.stops_after().alias("last"), F.lit(False).alias("appended"), "arrived")
    due = records.groupBy("search_id").applyInPandasWithState(
        walk_search, "search_id bigint, page_id bigint, arrived string", WALK_STATE, "append", GroupStateTimeout.NoTimeout)
    run_until_caught_up(due.writeStream.foreachBatch(append_due), paths["checkpoint"])
    return paths


def run_stream_ingest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    paths = stream_ingest_pages(read_stream(spark, tables_dir, "listing_pages"), t, new_work_dir(spark, "stream-pages"))
    return spark.read.parquet(paths["offers"]).select(*I.OFFER_COLUMNS)


# Reference SQL (DuckDB) for the final answers of the fetch-log streams over a whole table.
REQUEST_RATE_SQL = """
WITH f AS (SELECT DISTINCT fetch_id, ts, source FROM fetch_events),
w AS (SELECT source, fetch_id, to_timestamp((floor(epoch(ts) / 30) * 30) - k * 30) AS window_start
      FROM f, (VALUES (0), (1)) AS t(k))
SELECT source, window_start, count(DISTINCT fetch_id) AS requests FROM w GROUP BY ALL
"""

HEALTH_ALERTS_SQL = """
WITH f AS (SELECT DISTINCT * FROM fetch_events),
h AS (SELECT source, date_trunc('hour', ts) AS window_start, count(*) AS requests,
             count(*) FILTER (WHERE status <> '200') AS failures, count(*) FILTER (WHERE status = '429') AS limited
      FROM f GROUP BY ALL),
last AS (SELECT source, max(ts) AS last_ts FROM f GROUP BY source)
SELECT source, window_start, 'error_rate' AS alert, failures / requests AS value FROM h WHERE failures / requests > 0.1
UNION ALL
SELECT source, window_start, 'rate_limited', limited::DOUBLE FROM h WHERE limited > 0
UNION ALL
SELECT source, NULL, 'no_data', (epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(last_ts)) / 3600000000.0
FROM last WHERE last_ts < TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 24 HOURS
"""

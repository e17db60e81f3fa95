"""Collection status jobs: runs, source states, batches, freshness and fetch metrics.

``refresh_status_tables`` is the job run after each collection round: it
derives every status table from the append-only event logs and writes them
as new table versions, so re-running on the same input reproduces them and
events delivered twice change nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.operators import health as H
from lodgeflow.session import new_work_dir
from lodgeflow.sources.offers_store import write_table
from lodgeflow.sources.tables import Tables

RECENT_BATCHES_KEPT = 24


def run_build_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.build_runs(Tables(spark, tables_dir).run_events)


def run_source_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.source_status(run_build_runs(spark, tables_dir))


def run_source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    runs = H.build_runs(t.run_events)
    return H.source_freshness(t.source_registry, t.offers, runs, H.source_status(runs))


def run_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.batch_summary(run_build_runs(spark, tables_dir))


def run_recent_batches(spark: SparkSession, tables_dir: str, keep: int = RECENT_BATCHES_KEPT) -> DataFrame:
    return H.recent_batches(run_batch_summary(spark, tables_dir), keep=keep)


def run_freshness_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.freshness_summary(run_source_freshness(spark, tables_dir), run_batch_summary(spark, tables_dir))


def run_run_history(spark: SparkSession, tables_dir: str, source: str = "stayfinder", limit: int = 50) -> DataFrame:
    return H.run_history(run_build_runs(spark, tables_dir), source=source, limit=limit)


def run_ingest_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.ingest_counters(Tables(spark, tables_dir).fetch_events)


def run_duration_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.duration_histograms(Tables(spark, tables_dir).fetch_events)


def refresh_status_tables(spark: SparkSession, run_events: DataFrame, offers: DataFrame, registry: DataFrame,
                          output_dir: str) -> dict[str, str]:
    """Write runs, source status, recent batches, freshness and its summary under ``output_dir``.

    The runs table is written first and every later table is derived from
    that written copy, which cuts the lineage back to the event log.
    """
    paths = {name: os.path.join(output_dir, name) for name in
             ("runs", "source_status", "recent_batches", "source_freshness", "freshness_summary")}
    write_table(H.build_runs(run_events), paths["runs"])
    runs = spark.read.parquet(paths["runs"])
    write_table(H.source_status(runs), paths["source_status"])
    status = spark.read.parquet(paths["source_status"])
    batches = H.batch_summary(runs)
    write_table(H.recent_batches(batches, keep=RECENT_BATCHES_KEPT), paths["recent_batches"])
    write_table(H.source_freshness(registry, offers, runs, status), paths["source_freshness"])
    freshness = spark.read.parquet(paths["source_freshness"])
    write_table(H.freshness_summary(freshness, batches), paths["freshness_summary"])
    return paths


def run_refresh_source_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    paths = refresh_status_tables(spark, t.run_events, t.offers, t.source_registry,
                                  new_work_dir(spark, "status"))
    return spark.read.parquet(paths["source_freshness"])

"""Collection health: runs, source status, freshness, batches and fetch metrics.

Run events are append-only (``start`` and ``complete`` per run); the run
table is derived from them with one aggregation keyed by ``run_id``, so
arrival order and duplicate delivery do not matter.  Every per-source fold
below has a closed form (max/min over structs), which is also what lets the
streaming twin keep it current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.common import round_half_up
from lodgeflow.operators.analytics import QUALITY_WHERE_SQL
from lodgeflow.operators.quality import Registry, quality_predicate

RUN_COLUMNS = ("run_id", "batch_id", "source", "city", "status", "records_scraped", "error_message",
               "started_at", "completed_at", "duration_seconds", "data_last_scraped_at")


def pair_run_events(run_events: DataFrame) -> DataFrame:
    """Per run: the earliest start ``s`` and the latest completion ``c`` (structs; NULL when absent).

    Min and max over structs are mergeable, so this one aggregation serves
    both the batch job and the streaming state keyed by run.
    """
    is_start = F.col("event") == "start"
    is_done = F.col("event") == "complete"
    start = F.min(F.when(is_start, F.struct(
        F.col("ts").alias("ts"), "batch_id", "source", "city")))
    done = F.max(F.when(is_done, F.struct(
        F.col("ts").alias("ts"), "status", "records_scraped", "error_message", "duration_seconds",
        "data_last_scraped_at")))
    return run_events.groupBy("run_id").agg(start.alias("s"), done.alias("c"))


def runs_from_pairs(paired: DataFrame) -> DataFrame:
    """Run rows from paired events: runs with no start are ignored, unfinished ones stay 'started'."""
    finished = F.col("c").isNotNull()
    return paired.filter(F.col("s").isNotNull()).select(
        "run_id",
        F.col("s.batch_id").alias("batch_id"),
        F.col("s.source").alias("source"),
        F.col("s.city").alias("city"),
        F.when(finished, F.col("c.status")).otherwise(F.lit("started")).alias("status"),
        F.when(finished, F.col("c.records_scraped")).otherwise(F.lit(0).cast("bigint")).alias("records_scraped"),
        F.col("c.error_message").alias("error_message"),
        F.col("s.ts").alias("started_at"),
        F.col("c.ts").alias("completed_at"),
        F.col("c.duration_seconds").alias("duration_seconds"),
        F.col("c.data_last_scraped_at").alias("data_last_scraped_at"),
    )


def build_runs(run_events: DataFrame) -> DataFrame:
    """One row per run that has a start event, paired with its latest completion.

    A single aggregation keyed by ``run_id`` takes the earliest start and the
    latest completion (conditional min/max over structs), so the pairing is
    one exchange and needs no join.
    """
    return runs_from_pairs(pair_run_events(run_events))


STATE_FIELDS = ("latest", "ld", "ok_at", "ok_data", "fail_data")


def status_state(runs: DataFrame) -> DataFrame:
    """Per source, the mergeable fold of its finished runs.

    Each field is an extreme (max or min over structs) that also names the
    run holding it, so two states merge by taking the extremes again, and a
    change to a run can be checked against the runs a state depends on.
    """
    c = F.col
    success = c("status") == "success"
    finished = runs.filter(c("completed_at").isNotNull())
    return finished.groupBy("source").agg(
        F.max(F.struct(c("completed_at"), c("run_id"), c("status"), c("error_message"), c("city"),
                       c("records_scraped"))).alias("latest"),
        F.max(F.when(c("duration_seconds").isNotNull(),
                     F.struct(c("completed_at"), c("run_id"), c("duration_seconds")))).alias("ld"),
        F.max(F.when(success, F.struct(c("completed_at"), c("run_id")))).alias("ok_at"),
        F.max(F.when(success & c("data_last_scraped_at").isNotNull(),
                     F.struct(c("data_last_scraped_at").alias("at"), c("run_id")))).alias("ok_data"),
        F.min(F.when(~success & c("data_last_scraped_at").isNotNull(),
                     F.struct(c("data_last_scraped_at").alias("at"), c("run_id")))).alias("fail_data"),
    )


def merge_status_states(*states: DataFrame) -> DataFrame:
    """Combine status states by taking each field's extreme again."""
    union = states[0]
    for other in states[1:]:
        union = union.unionByName(other)
    return union.groupBy("source").agg(
        F.max("latest").alias("latest"), F.max("ld").alias("ld"), F.max("ok_at").alias("ok_at"),
        F.max("ok_data").alias("ok_data"), F.min("fail_data").alias("fail_data"))


def state_run_ids(state: DataFrame) -> DataFrame:
    """(source, run_id) of every run a status state depends on."""
    ids = F.array(*[F.col(f"{f}.run_id") for f in STATE_FIELDS])
    return state.select("source", F.explode(F.array_compact(ids)).alias("run_id"))


def status_from_state(state: DataFrame) -> DataFrame:
    data_at = F.coalesce(F.col("ok_data.at"), F.col("fail_data.at"))
    status = F.col("latest.status")
    return state.select(
        "source",
        status.alias("status"),
        F.col("latest.completed_at").alias("last_attempt_at"),
        F.col("latest.error_message").alias("last_error"),
        F.col("latest.city").alias("last_city"),
        F.col("latest.records_scraped").alias("last_records"),
        round_half_up(F.col("ld.duration_seconds"), 2).alias("duration_seconds"),
        F.col("ok_at.completed_at").alias("last_success_at"),
        data_at.alias("data_last_scraped_at"),
        (F.coalesce(status != "success", F.lit(True)) & data_at.isNotNull()).alias("using_cached_data"),
    )


def source_status(runs: DataFrame) -> DataFrame:
    """Current state of each source, folded from its finished runs in closed form."""
    return status_from_state(status_state(runs))


def source_freshness(registry: DataFrame, offers: DataFrame, runs: DataFrame, status: DataFrame) -> DataFrame:
    """One row per registered source: data time, last attempt, status, error, usable rows, stale flag.

    Every input is reduced to one row per source before the joins, so the
    joins only ever see a handful of rows per side.
    """
    reg = Registry(registry)
    c = F.col
    run_aggs = runs.groupBy("source").agg(
        F.max(F.struct(c("started_at"), c("run_id"), c("status"), c("error_message"))).alias("lr"),
        F.max(F.when(c("status") == "success", c("completed_at"))).alias("ok_done"),
    )
    offer_aggs = offers.groupBy("source").agg(
        F.max("scraped_at").alias("data_at"),
        F.count_if(F.coalesce(quality_predicate(reg), F.lit(False))).alias("record_count"),
    )
    st = status.select("source", c("status").alias("st_status"), c("last_attempt_at").alias("st_attempt"),
                       c("last_error").alias("st_error"), c("using_cached_data").alias("st_cached"))
    base = registry.select("source")
    joined = base.join(run_aggs, "source", "left").join(offer_aggs, "source", "left").join(st, "source", "left")
    has_run = c("lr").isNotNull()
    status_col = F.when(has_run, c("lr.status")).otherwise(F.coalesce(c("st_status"), F.lit("never")))
    run_error = c("lr.error_message")
    record_count = F.coalesce(c("record_count"), F.lit(0).cast("bigint"))
    return joined.select(
        "source",
        F.greatest(c("data_at"), c("ok_done")).alias("last_scraped_at"),
        F.when(has_run, c("lr.started_at")).otherwise(c("st_attempt")).alias("last_attempt_at"),
        status_col.alias("status"),
        F.when(run_error.isNotNull() & (run_error != ""), run_error).otherwise(c("st_error")).alias("error_message"),
        record_count.alias("record_count"),
        (((record_count > 0) & (status_col == "failed")) | F.coalesce(c("st_cached"), F.lit(False)))
        .alias("is_stale"),
    )


def batch_summary(runs: DataFrame) -> DataFrame:
    """Per batch: start, end, sources attempted, jobs and records (failed jobs count 0)."""
    c = F.col
    return runs.groupBy("batch_id").agg(
        F.min("started_at").alias("started_at"),
        F.max("completed_at").alias("finished_at"),
        F.countDistinct("source").alias("sources"),
        F.count(F.lit(1)).alias("jobs"),
        F.coalesce(F.sum(F.when(c("status") == "success", c("records_scraped"))), F.lit(0))
        .cast("bigint").alias("records"),
    )


def recent_batches(batches: DataFrame, keep: int = 24) -> DataFrame:
    """The newest batch summaries (by start, ties by larger batch id)."""
    return batches.orderBy(F.desc_nulls_last("started_at"), F.desc("batch_id")).limit(keep)


def freshness_summary(freshness: DataFrame, batches: DataFrame) -> DataFrame:
    """Newest data, newest batch and whether any source is serving stale data."""
    both = freshness.select("last_scraped_at", "is_stale", F.lit(None).cast("timestamp").alias("finished_at"))
    both = both.unionByName(batches.select(
        F.lit(None).cast("timestamp").alias("last_scraped_at"), F.lit(None).cast("boolean").alias("is_stale"),
        "finished_at"))
    return both.agg(
        F.max("last_scraped_at").alias("latest_data_at"),
        F.max("finished_at").alias("latest_batch_at"),
        F.coalesce(F.bool_or("is_stale"), F.lit(False)).alias("any_stale"),
    )


def run_history(runs: DataFrame, source: str | None = None, run_id: int | None = None,
                limit: int = 50) -> DataFrame:
    """Latest runs of a source by start time, or one run by id."""
    out = runs
    if run_id is not None:
        return out.filter(F.col("run_id") == F.lit(run_id))
    if source:
        out = out.filter(F.col("source") == F.lit(source))
    return out.orderBy(F.desc_nulls_last("started_at"), F.desc("run_id")).limit(limit).select(*RUN_COLUMNS)


# ---------------------------------------------------------------------------------
# Fetch-log metrics
# ---------------------------------------------------------------------------------

def unique_fetches(fetch_events: DataFrame) -> DataFrame:
    """One row per fetch_id (rows sharing a fetch_id are identical copies)."""
    return fetch_events.dropDuplicates(["fetch_id"])


# Histogram bucket upper bounds, as the metrics exporter defines them (seconds).
REQUEST_BOUNDS = (0.1, 0.5, 1.0, 2.0, 5.0, 10.0, 30.0, 60.0)
PARSE_BOUNDS = (0.01, 0.05, 0.1, 0.5, 1.0, 5.0)

ROLLUP_KEYS = ("hour", "source", "endpoint", "method", "status", "error_type")


def roll_up_fetches(fetches: DataFrame) -> DataFrame:
    """Hourly counts of unique fetches, all of them additive: roll-ups of different fetches are merged by summing.

    Buckets hold the number of durations up to each of the bounds.
    """
    c = F.col
    measures = []
    for kind, bounds in (("request", REQUEST_BOUNDS), ("parse", PARSE_BOUNDS)):
        seconds = c(f"{kind}_seconds")
        measures += [F.count(seconds).alias(f"{kind}_count"), F.coalesce(F.sum(seconds), F.lit(0.0)).alias(f"{kind}_sum"),
                     F.array(*[F.count_if(seconds <= bound) for bound in bounds]).alias(f"{kind}_buckets")]
    return fetches.groupBy(F.date_trunc("hour", "ts").alias("hour"), *ROLLUP_KEYS[1:]).agg(
        F.count(F.lit(1)).alias("requests"), *measures)


def _sums(kinds: tuple[str, ...] = ("request", "parse")) -> list[Column]:
    """Summed counts and buckets of a roll-up, under the same names."""
    size = {"request": len(REQUEST_BOUNDS), "parse": len(PARSE_BOUNDS)}
    out = []
    for kind in kinds:
        buckets = F.array(*[F.sum(F.col(f"{kind}_buckets")[i]) for i in range(size[kind])])
        out += [F.sum(f"{kind}_count").alias(f"{kind}_count"), F.sum(f"{kind}_sum").alias(f"{kind}_sum"), buckets.alias(f"{kind}_buckets")]
    return out


def merge_rollups(rollup: DataFrame) -> DataFrame:
    """One row per key from the rows of several roll-ups."""
    return rollup.groupBy(*ROLLUP_KEYS).agg(F.sum("requests").alias("requests"), *_sums())


def counters_of(rollup: DataFrame) -> DataFrame:
    """Request and error counters from a roll-up, in one pass: each group gives the counters that it stands for."""
    c = F.col
    failed = F.coalesce((c("status") != "200") | c("error_type").isNotNull(), F.lit(False))
    groups = rollup.groupingSets(
        [["source", "status", "method"], ["source", "error_type"], ["source"]],
        "source", "status", "method", "error_type",
    ).agg(
        F.sum("requests").alias("n"), F.sum(F.when(failed, c("requests")).otherwise(0)).alias("n_failed"),
        F.grouping_id().alias("gid"),
    )
    none = F.lit(None).cast("string")

    def counter(name: str, label1: Column, label2: Column, value: str) -> Column:
        return F.struct(F.lit(name).alias("counter"), label1.alias("label1"), label2.alias("label2"), c(value).alias("value"))

    # grouping_id bits follow (source, status, method, error_type): 1 = rolled up.
    counters = (F.when(c("gid") == 1, F.array(counter("requests", c("status"), c("method"), "n")))
                .when((c("gid") == 6) & c("error_type").isNotNull(), F.array(counter("errors", c("error_type"), none, "n")))
                .when(c("gid") == 7, F.array(counter("source_requests", none, none, "n"), counter("source_errors", none, none, "n_failed"))))
    return groups.select("source", F.inline(counters)).select("counter", "source", "label1", "label2", "value")


def _bound_label(b: float) -> str:
    return str(int(b)) if float(b).is_integer() else repr(b)


def histograms_of(rollup: DataFrame) -> DataFrame:
    """Cumulative request-time histograms by (source, endpoint) and parse-time by source from a roll-up, in one pass."""
    c = F.col
    groups = rollup.groupingSets([["source", "endpoint"], ["source"]], "source", "endpoint").agg(*_sums(), F.grouping_id().alias("gid"))

    def series(kind: str, bounds: tuple) -> Column:
        counts = [*[c(f"{kind}_buckets")[i] for i in range(len(bounds))], c(f"{kind}_count")]
        labels = [*map(_bound_label, bounds), "+Inf"]
        return F.array(*[F.struct(F.lit(f"{kind}_seconds").alias("metric"), F.lit(le).alias("le"), n.alias("bucket_count"),
                                  c(f"{kind}_count").alias("total_count"), c(f"{kind}_sum").alias("total_sum"))
                         for le, n in zip(labels, counts)])

    rows = (F.when((c("gid") == 0) & (c("request_count") > 0), series("request", REQUEST_BOUNDS))
            .when((c("gid") == 1) & (c("parse_count") > 0), series("parse", PARSE_BOUNDS)))
    return groups.select("source", "endpoint", F.inline(rows)).select(
        "metric", "source", "endpoint", "le", "bucket_count", "total_count", "total_sum")


def ingest_counters(fetch_events: DataFrame) -> DataFrame:
    """Request and error counters of a fetch log."""
    return counters_of(roll_up_fetches(unique_fetches(fetch_events)))


def duration_histograms(fetch_events: DataFrame) -> DataFrame:
    """Cumulative duration histograms of a fetch log."""
    return histograms_of(roll_up_fetches(unique_fetches(fetch_events)))


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the health questions.
# ---------------------------------------------------------------------------------

BUILD_RUNS_SQL = """
WITH s AS (
    SELECT run_id, {'ts': ts, 'batch_id': batch_id, 'source': source, 'city': city} AS s
    FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ts, batch_id NULLS FIRST,
                 source NULLS FIRST, city NULLS FIRST) AS rn
          FROM run_events WHERE event = 'start')
    WHERE rn = 1),
c AS (
    SELECT run_id, {'ts': ts, 'status': status, 'records_scraped': records_scraped,
                    'error_message': error_message, 'duration_seconds': duration_seconds,
                    'data_last_scraped_at': data_last_scraped_at} AS c
    FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ts DESC, status DESC NULLS LAST,
                 records_scraped DESC NULLS LAST, error_message DESC NULLS LAST,
                 duration_seconds DESC NULLS LAST, data_last_scraped_at DESC NULLS LAST) AS rn
          FROM run_events WHERE event = 'complete')
    WHERE rn = 1)
SELECT s.run_id, s.s.batch_id AS batch_id, s.s.source AS source, s.s.city AS city,
       coalesce(c.c.status, 'started') AS status,
       CASE WHEN c.c IS NULL THEN 0 ELSE c.c.records_scraped END AS records_scraped,
       c.c.error_message AS error_message, s.s.ts AS started_at, c.c.ts AS completed_at,
       c.c.duration_seconds AS duration_seconds, c.c.data_last_scraped_at AS data_last_scraped_at
FROM s LEFT JOIN c USING (run_id)
"""

BATCH_SUMMARY_SQL = "WITH runs AS (" + BUILD_RUNS_SQL + """)
SELECT batch_id, min(started_at) AS started_at, max(completed_at) AS finished_at,
       count(DISTINCT source) AS sources, count(*) AS jobs,
       CAST(coalesce(sum(CASE WHEN status = 'success' THEN records_scraped END), 0) AS BIGINT) AS records
FROM runs GROUP BY batch_id
"""

RECENT_BATCHES_SQL = "WITH b AS (" + BATCH_SUMMARY_SQL + """)
SELECT * FROM b ORDER BY started_at DESC NULLS LAST, batch_id DESC LIMIT 24
"""

RUN_HISTORY_SQL = "WITH runs AS (" + BUILD_RUNS_SQL + """)
SELECT * FROM runs WHERE source = 'stayfinder' ORDER BY started_at DESC NULLS LAST, run_id DESC LIMIT 50
"""

SOURCE_STATUS_SQL = "WITH runs AS (" + BUILD_RUNS_SQL + """),
f AS (SELECT * FROM runs WHERE completed_at IS NOT NULL),
a AS (
    SELECT source,
           max({'t': completed_at, 'r': run_id, 'status': status, 'error': error_message, 'city': city,
                'records': records_scraped}) AS l,
           max({'t': completed_at, 'r': run_id, 'd': duration_seconds})
               FILTER (WHERE duration_seconds IS NOT NULL) AS ld,
           max(completed_at) FILTER (WHERE status = 'success') AS last_success_at,
           coalesce(max(data_last_scraped_at) FILTER (WHERE status = 'success'),
                    min(data_last_scraped_at) FILTER (WHERE status <> 'success')) AS data_last_scraped_at
    FROM f GROUP BY source)
SELECT source, l.status AS status, l.t AS last_attempt_at, l.error AS last_error, l.city AS last_city,
       l.records AS last_records, floor(ld.d * 100 + 0.5) / 100 AS duration_seconds, last_success_at,
       data_last_scraped_at,
       (coalesce(l.status <> 'success', true) AND data_last_scraped_at IS NOT NULL) AS using_cached_data
FROM a
"""

INGEST_COUNTERS_SQL = """
WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM fetch_events)
SELECT 'requests' AS counter, source, status AS label1, method AS label2, count(*) AS value
FROM f GROUP BY source, status, method
UNION ALL
SELECT 'errors', source, error_type, NULL, count(*) FROM f WHERE error_type IS NOT NULL GROUP BY source, error_type
UNION ALL
SELECT 'source_requests', source, NULL, NULL, count(*) FROM f GROUP BY source
UNION ALL
SELECT 'source_errors', source, NULL, NULL,
       count(*) FILTER (WHERE status <> '200' OR error_type IS NOT NULL) FROM f GROUP BY source
"""


FETCH_ROLLUP_SQL = """
WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM fetch_events)
SELECT date_trunc('hour', ts) AS hour, source, endpoint, method, status, error_type, count(*) AS requests,
  count(request_seconds) AS request_count, coalesce(sum(request_seconds), 0) AS request_sum,
  list_transform([0.1, 0.5, 1, 2, 5, 10, 30, 60], lambda b: len(list_filter(list(request_seconds), lambda x: x <= b))) AS request_buckets,
  count(parse_seconds) AS parse_count, coalesce(sum(parse_seconds), 0) AS parse_sum,
  list_transform([0.01, 0.05, 0.1, 0.5, 1, 5], lambda b: len(list_filter(list(parse_seconds), lambda x: x <= b))) AS parse_buckets
FROM f GROUP BY ALL
"""


# Cumulative duration histograms, one row per series and upper bound, copies of a fetch counted once.
DURATION_HISTOGRAMS_SQL = """
WITH f AS (SELECT DISTINCT * FROM fetch_events),
req AS (SELECT 'request_seconds' AS metric, source, endpoint, request_seconds AS v FROM f WHERE request_seconds IS NOT NULL),
par AS (SELECT 'parse_seconds' AS metric, source, NULL::VARCHAR AS endpoint, parse_seconds AS v FROM f WHERE parse_seconds IS NOT NULL),
obs AS (SELECT * FROM req UNION ALL SELECT * FROM par),
bounds AS (SELECT * FROM (VALUES ('request_seconds', '0.1', 0.1), ('request_seconds', '0.5', 0.5), ('request_seconds', '1', 1.0),
  ('request_seconds', '2', 2.0), ('request_seconds', '5', 5.0), ('request_seconds', '10', 10.0), ('request_seconds', '30', 30.0),
  ('request_seconds', '60', 60.0), ('request_seconds', '+Inf', 'inf'::DOUBLE), ('parse_seconds', '0.01', 0.01), ('parse_seconds', '0.05', 0.05),
  ('parse_seconds', '0.1', 0.1), ('parse_seconds', '0.5', 0.5), ('parse_seconds', '1', 1.0), ('parse_seconds', '5', 5.0),
  ('parse_seconds', '+Inf', 'inf'::DOUBLE)) AS t(metric, le, b)),
series AS (SELECT metric, source, endpoint, count(*) AS total_count, sum(v) AS total_sum FROM obs GROUP BY ALL)
SELECT s.metric, s.source, s.endpoint, b.le,
  (SELECT count(*) FROM obs o WHERE o.metric = s.metric AND o.source = s.source AND o.endpoint IS NOT DISTINCT FROM s.endpoint AND o.v <= b.b) AS bucket_count,
  s.total_count, s.total_sum
FROM series s JOIN bounds b USING (metric)
"""


# One freshness row per registered source, from the latest run, the folded status and the offers table.
SOURCE_FRESHNESS_SQL = "WITH runs AS (" + BUILD_RUNS_SQL + "), st AS (" + SOURCE_STATUS_SQL + ")," + f"""
lr AS (SELECT source, arg_max({{'started_at': started_at, 'status': status, 'error_message': error_message}},
                              (started_at, run_id)) AS r,
              max(completed_at) FILTER (WHERE status = 'success') AS ok_done
       FROM runs GROUP BY source),
oa AS (SELECT source, max(scraped_at) AS data_at, count(*) FILTER (WHERE {QUALITY_WHERE_SQL}) AS record_count
       FROM offers GROUP BY source),
f AS (SELECT g.source, greatest(oa.data_at, lr.ok_done) AS last_scraped_at,
             CASE WHEN lr.r IS NOT NULL THEN lr.r.started_at ELSE st.last_attempt_at END AS last_attempt_at,
             CASE WHEN lr.r IS NOT NULL THEN lr.r.status ELSE coalesce(st.status, 'never') END AS status,
             CASE WHEN lr.r.error_message IS NOT NULL AND lr.r.error_message <> '' THEN lr.r.error_message
                  ELSE st.last_error END AS error_message,
             coalesce(oa.record_count, 0)::BIGINT AS record_count,
             coalesce(st.using_cached_data, false) AS cached
      FROM source_registry g LEFT JOIN lr USING (source) LEFT JOIN oa USING (source) LEFT JOIN st USING (source))
SELECT source, last_scraped_at, last_attempt_at, status, error_message, record_count,
       (record_count > 0 AND status = 'failed') OR cached AS is_stale
FROM f
"""

# The one-line headline over source freshness and batch summaries.
FRESHNESS_SUMMARY_SQL = ("WITH fr AS (" + SOURCE_FRESHNESS_SQL + "), b AS (" + BATCH_SUMMARY_SQL + """)
SELECT (SELECT max(last_scraped_at) FROM fr) AS latest_data_at, (SELECT max(finished_at) FROM b) AS latest_batch_at,
       (SELECT coalesce(bool_or(is_stale), false) FROM fr) AS any_stale
""")

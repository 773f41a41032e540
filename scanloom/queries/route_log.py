"""Routing log queries: counts, audits, failures, queues and lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scanloom.operators.records import ORIGINAL
from scanloom.queries.shared_sql import EVENTS_SQL
from scanloom.reports import lineage, sketches
from scanloom.reports import route_log as reports
from scanloom.scratch import new_scratch_path
from scanloom.sinks import routes
from scanloom.sinks.table import Table
from scanloom.sources.tables import read_table

FAULTY_WORKER = "worker-03"

_MADE_SQL = """
made AS (
    SELECT * FROM events WHERE route = 'files'
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY event_time, event_id) = 1)"""

_OPEN_FAILURES_SQL = """
still_failing AS (
    SELECT record_id, stage, count(*) FILTER (route = 'failure') OVER pair AS failures,
           min(event_time) FILTER (route = 'failure') OVER pair AS first_failed_at, event_time AS last_failed_at,
           source, filename, error.code AS error_code
    FROM attempts WINDOW pair AS (PARTITION BY record_id, stage)
    QUALIFY row_number() OVER (pair ORDER BY event_time DESC, event_id DESC) = 1 AND route = 'failure')"""

# Traversing from the roots reaches every record except those in a cycle and their descendants.
_ROOTS_SQL = """
links AS (SELECT record_id, min(parent_id) AS parent FROM events GROUP BY record_id),
descent AS (
    SELECT id, id AS root_id, 0 AS depth
    FROM (SELECT record_id AS id FROM links WHERE parent IS NULL
          UNION SELECT parent FROM links WHERE parent NOT IN (SELECT record_id FROM links))
    UNION ALL
    SELECT record_id, root_id, depth + 1 FROM descent JOIN links ON parent = id),
roots AS (SELECT record_id, root_id, depth FROM links LEFT JOIN descent ON record_id = id)"""


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_events")


def write_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write logged records to one directory per route, dropping originals, and read them back.

    Counts of written and dropped records are saved to the `report` table next to the routes.
    """
    output_path = new_scratch_path(spark, "delivery")
    delivery = routes.write_routes(
        _read_events(spark, data_dir).distinct(),
        f"{output_path}/routes",
        drop=[ORIGINAL],
    )
    Table(spark, f"{output_path}/report").replace(delivery.report())
    record_columns = ("stage", "record_id", "parent_id", "filename", "event_time")
    return routes.read_routes(delivery.table).select(
        "event_id", "route", *record_columns, col("error.code").alias("error_code")
    )


WRITE_ROUTES_SQL = f"""
WITH {EVENTS_SQL}
SELECT event_id, route, stage, record_id, parent_id, filename, event_time, error.code AS error_code
FROM events WHERE route <> 'original'"""


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, calls and bytes per stage and route."""
    return reports.route_volumes(_read_events(spark, data_dir))


ROUTE_COUNTS_SQL = f"""
WITH {EVENTS_SQL}
SELECT stage, route, count(*) AS records, count(DISTINCT call_id) AS calls,
       coalesce(sum(size_bytes), 0)::BIGINT AS bytes, min(event_time) AS first_at, max(event_time) AS last_at
FROM events GROUP BY stage, route"""


def unbalanced_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls violating the invariant that each input is routed exactly once and has children only on success."""
    return reports.unbalanced_calls(_read_events(spark, data_dir))


UNBALANCED_CALLS_SQL = f"""
WITH {EVENTS_SQL},
calls AS (
    SELECT call_id, min(stage) AS stage, min(event_time) AS event_time,
           count(*) FILTER (route IN ('success', 'original', 'failure')) AS inputs,
           count(*) FILTER (route IN ('files', 'ocr')) AS children
    FROM events GROUP BY call_id)
SELECT DISTINCT calls.*, CASE
    WHEN inputs = 0 THEN 'no_input'
    WHEN inputs > 1 THEN 'many_inputs'
    WHEN children > 0 AND input.route <> 'original' THEN 'stray_children'
    WHEN input.route = 'original' AND input.stage IN ('rasterize', 'ocr') AND children <> 1 THEN 'wrong_child_count'
    END AS problem
FROM calls LEFT JOIN attempts input USING (call_id) WHERE problem IS NOT NULL"""


def open_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records to replay: those whose latest attempt at a stage failed."""
    return reports.open_failures(_read_events(spark, data_dir))


OPEN_FAILURES_SQL = (
    f"WITH {EVENTS_SQL}, {_OPEN_FAILURES_SQL} SELECT * FROM still_failing"
)


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retry recovery rate per stage and error, to decide which failures are worth replaying."""
    return reports.retry_outcomes(_read_events(spark, data_dir))


RETRY_OUTCOMES_SQL = f"""
WITH {EVENTS_SQL},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY record_id, stage ORDER BY event_time DESC, event_id DESC) AS from_end
    FROM attempts),
failed AS (
    SELECT stage, first(error.code ORDER BY from_end DESC) AS error_code, max(from_end) > 1 AS was_retried,
           min(from_end) > 1 AS has_recovered, count(*) AS times, sum(duration_ms) AS spent
    FROM placed WHERE route = 'failure' GROUP BY record_id, stage)
SELECT stage, error_code, count(*) AS records, count(*) FILTER (was_retried) AS retried,
       count(*) FILTER (has_recovered) AS recovered, sum(times)::BIGINT AS failures,
       TRY_CAST(sum(spent) AS BIGINT) AS wasted_ms, recovered / nullif(retried, 0) AS recovery_rate
FROM failed GROUP BY 1, 2"""


def failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's failure rate with the stage's overall rate and report its most frequent error."""
    return reports.failure_hotspots(_read_events(spark, data_dir))


FAILURE_HOTSPOTS_SQL = f"""
WITH {EVENTS_SQL},
rates AS (
    SELECT source, stage, count(*) AS attempts, count(*) FILTER (route = 'failure') AS failures
    FROM attempts GROUP BY ALL),
errors AS (
    SELECT source, stage, error.code AS code FROM attempts WHERE route = 'failure' AND code IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY source, stage ORDER BY count(*) DESC, code) = 1)
SELECT rates.*, failures / attempts AS failure_rate,
       failure_rate / nullif(sum(failures) OVER whole_stage / sum(attempts) OVER whole_stage, 0) AS lift,
       code AS top_error
FROM rates LEFT JOIN errors ON rates.source IS NOT DISTINCT FROM errors.source AND rates.stage = errors.stage
WINDOW whole_stage AS (PARTITION BY rates.stage)"""


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three or more consecutive failures per source and stage, which suggest a bad batch or a broken scanner."""
    return reports.failure_streaks(_read_events(spark, data_dir))


FAILURE_STREAKS_SQL = f"""
WITH {EVENTS_SQL},
placed AS (
    SELECT *, sum((route <> 'failure')::INT) OVER (PARTITION BY source, stage ORDER BY event_time, event_id) AS good
    FROM attempts WHERE source IS NOT NULL)
SELECT first(event_id ORDER BY event_time, event_id) AS first_event_id, source, stage, min(event_time) AS started_at,
       max(event_time) AS ended_at, count(*) AS failures, count(DISTINCT record_id) AS records
FROM placed WHERE route = 'failure' GROUP BY source, stage, good HAVING count(*) >= 3"""


def stalled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages and images that have been queued for at least an hour without any stage processing them."""
    return reports.stalled_records(_read_events(spark, data_dir))


STALLED_RECORDS_SQL = f"""
WITH {EVENTS_SQL}, {_MADE_SQL}
SELECT record_id, stage, source, filename, event_time AS made_at,
       (epoch_us((SELECT max(event_time) FROM events)) - epoch_us(event_time)) // 1000000 AS waiting_seconds
FROM made
WHERE record_id NOT IN (SELECT record_id FROM attempts UNION SELECT parent_id FROM events WHERE parent_id IS NOT NULL)
  AND waiting_seconds >= 3600"""


def queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly backlog of each stage's output queue and flag when it reaches the queue's limits."""
    return reports.queue_backlog(_read_events(spark, data_dir))


QUEUE_BACKLOG_SQL = f"""
WITH {EVENTS_SQL}, {_MADE_SQL},
stays AS (
    SELECT stage, coalesce(size_bytes, 0) AS size, epoch_us(event_time) // 3600000000 AS came,
           if(taken IS NULL, NULL, epoch_us(greatest(taken, event_time)) // 3600000000) AS went
    FROM made LEFT JOIN (SELECT record_id, min(event_time) AS taken FROM attempts GROUP BY 1) USING (record_id)),
hours AS (SELECT stage, came AS hour FROM stays UNION SELECT stage, went FROM stays WHERE went IS NOT NULL)
SELECT stage, to_timestamp(hour * 3600) AS hour_start,
       count(*) FILTER (came = hour) AS entered, count(*) FILTER (went = hour) AS departed,
       count(*) FILTER (went IS DISTINCT FROM hour) AS waiting,
       coalesce(sum(size) FILTER (went IS DISTINCT FROM hour), 0)::BIGINT AS waiting_bytes,
       waiting >= 10000 OR waiting_bytes >= 1073741824 AS at_limit
FROM hours JOIN stays USING (stage) WHERE came <= hour AND coalesce(went >= hour, true) GROUP BY stage, hour"""


def lineage_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged record with its root input file and lineage depth."""
    return lineage.lineage_roots(_read_events(spark, data_dir))


LINEAGE_ROOTS_SQL = f"""
WITH RECURSIVE {EVENTS_SQL}, {_ROOTS_SQL},
names AS (
    SELECT record_id AS root_id, first(filename ORDER BY event_time, event_id) AS root_filename FROM events GROUP BY 1)
SELECT record_id, root_id, depth, root_filename FROM roots LEFT JOIN names USING (root_id)"""


def document_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize progress per input file: descendant records, OCR texts, open failures and turnaround time."""
    return lineage.document_progress(_read_events(spark, data_dir))


DOCUMENT_PROGRESS_SQL = f"""
WITH RECURSIVE {EVENTS_SQL}, {_ROOTS_SQL}, {_OPEN_FAILURES_SQL}
SELECT root_id, count(DISTINCT record_id) FILTER (depth > 0) AS descendants, max(depth) AS max_depth,
       count(DISTINCT record_id) FILTER (route = 'ocr') AS texts,
       count(DISTINCT record_id) FILTER (record_id IN (SELECT record_id FROM still_failing)) AS failed_records,
       min(event_time) AS started_at, max(event_time) AS last_event_at,
       (epoch_us(max(event_time) FILTER (route = 'ocr')) - epoch_us(min(event_time))) // 1000 AS turnaround_ms
FROM roots JOIN events USING (record_id) WHERE root_id IS NOT NULL GROUP BY root_id"""


def recall_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records to reprocess: those produced by `FAULTY_WORKER` and all their descendants."""
    return lineage.recall_descendants(_read_events(spark, data_dir), FAULTY_WORKER)


RECALL_DESCENDANTS_SQL = f"""
WITH RECURSIVE {EVENTS_SQL},
records AS (
    SELECT record_id, min(parent_id) AS parent, bool_or(route = 'ocr') AS is_text,
           count(*) FILTER (route IN ('files', 'ocr') AND worker = '{FAULTY_WORKER}') > 0 AS tainted
    FROM events GROUP BY record_id),
recalled AS (
    SELECT record_id, record_id AS tainted_id, 0 AS distance, is_text FROM records WHERE tainted
    UNION ALL
    SELECT child.record_id, tainted_id, distance + 1, child.is_text
    FROM recalled JOIN records child ON child.parent = recalled.record_id WHERE NOT child.tainted)
SELECT * FROM recalled"""


def approx_stage_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per stage and source, to size the cluster and set timeouts."""
    return sketches.stage_latency(_read_events(spark, data_dir))


def approx_distinct_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per source and day, then estimate the distinct count of processed records from the sketches."""
    sketch_table = Table(spark, new_scratch_path(spark, "sketches")).replace(
        sketches.daily_input_sketches(_read_events(spark, data_dir))
    )
    return sketches.distinct_inputs_by_period(sketch_table.read())


def worker_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how far each worker's clock lags the others, since clock skew distorts wait times and event order."""
    return sketches.clock_offsets(_read_events(spark, data_dir))

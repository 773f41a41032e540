"""Lineage reports built from the routing log. A record's parent is the minimum `parent_id` across its events."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from scanloom.functions.times import millis_between
from scanloom.operators.ancestry import trace_roots
from scanloom.operators.records import CHILD_ROUTES, OCR
from scanloom.reports.route_log import EVENT_ORDER, is_attempt, is_failure
from scanloom.scratch import materialize
from scanloom.session import changed_settings, filter_unset_settings

# Keep tasks small: IDs and timestamps grow to about ten times their shuffle size when sorted or hashed.
TASK_EVENTS = 200_000
TASK_SHUFFLE_BYTES = 8 << 20


def _task_size_scope(events: DataFrame) -> AbstractContextManager[None]:
    """Temporarily scale shuffle partitions with the event count to bound task size, unless explicitly configured."""
    spark = events.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        events.count() // TASK_EVENTS,
    )
    aqe_settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_SHUFFLE_BYTES),
    }
    return changed_settings(spark, filter_unset_settings(spark, aqe_settings))


def _build_nodes(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per `id` with its `parent` and `aggregates`. `logged` is false for parents missing from the log."""
    parents = rows.dropna(subset=["parent_id"]).select(
        col("parent_id").alias("id"), lit(True).alias("_as_parent")
    )
    node_refs = rows.withColumn("id", col("record_id")).unionByName(
        parents, allowMissingColumns=True
    )
    return node_refs.groupBy("id").agg(
        F.min("parent_id").alias("parent"),
        bool_or("_as_parent").alias("is_parent"),
        bool_or(col("record_id").isNotNull()).alias("logged"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )


def lineage_roots(events: DataFrame) -> DataFrame:
    """Return each record's `root_id`, `depth` and earliest root filename, or nulls if its ancestry has a cycle."""
    first_filename = min_by(
        "filename", when(col("record_id").isNotNull(), struct(*EVENT_ORDER))
    )
    nodes = _build_nodes(events, filename=first_filename)
    # Only root filenames are reported, so null out the rest.
    with_root_filenames = nodes.withColumn(
        "filename", when(col("parent").isNull(), col("filename"))
    )
    with _task_size_scope(events):
        traced = trace_roots(with_root_filenames, "filename", "is_parent").filter(
            "logged"
        )
    return traced.select(
        col("id").alias("record_id"),
        "root_id",
        "depth",
        col("root_value").alias("root_filename"),
    )


def _last_attempts(events: DataFrame) -> DataFrame:
    """Return whether the latest attempt per record and stage failed, as `failing`.

    Records that have never failed are filtered out first to avoid sorting them.
    """
    failed_ids = materialize(
        events.filter(is_failure()).select("record_id").distinct(), "failed"
    )
    grouped_attempts = (
        events.filter(is_attempt())
        .join(failed_ids, "record_id", "semi")
        .groupBy("record_id", "stage")
    )
    return grouped_attempts.agg(
        max_by(is_failure(), struct(*EVENT_ORDER)).alias("failing")
    ).drop("stage")


def build_lineage_tree(events: DataFrame) -> DataFrame:
    """Return each logged record's `id`, `root_id`, `depth`, first and last event times, and current failure status."""
    text_at = when(col("route") == OCR, col("event_time"))
    failing = when(is_attempt(), False)
    df = events.select(
        "record_id",
        "parent_id",
        "event_time",
        text_at.alias("text_at"),
        failing.alias("failing"),
    )
    with _task_size_scope(events):
        nodes = _build_nodes(
            df.unionByName(_last_attempts(events), allowMissingColumns=True),
            first_at=F.min("event_time"),
            last_at=F.max("event_time"),
            text_at=F.max("text_at"),
            failing=bool_or("failing"),
        )
        traced = trace_roots(nodes, "logged", "is_parent")
    return traced.filter(col("logged") & col("root_id").isNotNull()).drop("is_parent")


def document_progress(events: DataFrame) -> DataFrame:
    """Return each input file's counts of `descendants`, `texts` and still-failing records, and its turnaround time."""
    return progress_by_root(build_lineage_tree(events))


def progress_by_root(lineage_tree: DataFrame) -> DataFrame:
    return lineage_tree.groupBy("root_id").agg(
        count_if(col("depth") > 0).alias("descendants"),
        F.max("depth").alias("max_depth"),
        count("text_at").alias("texts"),
        count_if("failing").alias("failed_records"),
        F.min("first_at").alias("started_at"),
        F.max("last_at").alias("last_event_at"),
        millis_between(F.min("first_at"), F.max("text_at")).alias("turnaround_ms"),
    )


def recall_descendants(events: DataFrame, worker: str) -> DataFrame:
    """Return the records created by a faulty worker and their descendants, each with its nearest tainted ancestor."""
    created_by_worker = col("route").isin(*CHILD_ROUTES) & (col("worker") == worker)
    nodes = _build_nodes(
        events,
        tainted=count_if(created_by_worker) > 0,
        is_text=count_if(col("route") == OCR) > 0,
    )
    # Detach tainted records from their parents so each descendant's root is its nearest tainted ancestor.
    detached = nodes.withColumn("parent", when(~col("tainted"), col("parent")))
    with _task_size_scope(events):
        affected = trace_roots(detached, "tainted", "is_parent").filter("root_value")
    return affected.select(
        col("id").alias("record_id"),
        col("root_id").alias("tainted_id"),
        col("depth").alias("distance"),
        "is_text",
    )

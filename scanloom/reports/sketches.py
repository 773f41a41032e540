"""Approximate routing log metrics, computed with mergeable sketches whose size is independent of group size."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from scanloom.functions.times import millis_between, utc_date
from scanloom.reports.route_log import attempts, distinct_events, is_attempt
from scanloom.scratch import materialize

QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# Bounds the relative rank error at 1 / 2,000.
QUANTILE_ACCURACY = 2_000
# 2^14 HyperLogLog registers: at most 8 KB per sketch, and a standard error under 1%.
DISTINCT_PRECISION = 14


def stage_latency(events: DataFrame) -> DataFrame:
    """Return the exact count of timed `attempts`, approximate latency quantiles and `max_ms` per stage and source."""
    timed_attempts = attempts(
        events.dropna(subset=["duration_ms"]), "stage", "source", "duration_ms"
    )
    quantiles = approx_percentile(
        "duration_ms", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return timed_attempts.groupBy("stage", "source").agg(
        count("*").alias("attempts"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("duration_ms").alias("max_ms"),
    )


def clock_offsets(events: DataFrame) -> DataFrame:
    """Estimate each worker's clock skew from `lag_ms`, its median delay between `event_time` and `logged_at`.

    `behind_ms` is that lag minus the median across workers. Medians are robust to events that arrive days late, and
    every worker is weighted equally regardless of its event volume.
    """
    lags = distinct_events(
        events.dropna(subset=["worker"]),
        "worker",
        millis_between("event_time", "logged_at").alias("lag"),
    )
    worker_lags = lags.groupBy("worker").agg(
        count("*").alias("events"),
        approx_percentile("lag", 0.5, QUANTILE_ACCURACY).alias("lag_ms"),
    )
    worker_lags = materialize(worker_lags, "workers")
    median_lag = worker_lags.agg(
        approx_percentile("lag_ms", 0.5, QUANTILE_ACCURACY)
    ).scalar()
    return worker_lags.withColumn("behind_ms", col("lag_ms") - median_lag)


def daily_input_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of attempted record IDs per `source` and `day`. Duplicate rows have no effect."""
    return (
        events.filter(is_attempt())
        .groupBy("source", utc_date("event_time").alias("day"))
        .agg(hll_sketch_agg("record_id", DISTINCT_PRECISION).alias("sketch"))
    )


def distinct_inputs(
    sketches: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Estimate each source's `distinct_inputs` over an inclusive date range by merging its daily sketches."""
    sketches_in_range = sketches.filter(
        col("day").between(first_day or date.min, last_day or date.max)
    )
    return sketches_in_range.groupBy("source").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_inputs")
    )


def distinct_inputs_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate `distinct_inputs` per source and `period`, where a period is a single day or `all`."""
    periods = sketches.withColumn(
        "period", explode(array(col("day").cast("string"), lit("all")))
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return periods.groupBy("source", "period").agg(estimate.alias("distinct_inputs"))

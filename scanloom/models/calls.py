"""Predict a call's duration and failure probability from its stage, size, source and worker.

Both models are additive. The log is first aggregated into groups of calls with the same features, so that it is read
only once. Each feature is then fitted in turn to the residuals of the previous ones: every value gets the average over
its calls, shrunk towards zero. Effects are stored in a table to scale to any number of sources. Null and unseen values
have no effect.
"""

import json
import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from scanloom.filesystem import create_small_file, read_small_file
from scanloom.operators.groups import join_lookup
from scanloom.scratch import materialize

INPUT_COLUMNS = ("stage", "size_bytes", "source", "worker")
# Strength of the shrinkage towards zero, as pseudo-counts of calls and of failures respectively.
DURATION_PRIOR, RISK_PRIOR = 1.0, 4.0

_TYPICAL_LOG_SIZE = 13.0
_MAX_LOG_DURATION = 43.0


def _log_size() -> Column:
    return when(col("size_bytes") >= 0, log1p("size_bytes") - _TYPICAL_LOG_SIZE)


def _categorical_features() -> list[Column]:
    size_bucket = coalesce(floor(_log_size()).cast("string"), lit("unknown"))
    stage, source, worker = (
        concat(lit(f"{name}="), name) for name in ("stage", "source", "worker")
    )
    return [
        stage,
        concat(lit("size="), size_bucket, lit(" at "), "stage"),
        worker,
        source,
    ]


def _sum_over_calls(value: Column | int) -> Column:
    """Sum `value` over pre-aggregated rows, weighted by their call counts."""
    return F.sum(col("calls") * value)


def _sigmoid(log_odds: str) -> Column:
    return 1 / (1 + exp(-col(log_odds)))


@dataclass(frozen=True)
class _AdditiveModel(ABC):
    intercept: float
    size_slope: float
    effects: DataFrame

    @staticmethod
    @abstractmethod
    def _baseline(call_stats: DataFrame) -> tuple[float, float]:
        """Fit the intercept and the size slope."""

    @staticmethod
    @abstractmethod
    def _effect() -> Column:
        """Return an aggregate expression for the correction to a group's `estimate`, given its `label` values."""

    @classmethod
    def _fit(cls, calls: DataFrame, target: Column) -> Self:
        call_stats = calls.groupBy(array(*_categorical_features()).alias("traits")).agg(
            count("*").alias("calls"),
            avg(_log_size()).alias("size"),
            avg(target).alias("label"),
        )
        call_stats = materialize(call_stats, "cells")
        intercept, slope = cls._baseline(call_stats)
        call_stats = call_stats.withColumn(
            "estimate", intercept + slope * coalesce("size", lit(0.0))
        )
        effect_tables = []
        for feature_index in range(len(_categorical_features())):
            feature = col("traits")[feature_index]
            effects = (
                call_stats.filter(feature.isNotNull())
                .groupBy(feature.alias("trait"))
                .agg(cls._effect().alias("effect"))
            )
            effect_tables.append(materialize(effects, "effects"))
            call_stats = _add_effect(call_stats, "estimate", feature, effect_tables[-1])
        return cls(intercept, slope, reduce(DataFrame.union, effect_tables))

    def save(self, spark: SparkSession, path: str) -> Self:
        """Write the model to a new directory: the effects as Parquet, and the intercept and slope as JSON."""
        self.effects.write.parquet(str(path))
        create_small_file(
            spark,
            f"{path}/_baseline.json",
            json.dumps([self.intercept, self.size_slope]),
        )
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        effects = spark.read.schema("trait string, effect double").parquet(str(path))
        return cls(
            *json.loads(read_small_file(spark, f"{path}/_baseline.json")), effects
        )

    def _with_sum(self, calls: DataFrame, score_column: str) -> DataFrame:
        scored = calls.withColumn(
            score_column,
            self.intercept + self.size_slope * coalesce(_log_size(), lit(0.0)),
        )
        for feature in _categorical_features():
            scored = _add_effect(scored, score_column, feature, self.effects)
        return scored


def _add_effect(
    df: DataFrame, score_column: str, feature: Column, effects: DataFrame
) -> DataFrame:
    joined = join_lookup(df, feature, effects, "trait", _effect="effect")
    return joined.withColumn(
        score_column, col(score_column) + coalesce("_effect", lit(0.0))
    ).drop("_effect")


class DurationModel(_AdditiveModel):
    @classmethod
    def train(cls, calls: DataFrame) -> Self:
        """Fit the logarithm of `duration_ms`, since durations are heavy-tailed and the effects are multiplicative."""
        return cls._fit(calls, log1p("duration_ms"))

    @staticmethod
    def _baseline(call_stats: DataFrame) -> tuple[float, float]:
        """Fit the intercept and the within-stage least-squares slope, since stage confounds the effect of file size."""
        size, label = col("size"), col("label")
        terms = {"n": 1, "x": size, "y": label, "xx": size * size, "xy": size * label}
        by_stage = call_stats.dropna(subset=["size"]).groupBy(col("traits")[0])
        sums = by_stage.agg(
            *(_sum_over_calls(term).alias(name) for name, term in terms.items())
        )
        slope = f"sum(xy - x * y / n) / (sum(xx - x * x / n) + {DURATION_PRIOR})"
        coefficients = sums.selectExpr(
            f"(sum(y) - sum(x) * {slope}) / sum(n)", slope
        ).first()
        return coefficients[0] or 0.0, coefficients[1] or 0.0

    @staticmethod
    def _effect() -> Column:
        return _sum_over_calls(col("label") - col("estimate")) / (
            _sum_over_calls(1) + DURATION_PRIOR
        )

    def predict(self, calls: DataFrame) -> DataFrame:
        """Add `predicted_ms`, the typical duration of a call with these features."""
        clipped = least(greatest("predicted_ms", lit(0.0)), lit(_MAX_LOG_DURATION))
        return self._with_sum(calls, "predicted_ms").withColumn(
            "predicted_ms", expm1(clipped)
        )


class RiskModel(_AdditiveModel):
    @classmethod
    def train(cls, calls: DataFrame) -> Self:
        """Fit the log-odds of `failed`."""
        return cls._fit(calls, col("failed").cast("double"))

    @staticmethod
    def _baseline(call_stats: DataFrame) -> tuple[float, float]:
        failures, successes = call_stats.agg(
            _sum_over_calls(col("label")), _sum_over_calls(1 - col("label"))
        ).first()
        return math.log(((failures or 0) + 0.5) / ((successes or 0) + 0.5)), 0.0

    @staticmethod
    def _effect() -> Column:
        def smoothed_log_ratio(observed: Column, expected: Column) -> Column:
            return log(
                (_sum_over_calls(observed) + RISK_PRIOR)
                / (_sum_over_calls(expected) + RISK_PRIOR)
            )

        failure_rate = col("label")
        risk = _sigmoid("estimate")
        return smoothed_log_ratio(failure_rate, risk) - smoothed_log_ratio(
            1 - failure_rate, 1 - risk
        )

    def predict(self, calls: DataFrame) -> DataFrame:
        """Add `risk`, the failure probability of a call with these features."""
        return self._with_sum(calls, "risk").withColumn("risk", _sigmoid("risk"))

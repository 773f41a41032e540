"""Test helpers for comparing rows, recording backend calls and inspecting query plans."""

import re
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import to_json

from scanloom.scratch import materialize
from scanloom.session import changed_settings


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def collect_sorted_tuples(df: DataFrame, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row.values()) for row in rows(selected_df)), key=repr)


def assert_rows_equal(
    actual: Iterable[dict], expected: Iterable[dict], ignore: Iterable[str] = ()
) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance of 1e-9."""

    def get_row_key(row: dict) -> tuple:
        return tuple(
            sorted(
                (name, value)
                for name, value in row.items()
                if name not in ignore and type(value) is not float
            )
        )

    def get_floats_by_key(records: list[dict]) -> dict:
        return {
            get_row_key(row): {
                name: value for name, value in row.items() if type(value) is float
            }
            for row in records
        }

    actual, expected = list(actual), list(expected)
    actual_counts = Counter(map(get_row_key, actual))
    expected_counts = Counter(map(get_row_key, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"
    expected_floats = get_floats_by_key(expected)
    for key, values in get_floats_by_key(actual).items():
        assert values == pytest.approx(expected_floats[key], rel=1e-9, abs=1e-12), key


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@contextmanager
def noting_scans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that records the physical plan's scan lines for each Parquet write or collect in the context."""
    scans, df_class = [], type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_collect = df_class.collect

    def record_scans(df: DataFrame) -> None:
        scans.extend(
            re.findall(r"Scan .*", df._jdf.queryExecution().sparkPlan().toString())
        )

    def spy_write(writer, *args, **kwargs):
        record_scans(writer._df)
        return original_write(writer, *args, **kwargs)

    def spy_collect(df):
        record_scans(df)
        return original_collect(df)

    full_path_settings = {"spark.sql.maxMetadataStringLength": "100000"}
    with changed_settings(
        spark, full_path_settings
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", spy_write)
        patch.setattr(df_class, "collect", spy_collect)
        yield scans


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate executor loss by dropping all shuffle output once per partially completed stage.

    Yields the set of affected stage IDs.
    """
    sc = spark.sparkContext
    affected_stage_ids = set()
    stop_event = threading.Event()
    status_tracker = sc.statusTracker()
    spark_env = sc._jsc.sc().env()
    map_output_tracker = spark_env.mapOutputTracker()
    host = spark_env.blockManager().blockManagerId().host()
    multi_wave_settings = {
        "spark.sql.shuffle.partitions": str(3 * sc.defaultParallelism),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.005):
            for stage_id in (
                set(status_tracker.getActiveStageIds()) - affected_stage_ids
            ):
                if (
                    stage_info := status_tracker.getStageInfo(stage_id)
                ) and 0 < stage_info.numCompletedTasks < stage_info.numTasks:
                    affected_stage_ids.add(stage_id)
                    map_output_tracker.removeOutputsOnHost(host)

    with changed_settings(spark, multi_wave_settings), ThreadPoolExecutor(1) as pool:
        injection_future = pool.submit(inject_shuffle_loss)
        try:
            yield affected_stage_ids
        finally:
            stop_event.set()
            injection_future.result()


def assert_survives_lost_shuffles(
    spark: SparkSession, query: Callable[..., DataFrame], data_dir: str
) -> None:
    """Assert that a query writes the same rows under `losing_shuffles`.

    Skips the test as inconclusive if no stage was retried.
    """

    def materialize_and_collect() -> list[dict]:
        result_df = materialize(query(spark, data_dir), "result")
        return rows(
            result_df.withColumns(
                {
                    name: to_json(name)
                    for name, dtype in result_df.dtypes
                    if "<" in dtype
                }
            )
        )

    expected = materialize_and_collect()
    status_tracker = spark.sparkContext.statusTracker()
    # Retry because a short stage can finish before the fault is injected.
    for _ in range(3):
        with losing_shuffles(spark) as affected_stage_ids:
            assert_rows_equal(materialize_and_collect(), expected)
        if any(
            stage_info and stage_info.currentAttemptId
            for stage_info in map(status_tracker.getStageInfo, affected_stage_ids)
        ):
            return
    pytest.skip("Every stage had read its input before it was lost")


class SpyBackend:
    """A backend wrapper that logs the settings of each call to a file shared by all workers."""

    def __init__(self, backend, log_dir: Path, name: str = "calls"):
        self.backend = backend
        self.log = log_dir / f"{name}.log"
        self.log.touch()

    def __call__(self, *settings):
        backend_fn = self.backend(*settings)

        def log_and_call(*args):
            with self.log.open("a") as log_file:
                print(*settings, sep="|", file=log_file)
            return backend_fn(*args)

        return log_and_call

    @property
    def calls(self) -> list[str]:
        return sorted(self.log.read_text().splitlines())


def missing_tool(*_settings):
    raise FileNotFoundError("the tool is not installed")

"""Materialize intermediate results to the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from scanloom.filesystem import get_fs_and_path

# Paths written by `materialize` within the innermost `temporary_tables` block.
_scratch_paths: ContextVar[list[str]] = ContextVar("made")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="scanloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. All paths for an application share a parent directory."""
    app_dir = f"scanloom-{spark.sparkContext.applicationId}"
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/{app_dir}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(
    df: DataFrame, prefix: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write `df` to Parquet and read it back, computing it once and truncating its lineage.

    Each task writes one file per partition directory.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    _scratch_paths.get([]).append(path)
    df.write.option("maxRecordsPerFile", 0).parquet(
        path, partitionBy=list(partition_by)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that `materialize` created within this block."""
    token = _scratch_paths.set(created_paths := [])
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for path in created_paths:
            fs, hadoop_path = get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)

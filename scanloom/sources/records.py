"""Read the stored output of one pipeline stage as input to the next."""

from pyspark.sql import DataFrame, SparkSession

from scanloom.operators.records import RECORD_COLUMNS, is_in_flight
from scanloom.sinks.table import Table

# Possible locations of a job's records table, relative to its output directory.
RECORD_SUBDIRS = ("", "/pages", "/records")


def read_stored_records(spark: SparkSession, output: str) -> DataFrame | None:
    """Read all columns of the in-flight records in a job's output, or return None if it has no records table.

    Originals and failures are excluded by partition pruning.
    """
    for subdir in RECORD_SUBDIRS:
        table = Table(spark, f"{output}{subdir}")
        if table.exists() and set(RECORD_COLUMNS) <= set(
            (records := table.read()).columns
        ):
            return records.filter(is_in_flight())
    return None

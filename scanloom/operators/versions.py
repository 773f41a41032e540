"""Identify the deliveries that supersede a stored file version."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from scanloom.operators.groups import latest_per_group

# A path's current version is the one that sorts highest by these columns. Files from the initial load have a null
# `arrival_id`, so any delivery with the same modification time takes precedence.
VERSION_COLUMNS = ("modification_time", "arrival_id")
VERSIONED_FILE_COLUMNS = ("path", *VERSION_COLUMNS, "length", "content")


def initial_versions(files: DataFrame) -> DataFrame:
    return files.withColumn("arrival_id", lit(None).cast("bigint")).select(
        *VERSIONED_FILE_COLUMNS
    )


def newer_versions(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest delivery for each path, unless `stored` already has the same or a newer version.

    `stored` must have one row per path; only its path and version columns are read. Stale and duplicate deliveries are
    filtered out here.
    """
    latest = latest_per_group(
        deliveries.select(*VERSIONED_FILE_COLUMNS), ["path"], VERSION_COLUMNS
    )
    stored_versions = stored.select("path", struct(*VERSION_COLUMNS).alias("_stored"))
    is_newer = col("_stored").isNull() | (struct(*VERSION_COLUMNS) > col("_stored"))
    return latest.join(stored_versions, "path", "left").filter(is_newer).drop("_stored")

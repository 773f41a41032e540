"""Identify the source files that a retention job can safely delete. The library never deletes them itself."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, unix_millis, when

from scanloom.operators.records import FAILURE
from scanloom.sinks.table import Table
from scanloom.sources.folders import list_files

REMOVABLE = "removable"
# Tables in which the batch and streaming folder jobs record the files they have ingested.
LEDGERS = ("files", "pages")


def classify_for_removal(listing: DataFrame, ingested: DataFrame) -> DataFrame:
    """Add a `verdict` to each listed file, based on a job's committed rows.

    A file is `removable` only if the job read the content of this exact version, matched on modification time and
    length. It is `unread` if the job recorded this version without reading its content, `changed` if the job recorded
    only other versions, and `not_taken` otherwise.
    """
    # Compare in milliseconds because timestamp precision varies between storage systems.
    version = struct(unix_millis("modification_time").alias("millis"), "length")
    # A stage drops a file's content only after processing it successfully.
    was_read = col("content").isNotNull() | coalesce(
        col("route") != FAILURE, lit(False)
    )
    ingested_versions = ingested.select(
        "path", version.alias("_taken"), was_read.alias("_read")
    ).distinct()
    is_same_version = col("_taken") == version
    verdict = (
        when(bool_or(is_same_version & col("_read")), REMOVABLE)
        .when(bool_or(is_same_version), "unread")
        .when(~bool_or(is_same_version), "changed")
        .otherwise("not_taken")
    )
    files = listing.select("path", "modification_time", "length")
    return (
        files.join(ingested_versions, "path", "left")
        .groupBy(*files.columns)
        .agg(verdict.alias("verdict"))
    )


def list_removable_files(spark: SparkSession, folder: str, output: str) -> Table:
    """List the files in `folder` safely ingested by the job at `output`, and write the list to `<output>/removable`."""
    ledgers = [
        table
        for name in LEDGERS
        if (table := Table(spark, f"{output}/{name}")).exists()
    ]
    if not ledgers:
        raise FileNotFoundError(f"No job has committed files at {output}")
    classified = classify_for_removal(list_files(spark, folder), ledgers[0].read())
    return Table(spark, f"{output}/removable").replace(
        classified.filter(col("verdict") == REMOVABLE).drop("verdict")
    )

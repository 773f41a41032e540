"""Ingest files, extract each PDF's metadata and log it as attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, when

from scanloom.backends import Parser
from scanloom.functions.names import is_visible
from scanloom.operators.attributes import attribute_map
from scanloom.operators.catalog import metadata_attributes, pdf_catalog
from scanloom.operators.records import SUCCESS, file_records, keep_only_failure_content
from scanloom.sinks.routes import routed_table
from scanloom.sinks.table import Table


def catalog_visible_files(files: DataFrame, parser: Parser | None = None) -> DataFrame:
    """Build the catalog of non-hidden files, retaining `content` only for failures."""
    return keep_only_failure_content(
        pdf_catalog(file_records(files.filter(is_visible("path"))), parser)
    )


def attribute_log(
    catalog: DataFrame, id_columns: Sequence[str] = ("path",)
) -> DataFrame:
    """Return one row per file and `attribute`: filename and ten fields for a readable PDF, else only `error.code`."""
    pdf_attrs = attribute_map({"filename": col("filename"), **metadata_attributes()})
    attrs = when(col("route") == SUCCESS, pdf_attrs).otherwise(
        attribute_map({"error.code": col("error.code")})
    )
    return catalog.select(
        *id_columns, "route", explode(attrs).alias("attribute", "value")
    )


def log_attributes(
    files: DataFrame,
    output: str,
    parser: Parser | None = None,
    where: Column | None = None,
) -> Table:
    """Write the attribute log to `<output>/log` and return that table. A rerun overwrites it.

    `where` is an optional filter on the log rows, such as `is_reported`; by default, all rows are logged.
    `<output>/files` lists every ingested file; its `failure` route is the quarantine, with content and error details.
    Source files are left in place: a retention job uses that table to determine which have been safely logged.
    """
    spark = files.sparkSession
    files_table = routed_table(spark, f"{output}/files").replace(
        catalog_visible_files(files, parser)
    )
    log_df = attribute_log(files_table.read())
    return Table(spark, f"{output}/log").replace(
        log_df if where is None else log_df.filter(where)
    )

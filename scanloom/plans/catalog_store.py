"""A persistent catalog of the latest version of each path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from scanloom.backends import Parser
from scanloom.operators.catalog import pdf_catalog
from scanloom.operators.records import file_records, keep_only_failure_content
from scanloom.operators.versions import initial_versions, newer_versions
from scanloom.scratch import materialize, temporary_tables
from scanloom.sinks.routes import routed_table
from scanloom.sinks.table import Table


class CatalogStore:
    """Stores the catalog at `<folder>/catalog` and the ids of merged deliveries at `<folder>/deliveries`."""

    def __init__(self, spark: SparkSession, folder: str, parser: Parser | None = None):
        self.catalog = routed_table(spark, f"{folder}/catalog", key=("path",))
        self.deliveries = Table(spark, f"{folder}/deliveries")
        self.parser = parser

    def create(self, files: DataFrame) -> "CatalogStore":
        """Initialize the catalog from a folder's files, overwriting any existing state."""
        defaults = {"action": lit("kept"), "deliveries": lit(0).cast("bigint")}
        self.catalog.replace(
            self._entries(initial_versions(files).withColumns(defaults))
        )
        self.deliveries.replace(
            files.sparkSession.range(0).selectExpr("id AS arrival_id", "'' AS path")
        )
        return self

    def merge(self, deliveries: DataFrame) -> "CatalogStore":
        """Parse only the deliveries newer than the stored version, and upsert them even if parsing fails.

        Entries and their delivery counts are committed atomically, so an interruption leaves either the old catalog or
        the new one. The merge is idempotent.
        """
        incoming = deliveries.select("arrival_id", "path").distinct()
        self.deliveries.append(
            incoming.join(self.deliveries.read(), ["arrival_id", "path"], "left_anti")
        )
        delivery_counts = (
            self.deliveries.read()
            .join(incoming, "path", "left_semi")
            .groupBy("path")
            .count()
        )

        stored = self.catalog.read()
        origin_flags = stored.select(
            "path", (col("action") != "inserted").alias("_was_there")
        )
        action = when(col("_was_there"), "updated").otherwise("inserted")
        newer = (
            newer_versions(deliveries, stored)
            .join(origin_flags, "path", "left")
            .withColumn("action", action)
        )
        with temporary_tables(deliveries.sparkSession):
            changed = materialize(self._entries(newer.drop("_was_there")), "entries")
            entries = stored.join(changed, "path", "left_anti").unionByName(
                changed, allowMissingColumns=True
            )
            upserts = entries.join(delivery_counts, "path").filter(
                ~col("deliveries").eqNullSafe(col("count"))
            )
            self.catalog.append(
                upserts.withColumn("deliveries", col("count")).drop("count")
            )
        return self

    def read(self) -> DataFrame:
        """Return one row per path, with its `deliveries` count and `action`: `kept`, `updated` or `inserted`."""
        return self.catalog.read()

    def _entries(self, versions: DataFrame) -> DataFrame:
        return keep_only_failure_content(
            pdf_catalog(file_records(versions), self.parser)
        )

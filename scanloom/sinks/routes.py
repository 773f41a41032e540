"""Write routed records to a table partitioned by route."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from scanloom.sinks.table import Table


class RouteWriteResult(NamedTuple):
    table: Table
    dropped: dict[str, int]

    def report(self) -> DataFrame:
        """Return written and dropped record counts per route. Written counts are read back from the output table."""
        written = (
            read_routes(self.table).groupBy("route").agg(count("*").alias("written"))
        )
        counts = pa.table(
            {"route": list(self.dropped), "dropped": list(self.dropped.values())}
        )
        dropped = self.table.spark.createDataFrame(
            counts, "route string, dropped bigint"
        )
        return written.unionByName(dropped, allowMissingColumns=True).fillna(0)


def routed_table(spark: SparkSession, path: str, key: tuple[str, ...] = ()) -> Table:
    """Return a table partitioned by route, so reading one route, such as the `failure` quarantine, prunes the rest."""
    return Table(spark, path, key, partition_by=("route",))


def read_routes(table: Table) -> DataFrame:
    # Spark writes empty strings and nulls to the same default partition, so an empty route is read back as null.
    return table.read().fillna("", subset=["route"])


def write_routes(
    records: DataFrame, path: str, drop: Sequence[str] = ()
) -> RouteWriteResult:
    """Write all routes except those in `drop`, computing the records once. A rerun replaces the previous output."""
    table = routed_table(records.sparkSession, path)
    if not drop:
        return RouteWriteResult(table.replace(records), {})
    observation = Observation()
    counts = [
        count_if(col("route") == route).alias(str(index))
        for index, route in enumerate(drop)
    ]
    table.replace(
        records.observe(observation, *counts).filter(
            col("route").isNull() | ~col("route").isin(*drop)
        )
    )
    return RouteWriteResult(
        table, {route: observation.get[str(index)] for index, route in enumerate(drop)}
    )

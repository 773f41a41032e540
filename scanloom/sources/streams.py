"""Streaming sources for file deliveries: a watched folder, or Parquet files in a landing directory."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    current_timestamp,
    lit,
    pmod,
    unix_millis,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from scanloom.filesystem import count_folder_entries, exists
from scanloom.operators.files import FileFilter
from scanloom.scratch import materialize, temporary_tables
from scanloom.sources.folders import list_files, read_contents, with_contents
from scanloom.sources.tables import DELIVERIES_SCHEMA
from scanloom.streaming.changes import ChangeLog
from scanloom.streaming.copies import deduplicate_stream

FILES_PER_POLL = 10
# Approximate number of newly listed files that a single task splits into batches.
LANE_FILES = 1_000_000

_LISTING_SCHEMA = "arrival_id bigint, path string, modification_time timestamp, length bigint, seen_at timestamp"
# By default, Spark ignores files more than a week older than the newest file.
_UNLIMITED_FILE_AGE = "36500d"


def _build_reader(
    spark: SparkSession,
    schema: StructType | str,
    max_files: int | None,
    max_bytes: int | None,
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("maxFileAge", _UNLIMITED_FILE_AGE)
    if max_bytes is not None:
        return reader.option("maxBytesPerTrigger", max_bytes)
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    )


def _arrival_id() -> Column:
    return xxhash64("path", unix_millis("modification_time"), "length")


def stream_table(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files: int | None = FILES_PER_POLL,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory. Each trigger is limited by `max_bytes` if set, else by `max_files`."""
    return _build_reader(spark, schema, max_files, max_bytes).parquet(str(folder))


@dataclass(frozen=True)
class WatchedFolder:
    """A streaming source of deliveries from a directory tree. Listing state under `ledger` survives restarts.

    Spark's built-in file source processes each path only once, and skips empty files and names matching `_*`. Here,
    `poll` lists the tree and writes manifests of new and modified files, each limited to `max_files`, or to roughly
    `max_bytes` if set. Each micro-batch of `stream` reads the files in one manifest. Files that don't yet match
    `rules` (for example, below the minimum age) or that change before being read are deferred to a later poll.
    """

    spark: SparkSession
    folder: str
    ledger: str
    rules: FileFilter = FileFilter()
    max_files: int = FILES_PER_POLL
    max_bytes: int | None = None

    def poll(self) -> int:
        """List the directory tree once and return the number of new deliveries.

        An interrupted poll may cause a delivery to be recorded twice with the same ID; `stream` deduplicates it.
        """
        listing_log = ChangeLog(
            self.spark, f"{self.ledger}/listed", "path", lambda df: df.distinct()
        )
        with temporary_tables(self.spark):
            new_files = (
                list_files(self.spark, self.folder)
                .filter(self.rules.keeps())
                .withColumn("arrival_id", _arrival_id())
            )
            if listing_log.table.exists():
                new_files = new_files.join(
                    listing_log.table.read(), ["arrival_id", "path"], "anti"
                )
            new_files = materialize(
                new_files.withColumn("seen_at", current_timestamp()), "poll"
            )
            file_count = new_files.count()
            if file_count or not exists(self.spark, f"{self.ledger}/portions"):
                self._portions(new_files, file_count).write.parquet(
                    f"{self.ledger}/portions/{uuid4().hex}", partitionBy="portion"
                )
                listing_log.append(new_files.select("arrival_id", "path"), uuid4().hex)
        return file_count

    def stream(self) -> DataFrame:
        """Stream the deliveries from all past and future polls, deduplicating them before reading their content."""
        manifests = _build_reader(self.spark, _LISTING_SCHEMA, 1, None).parquet(
            f"{self.ledger}/portions", recursiveFileLookup=True
        )
        cores = self.spark.sparkContext.defaultParallelism
        num_partitions = cores if self.max_bytes else min(cores, self.max_files)
        return with_contents(
            deduplicate_stream(manifests, ["arrival_id", "path"]),
            self.folder,
            num_partitions,
            skip_changed=True,
        )

    def run(
        self,
        start_job: Callable[[DataFrame], StreamingQuery],
        every: timedelta | None = None,
    ) -> StreamingQuery:
        """Poll once, start the streaming job and await termination. If `every` is set, poll again at that interval."""
        self.poll()
        query = start_job(self.stream())
        try:
            while every is not None and not query.awaitTermination(
                max(every.total_seconds(), 0.001)
            ):
                self.poll()
            query.awaitTermination()
        finally:
            query.stop()
        return query

    def _portions(self, new_files: DataFrame, file_count: int) -> DataFrame:
        shard = pmod("arrival_id", lit(file_count // LANE_FILES + 1))
        window = Window.partitionBy(shard).orderBy("modification_time", "path")
        weight, limit = (
            (col("length"), self.max_bytes)
            if self.max_bytes
            else (lit(1), self.max_files)
        )
        batch_index = call_function(
            "div", F.sum(weight).over(window) - weight, lit(limit)
        )
        return new_files.withColumn("portion", concat_ws("-", shard, batch_index))


def land_new_files(
    spark: SparkSession,
    folder: str,
    landing_dir: str,
    files_per_part: int | None = None,
    rules: FileFilter = FileFilter(),
) -> None:
    """Poll a directory tree once and append new and modified files matching `rules` to `landing_dir` as deliveries.

    Files below the minimum age are deferred to a later poll. An interrupted poll may cause a delivery to be written
    twice with the same ID; the streaming jobs deduplicate it.
    """
    listing = (
        list_files(spark, folder)
        .filter(rules.keeps())
        .withColumn("arrival_id", _arrival_id())
    )
    if count_folder_entries(spark, landing_dir):
        listing = listing.join(
            spark.read.schema(DELIVERIES_SCHEMA).parquet(str(landing_dir)),
            ["arrival_id", "path"],
            "left_anti",
        )
    deliveries = read_contents(listing, folder).withColumn(
        "seen_at", current_timestamp()
    )
    deliveries.write.mode("append").option(
        "maxRecordsPerFile", files_per_part or 0
    ).parquet(str(landing_dir))

"""Extract page text from scanned PDFs: split, rasterize, select the language and run OCR."""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    struct,
    transform,
    when,
)

from scanloom.backends import Backends
from scanloom.functions.names import is_visible
from scanloom.operators import ocr
from scanloom.operators.language import LanguageResources
from scanloom.operators.options import OcrOptions
from scanloom.operators.pages import SPLIT, rasterize_pages, split_pages
from scanloom.operators.records import (
    FILES,
    ORIGINAL,
    file_records,
    route_counts,
    with_call_tracking,
)
from scanloom.operators.versions import initial_versions, newer_versions
from scanloom.scratch import materialize, temporary_tables
from scanloom.sinks.routes import routed_table
from scanloom.sinks.table import Table

PAGES_PER_CHUNK = 5_000_000


def page_table(spark: SparkSession, output: str) -> Table:
    """Return the output table of a `PageTextFlow`. New rows for a path replace all of its existing rows."""
    return routed_table(spark, f"{output}/pages", key=("path",))


def page_outcomes(records: DataFrame) -> DataFrame:
    """Filter a flow's records to page texts and failures. A file that failed to split is reported as page 0."""
    return records.filter(col("route") != ORIGINAL).fillna(0, subset=["page_no"])


def flow_counts(records: DataFrame) -> DataFrame:
    """Count `records` per `stage` and `route`. Intermediate records are counted from lineage."""

    def get_lineage_routes(excluded_stage: str, route: str):
        steps = F.filter("lineage", lambda step: step["stage"] != excluded_stage)
        pairs = transform(
            steps,
            lambda step: struct(
                step["stage"].alias("stage"), lit(route).alias("route")
            ),
        )
        return coalesce(pairs, array())

    routes = concat(
        array(struct("stage", "route")),
        get_lineage_routes(ocr.STAGE, FILES),
        get_lineage_routes(SPLIT, ORIGINAL),
    )
    return route_counts(records.select(inline(routes)))


def _portions(
    pages: DataFrame, total_pages: int, pages_per_chunk: float
) -> list[tuple[DataFrame, int]]:
    """Split materialized pages into (chunk, row count) pairs by data file. A document never spans data files."""
    if total_pages <= pages_per_chunk:
        return [(pages, total_pages)]
    file_path = pages.metadataColumn("_metadata").file_path
    chunks = [{}]
    for path, count in sorted(pages.groupBy(file_path).count().collect()):
        if sum(chunks[-1].values()) >= pages_per_chunk:
            chunks.append({})
        chunks[-1][path] = count
    return [
        (pages.filter(file_path.isin(*chunk)), sum(chunk.values())) for chunk in chunks
    ]


@dataclass(frozen=True)
class PageTextFlow:
    backends: Backends
    languages: LanguageResources
    options: OcrOptions = OcrOptions()

    def process(self, files: DataFrame) -> DataFrame:
        """Apply all stages to the visible files and return the final records.

        The `ocr` route has one text per page, with its lineage. The `failure` route has failures from any stage, with
        their content; after the split, pages fail independently. The `original` route has one row without content per
        split file, so files with no pages are recorded too.

        The only shuffle repartitions the pages across all cores, so OCR for a long document doesn't run in one task.
        """
        return self._recognize(
            self._split(files), files.sparkSession.sparkContext.defaultParallelism
        )

    def _split(self, files: DataFrame) -> DataFrame:
        records = with_call_tracking(file_records(files.filter(is_visible("path"))))
        pages = split_pages(
            records, self.backends.splitter, screen=self.backends.screen_pdfs
        )
        return pages.withColumn(
            "content", when(col("route") != ORIGINAL, col("content"))
        )

    def _recognize(self, pages: DataFrame, num_partitions: int) -> DataFrame:
        repartitioned = pages.repartition(num_partitions, "file_id")
        images = rasterize_pages(
            repartitioned, self.backends.renderer, keep_original=False, screen=False
        )
        return ocr.ocr_pages(
            images,
            self.backends.recognizer,
            self.languages,
            self.options,
            keep_original=False,
        )

    def _in_portions(
        self, files: DataFrame, pages_per_chunk: float
    ) -> Iterator[DataFrame]:
        """Like `process`, but yield chunks of whole documents, each with about `pages_per_chunk` pages.

        Tasks are sized by page count. The pages are materialized first and counted during that write.
        """
        observation = Observation()
        parallelism = files.sparkSession.sparkContext.defaultParallelism
        pages = materialize(
            self._split(files).observe(observation, F.count("*").alias("pages")),
            "pages",
        )
        for chunk, count in _portions(pages, observation.get["pages"], pages_per_chunk):
            yield self._recognize(
                chunk, max(parallelism, count // self.backends.task_pages)
            )

    def run(
        self, files: DataFrame, output: str, pages_per_chunk: int = PAGES_PER_CHUNK
    ) -> Table:
        """Write the records to `<output>/pages` and their `flow_counts` to `<output>/counts`.

        Documents are committed in chunks. After an interruption, the next run resumes with the uncommitted documents.
        After a completed run, the next one overwrites both tables.
        """
        spark = files.sparkSession
        pages = routed_table(spark, f"{output}/pages")
        counts = Table(spark, f"{output}/counts")
        run_label = next(
            run_label
            for run_no in itertools.count(1)
            if not counts.has(run_label := f"run{run_no}")
        )
        if pages.has(run_label):
            files = files.join(
                pages.read().filter(col("page_no").isNull()), "path", "left_anti"
            )
        with temporary_tables(spark):
            for records in self._in_portions(initial_versions(files), pages_per_chunk):
                if pages.has(run_label):
                    pages.append(records)
                else:
                    pages.replace(records, run_label)
        counts.replace(flow_counts(pages.read()), run_label)
        return page_table(spark, output)

    def refresh(self, deliveries: DataFrame, output: str) -> Table:
        """Run OCR only on deliveries newer than the stored documents, and replace those documents in full.

        Leftover pages from the old version are removed, even if the new version fails. The refresh is atomic and
        idempotent.
        """
        pages = page_table(deliveries.sparkSession, output)
        documents = pages.read().filter(col("page_no").isNull())
        with temporary_tables(deliveries.sparkSession):
            (records,) = self._in_portions(
                newer_versions(deliveries.filter(is_visible("path")), documents),
                math.inf,
            )
            pages.append(records)
        return pages

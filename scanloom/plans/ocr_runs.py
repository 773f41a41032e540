"""Run OCR over a queue of images: in a single batch, in resumable chunks, with retries, or in two passes."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from scanloom.backends import Recognizer
from scanloom.operators.attributes import without_attributes
from scanloom.operators.language import LanguageResources
from scanloom.operators.ocr import ocr_pages, ocr_pages_two_pass
from scanloom.operators.options import OPTION_KEYS, OcrOptions
from scanloom.operators.records import FAILURE, OCR, parent, with_call_tracking
from scanloom.scratch import materialize
from scanloom.sinks.routes import routed_table, write_routes
from scanloom.sinks.table import Table

IMAGES_PER_CHUNK = 1_000_000


def source_id() -> Column:
    """Return the source image id: the parent's `file_id` for an OCR result, otherwise the record's own."""
    return when(col("route") == OCR, parent()["file_id"]).otherwise(col("file_id"))


def attempt_table(spark: SparkSession, output: str) -> Table:
    """Return the table used by `OcrJob.attempt` and `OcrJob.retry`, which keeps the latest outcome per image."""
    return routed_table(spark, output, key=("source_id",))


@dataclass(frozen=True)
class OcrJob:
    recognizer: Recognizer
    languages: LanguageResources
    options: OcrOptions = OcrOptions()

    def recognize(self, images: DataFrame, keep_original: bool = True) -> DataFrame:
        """Run `ocr_pages` and add `source_id` to each record."""
        records = ocr_pages(
            images, self.recognizer, self.languages, self.options, keep_original
        )
        return records.withColumn("source_id", source_id())

    def run(self, images: DataFrame, output: str, drop: Sequence[str] = ()) -> Table:
        """Write the `ocr`, `original` and `failure` routes to separate folders. A rerun overwrites them."""
        return write_routes(self.recognize(images), output, drop).table

    def run_twice(self, images: DataFrame, output: str) -> Table:
        """Write one final text or failure per image, rerunning OCR on images processed with the wrong language."""
        records = ocr_pages_two_pass(
            images, self.recognizer, self.languages, self.options, keep_original=False
        )
        return write_routes(records.withColumn("source_id", source_id()), output).table

    def resume(
        self,
        images: DataFrame,
        output: str,
        portion_images: int = IMAGES_PER_CHUNK,
        run_no: int | None = None,
    ) -> Table:
        """Run OCR on images with no committed text or failure in the output, committing the results in chunks.

        An interruption loses at most the current chunk, and a run with no pending images writes nothing. Rows are
        tagged with `run_no`, which defaults to the highest existing value plus one.
        """
        table = routed_table(images.sparkSession, output)
        pending, last_run = images, 0
        if table.exists():
            committed = table.read()
            pending = images.join(
                committed.select(col("source_id").alias("file_id")),
                "file_id",
                "left_anti",
            )
            last_run = 0 if run_no else committed.agg(F.max("run_no")).first()[0] or 0
        num_chunks = max(
            math.ceil(pending.count() / portion_images), 0 if table.exists() else 1
        )
        pending = pending.withColumn(
            "portion", pmod(xxhash64("file_id"), lit(max(num_chunks, 1)))
        )
        if num_chunks > 1:
            # Partition by chunk so each one reads only its own images instead of scanning the whole queue.
            pending = materialize(pending, "pending", partition_by=("portion",))
        for chunk_id in range(num_chunks):
            records = self.recognize(
                pending.filter(col("portion") == chunk_id).drop("portion"),
                keep_original=False,
            )
            table.append(records.withColumn("run_no", lit(run_no or last_run + 1)))
        return table

    def attempt(self, images: DataFrame, output: str) -> Table:
        """Write one outcome per image, with `attempts` and `first_error`. Failures retain content and attributes."""
        records = self.recognize(images, keep_original=False)
        first_attempt = records.withColumns(
            {"attempts": lit(1), "first_error": col("error.code")}
        )
        return attempt_table(images.sparkSession, output).replace(first_attempt)

    def retry(self, spark: SparkSession, output: str, max_attempts: int = 2) -> Table:
        """Retry the images quarantined by `attempt`, using the job's OCR modes instead of per-image overrides.

        Recovered images move from the quarantine to the results in a single commit.
        """
        table = attempt_table(spark, output)
        failed = table.read().filter(
            (col("route") == FAILURE) & (col("attempts") < max_attempts)
        )
        retry_columns = {
            "attributes": without_attributes(
                OPTION_KEYS["page_seg_mode"], OPTION_KEYS["engine_mode"]
            ),
            "attempts": col("attempts") + 1,
        }
        retry_df = failed.withColumns(retry_columns).drop("stage", "route", "error")
        if "calls" in retry_df.columns:
            retry_df = with_call_tracking(retry_df.drop("calls"))
        table.append(self.recognize(retry_df, keep_original=False))
        return table

"""Reports on the page text archive, which may contain multiple OCR runs per page and duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    min_by,
    sha2,
    sort_array,
    struct,
    try_divide,
    when,
)

from scanloom.functions.distance import edit_distance
from scanloom.functions.text import count_letters, is_blank
from scanloom.operators.groups import join_null_safe, latest_per_group, top_k
from scanloom.operators.sequences import (
    BLOCK,
    assign_blocks_by_number,
    assign_blocks_by_rank,
    with_preceding_aggregates,
)
from scanloom.scratch import materialize

PAGE_KEYS = ("document_id", "page_no")
RUN_ORDER = ("finished_at", "text_id")
PAGE_BREAK = "\f"

_END_SENTINEL_PAGE = 1 << 31


def filter_numbered_pages(texts: DataFrame) -> DataFrame:
    """Drop rows with a null `document_id` or `page_no`."""
    return texts.dropna(subset=list(PAGE_KEYS))


def current_pages(texts: DataFrame) -> DataFrame:
    """Return the latest run of each numbered page. Select only the required columns before calling."""
    return latest_per_group(filter_numbered_pages(texts), PAGE_KEYS, RUN_ORDER)


def reassemble_documents(texts: DataFrame) -> DataFrame:
    """Concatenate each document's current pages into one `text`, in page order and separated by form feeds.

    A document is `complete` if its pages are exactly 1 to its maximum reported `page_count`. Pages are sorted and
    concatenated per block first, then the blocks are merged into one row per document, which Spark limits to 2 GB.
    """

    def merge_parts(parts: DataFrame, *keys: str) -> DataFrame:
        sorted_parts = sort_array(collect_list(struct("first_page", "text")))
        return parts.groupBy(*keys).agg(
            min_by("source", "first_page").alias("source"),
            F.sum("pages").alias("pages"),
            F.max("page_count").alias("page_count"),
            F.min("first_page").alias("first_page"),
            F.max("last_page").alias("last_page"),
            F.max("finished_at").alias("finished_at"),
            array_join(sorted_parts["text"], PAGE_BREAK, null_replacement="").alias(
                "text"
            ),
        )

    pages = current_pages(
        texts.select(*PAGE_KEYS, *RUN_ORDER, "source", "page_count", "text")
    )
    parts = pages.withColumns(
        {"pages": lit(1), "first_page": col("page_no"), "last_page": col("page_no")}
    )
    documents = merge_parts(
        merge_parts(assign_blocks_by_number(parts, "page_no"), "document_id", BLOCK),
        "document_id",
    )
    page_count = col("page_count")
    is_complete = (
        (col("first_page") == 1)
        & col("last_page").eqNullSafe(page_count)
        & col("pages").eqNullSafe(page_count)
    )
    return documents.select(
        "document_id",
        "source",
        "pages",
        page_count,
        is_complete.alias("complete"),
        "finished_at",
        "text",
    )


def _page_sequence(texts: DataFrame) -> DataFrame:
    """Return each document's distinct pages from 1 up, with the `previous` page, `first_seen` and `page_count`.

    Two sentinel pages are added per document: page 0, which holds the maximum reported page count and propagates it
    to all later pages, and an end page numbered higher than any real page.
    """
    page_numbers = array(lit(0), greatest("page_no", lit(0)), lit(_END_SENTINEL_PAGE))
    with_sentinels = texts.dropna(subset=["document_id"]).withColumn(
        "page_no", explode(page_numbers)
    )
    pages = with_sentinels.groupBy(*PAGE_KEYS).agg(
        F.max("page_count").alias("stated"), F.min("finished_at").alias("first_seen")
    )
    max_columns = {"previous": col("page_no"), "page_count": col("stated")}
    return with_preceding_aggregates(
        assign_blocks_by_number(pages, "page_no"),
        ["document_id"],
        ["page_no"],
        max_columns,
    )


def missing_page_ranges(texts: DataFrame) -> DataFrame:
    """Find each document's gaps in pages 1 to `page_count` as maximal ranges, without exploding them into pages."""
    gap_start = col("previous") + 1
    gap_end = least(col("page_no") - 1, "page_count")
    gaps = _page_sequence(texts).filter(
        col("page_count").isNotNull() & (gap_start <= gap_end)
    )
    return gaps.select(
        "document_id",
        gap_start.cast("int").alias("first_page"),
        gap_end.cast("int").alias("last_page"),
        (gap_end - gap_start + 1).cast("int").alias("missing"),
        "page_count",
    )


def document_completion(texts: DataFrame) -> DataFrame:
    """Return each document's `pages_seen` (within 1 to `page_count`), `status` and the time it first became complete."""
    is_in_range = col("page_no").between(1, col("page_count"))
    documents = (
        _page_sequence(texts)
        .groupBy("document_id")
        .agg(
            F.max("page_count").alias("page_count"),
            count_if(is_in_range).alias("pages_seen"),
            F.max(when(is_in_range, col("first_seen"))).alias("completed_at"),
        )
    )
    is_complete = (col("page_count") >= 1) & (col("pages_seen") == col("page_count"))
    return documents.select(
        "document_id",
        "page_count",
        "pages_seen",
        when(is_complete, "complete").otherwise("waiting").alias("status"),
        when(is_complete, col("completed_at")).alias("completed_at"),
    )


def ocr_yield(texts: DataFrame) -> DataFrame:
    """Compute total, blank and garbled text counts and the letter-to-character ratio per source and language pack."""
    # Compute the metrics first to keep the text column out of the deduplication shuffle.
    text_metrics = texts.select(
        "text_id",
        "source",
        "language",
        is_blank("text").alias("blank"),
        col("text").contains("�").alias("garbled"),
        coalesce(length("text"), lit(0)).alias("characters"),
        coalesce(count_letters("text"), lit(0)).alias("letters"),
    )
    totals = (
        text_metrics.distinct()
        .groupBy("source", "language")
        .agg(
            count("*").alias("texts"),
            count_if("blank").alias("blank_texts"),
            count_if("garbled").alias("garbled_texts"),
            F.sum("characters").alias("characters"),
            F.sum("letters").alias("letters"),
        )
    )
    return totals.withColumn("letter_share", try_divide("letters", "characters"))


def rerun_changes(texts: DataFrame) -> DataFrame:
    """Compute each page rerun's `edit_distance` from the previous run and whether the language pack changed.

    Runs are paired by ID first, so text is joined in only for the paired runs.
    """
    runs = (
        filter_numbered_pages(texts)
        .select(*PAGE_KEYS, *RUN_ORDER, "language")
        .distinct()
    )
    max_columns = {"previous": struct(*RUN_ORDER, "language")}
    with_previous = with_preceding_aggregates(
        assign_blocks_by_rank(runs, PAGE_KEYS, RUN_ORDER),
        PAGE_KEYS,
        RUN_ORDER,
        max_columns,
    )
    pairs = with_previous.dropna(subset=["previous"]).select(
        "text_id",
        col("previous.text_id").alias("previous_id"),
        *PAGE_KEYS,
        (col("language") != col("previous.language")).alias("language_changed"),
    )
    # Materialize the pairs so Spark has size statistics and can broadcast them if they are small enough.
    exploded_pairs = materialize(
        pairs.withColumn("_id", explode(array("text_id", "previous_id"))), "reruns"
    )
    texts_by_id = texts.select(
        col("text_id").alias("_id"), coalesce("text", lit("")).alias("text")
    )
    is_later = col("_id") == col("text_id")
    text_pairs = (
        texts_by_id.join(exploded_pairs, "_id")
        .groupBy(*pairs.columns)
        .agg(
            F.max(when(is_later, col("text"))).alias("new"),
            F.max(when(~is_later, col("text"))).alias("old"),
        )
    )
    with_distance = text_pairs.withColumn("edit_distance", edit_distance("old", "new"))
    max_length = greatest(length("old"), length("new"), lit(1))
    return with_distance.select(
        *pairs.columns,
        "edit_distance",
        (col("edit_distance") / max_length).alias("change_rate"),
    )


def proofreading_sample(texts: DataFrame, per_source: int = 5) -> DataFrame:
    """Sample non-blank texts stratified by source, taking the lowest ID hashes so the sample is deterministic.

    `weight` is the number of texts that each sampled row represents.
    """
    eligible = (
        texts.filter(~is_blank("text"))
        .select("text_id", "source", "filename", "language")
        .distinct()
    )
    sampled = top_k(
        eligible, ["source"], [sha2(col("text_id").cast("string"), 256)], per_source
    )
    weight = count("*") / least(count("*"), lit(per_source))
    weighted = join_null_safe(
        sampled, eligible.groupBy("source").agg(weight.alias("weight")), "source"
    )
    return weighted.select(*sampled.columns, "weight")

"""Run the training-data operators with production settings on a directory of `<name>.parquet` tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    split,
    when,
)

from scanloom.llm.class_lm import score_documents
from scanloom.llm.decontamination import find_contamination, split_items
from scanloom.llm.exact_dedup import find_exact_duplicates
from scanloom.llm.frames import in_fold
from scanloom.llm.jaccard_join import jaccard_join
from scanloom.llm.language_id import identify_languages, train_profiles
from scanloom.llm.packing import pack_chunks
from scanloom.llm.sharding import shard_table
from scanloom.llm.substring_dedup import deduplicate_text_units
from scanloom.llm.tokens import tokenize_and_chunk
from scanloom.llm.toxicity import score_toxicity, train_toxicity
from scanloom.llm.url_filter import Rule, classify_urls, url_host
from scanloom.sources.tables import repartition_if_needed

URL_RULES = (
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
)
# Hostname keywords that indicate advertising, gambling, adult and spam sites.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 0
NUM_SHARDS = 24

# Spark's defaults suit narrow rows. With documents, the buffers alone use hundreds of megabytes per executor.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def prepare_for_text_processing(docs: DataFrame) -> DataFrame:
    """Repartition a small table across the cores and apply any `BATCH_SETTINGS` not already set on its session."""
    conf = docs.sparkSession.conf
    for key, value in BATCH_SETTINGS.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
    return repartition_if_needed(docs)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_for_text_processing(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and sentences seen earlier in the corpus from each document, and report their positions."""
    return deduplicate_text_units(_read_documents(spark, data_dir))


URL_RULE_VERDICTS_SQL = """
WITH parts AS (
    SELECT page_id, row_number() OVER () AS number,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(verdict, domain, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM parts LEFT JOIN rules ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY number ORDER BY length(domain || prefix) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to templates learned from the rules and `SPAM_WORDS`."""
    is_spam = arrays_overlap(
        split(url_host(col("url")), "[^a-z]+"), lit(list(SPAM_WORDS))
    )
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES, when(is_spam, True)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. The labels of a quarter of the documents are held out."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model, threshold=0.3).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum overlaps."""
    items = split_items(read_corpus_table(spark, data_dir, "benchmark"))
    overlap_cols = ("question_overlap", "answer_overlap")
    return find_contamination(_read_documents(spark, data_dir), items).select(
        "doc_id",
        "contaminated",
        col("leaks.item_id").alias("item_ids"),
        *(
            coalesce(array_max(f"leaks.{name}"), lit(0.0)).alias(name)
            for name in overlap_cols
        ),
    )


EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY normalised) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(normalised) AS text_sha256
FROM texts
WINDOW ranked AS (PARTITION BY normalised ORDER BY characters DESC, doc_id NULLS LAST)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact duplicates, ignoring whitespace, and the document to keep."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_key"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a class trigram model. A fifth of the documents is held out."""
    return score_documents(_read_documents(spark, data_dir), in_fold(5, 1))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's link count and cluster, using a Jaccard threshold of 0.9 on three-word shingles."""
    return jaccard_join(_read_documents(spark, data_dir), n=3, threshold=0.9).drop(
        "text_key"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. A quarter of the documents is held out."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, train_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents uniformly into equal shards and return each output row's position, size and checksum."""
    text = coalesce(col("text").cast("string"), lit(""))
    return shard_table(spark, f"{data_dir}/documents.parquet", NUM_SHARDS).select(
        "doc_id",
        (octet_length(text).cast("bigint") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence and offset of each document chunk, with a checksum in place of its token ids.

    `tokenizer_dir` is the directory containing `TOKENIZER_FILE`. It defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(
        docs, tokenizer_path, SEQUENCE_TOKENS, EOS_TOKEN_ID, by_word=True
    )
    packed = pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to `SEQUENCE_TOKENS` tokens and return the manifest."""
    return packing_manifest(_read_documents(spark, data_dir))

"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus table directory, and processes the full output
of the previous stage. Every stage except the last returns the retained documents with their columns unchanged.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from scanloom.llm.decontamination import drop_contaminated, split_items
from scanloom.llm.exact_dedup import find_exact_duplicates
from scanloom.llm.frames import apply_dedup_verdicts
from scanloom.llm.jaccard_join import jaccard_join
from scanloom.llm.language_id import filter_known_languages, train_profiles
from scanloom.llm.queries import (
    prepare_for_text_processing,
    packing_manifest,
    read_corpus_table,
)
from scanloom.scratch import new_scratch_path, temporary_tables
from scanloom.session import build_session
from scanloom.sinks.table import Table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language profiles on documents with a `lang` label, and drop documents that match no profile.

    Null, empty and letterless texts are dropped. A null or incorrect `lang`, a null id or a duplicate row does not
    cause a drop. If no document has a `lang`, every document containing a letter is kept.
    """
    docs = prepare_for_text_processing(docs)
    return filter_known_languages(docs, train_profiles(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id (nulls last).

    Null and blank texts form a single duplicate group. Identical rows are also deduplicated.
    """
    return apply_dedup_verdicts(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (5-word shingles, Jaccard >= 0.8) and keep the smallest id per cluster (nulls last).

    Identical rows are clustered together. Texts with no words never match and are kept.
    """
    return apply_dedup_verdicts(
        docs,
        jaccard_join(
            prepare_for_text_processing(docs), n=5, threshold=0.8, count_links=False
        ),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a `benchmark` table item, regardless of id. Null and empty texts are kept."""
    return drop_contaminated(
        prepare_for_text_processing(docs),
        split_items(read_corpus_table(spark, sf_dir, "benchmark")),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's chunks into 2,048-token sequences. A null or empty text counts as a single end token."""
    return packing_manifest(prepare_for_text_processing(docs))


PIPELINE_STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `PIPELINE_STAGES` on the `documents` table, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        path = new_scratch_path(spark, name)
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("data_dir", help="folder of the corpus tables")
    parser.add_argument("output", help="folder to write the seat of every piece to")
    args = parser.parse_args()
    session = build_session()
    Table(session, args.output).replace(run(session, args.data_dir))

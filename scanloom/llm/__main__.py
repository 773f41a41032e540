"""`python -m scanloom.llm QUERY DATA_DIR OUTPUT`: run one operator with production settings and write its result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from scanloom.llm import queries
from scanloom.scratch import temporary_tables
from scanloom.session import build_session
from scanloom.sinks.table import Table

QUERIES = (
    queries.repeated_passages,
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.benchmark_leaks,
    queries.exact_copies,
    queries.language_model_scores,
    queries.similar_documents,
    queries.predicted_languages,
    queries.shuffled_shards,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(
        prog="scanloom.llm", description="Prepare training data for language models."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir", help="folder of the corpus tables")
    parser.add_argument("output", help="folder to write to; a rerun replaces its rows")
    args = parser.parse_args(argv)
    spark = build_session()
    with temporary_tables(spark):
        Table(spark, args.output).replace(
            queries_by_name[args.query](spark, args.data_dir)
        )


if __name__ == "__main__":
    main()

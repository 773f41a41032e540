"""Small test corpora and plain-Python reference helpers. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "address",
        "before",
        "count",
        "document",
        "first",
        "kept",
        "label",
        "language",
        "node",
        "order",
        "rank",
    ),
    *("row", "salt", "score", "seat", "size", "some", "text_key"),
)


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def create_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a two-partition DataFrame from `rows`, adding a column for each name in `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering null, blank, very long and duplicate texts, as well as null and duplicate IDs."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "ONE ",
        "Éa\u00a0b \x00 𠀓\x1c",
        "123 !!",
        generate_text(90, 40_000),
    ]
    duplicate_id_rows = [
        (None, generate_text(91, 30)),
        (None, generate_text(92, 30)),
        (950, generate_text(93, 30)),
        (950, generate_text(94, 30)),
    ]
    return [
        *enumerate(texts, start=900),
        *duplicate_id_rows,
        *[(960, generate_text(95, 30))] * 2,
        (-1, generate_text(91, 30)),
    ]


def tokenize_lowercase(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


def id_order(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id

import zlib

from scanloom.llm.__main__ import main
from tests.llm.corpus import create_documents_df, sort_rows, edge_case_rows
from tests.support import collect_sorted_tuples


def test_cli_writes_query_output_and_is_idempotent(spark, tmp_path):
    create_documents_df(spark, edge_case_rows()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for _ in range(2):
        main(["shuffled_shards", str(tmp_path), str(tmp_path / "out")])
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text in edge_case_rows()
    ]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", 0, None)
        for doc_id, text in encoded_docs
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out")).drop("shard")
    ) == sort_rows(expected)

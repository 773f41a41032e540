import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from scanloom.scratch import materialize
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text
from tests.support import rows, collect_sorted_tuples

SCHEMA = "doc_id bigint, text string, lang string"
BENCHMARK_TEXT = generate_text(50, 25)


def write_benchmark(data_dir) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    texts_by_id = {
        1: generate_text(1, 200),
        2: generate_text(1, 200) + " ",
        3: generate_text(1, 200) + " more",
        4: f"{generate_text(4, 70)} {BENCHMARK_TEXT} {generate_text(5, 70)}",
        5: "ωψχ φυτ",
        6: generate_text(6, 200),
    }
    edge_cases = [
        (doc_id, text, None)
        for doc_id, text in edge_case_rows()
        if doc_id not in (903, 904, 905)
    ]
    docs_df = input_df = create_documents_df(
        spark, [(*item, "xx") for item in texts_by_id.items()] + edge_cases, SCHEMA
    )
    expected_dropped_ids = {
        "language_id": [5, 900, 901, 902, 906],
        "exact_dedup": [1, 960, None],
        "jaccard_join": [3],
        "decontamination": [4],
    }
    *filter_stages, (_, packing_stage) = corpus_pipeline.PIPELINE_STAGES
    assert [name for name, _ in filter_stages] == list(expected_dropped_ids)
    for name, stage in filter_stages:
        filtered_df = materialize(
            stage(spark, docs_df, write_benchmark(tmp_path)), name
        )
        assert filtered_df.columns == input_df.columns
        assert collect_sorted_tuples(docs_df.exceptAll(filtered_df), "doc_id") == [
            (doc_id,) for doc_id in expected_dropped_ids[name]
        ]
        docs_df = filtered_df
    assert collect_sorted_tuples(
        packing_stage(spark, docs_df, str(tmp_path)).filter("piece = 0"), "doc_id"
    ) == collect_sorted_tuples(docs_df, "doc_id")


def test_pipeline_returns_no_rows_when_all_text_is_null(spark, tmp_path):
    create_documents_df(spark, [(1, None, None)], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert not rows(corpus_pipeline.run(spark, write_benchmark(tmp_path)))

from collections import Counter

import numpy as np
import pytest

from scanloom.llm.sharding import (
    Exchange,
    draw_hypergeometric,
    shard_rows,
    shard_table,
    write_shards,
)
from tests.llm.corpus import create_documents_df, edge_case_rows
from tests.support import get_executed_plan, rows, count_shuffles, collect_sorted_tuples


def test_draws_follow_hypergeometric_distribution_for_small_and_large_populations():
    rng = np.random.default_rng(1)
    draw_counts = Counter(
        draw_hypergeometric(rng, np.array([3, 4]), 3)[0] for _ in range(7_000)
    )
    assert [draw_counts[k] / 7_000 for k in range(4)] == pytest.approx(
        [4 / 35, 18 / 35, 12 / 35, 1 / 35], abs=0.015
    )
    large_draws = [
        draw_hypergeometric(rng, np.array([4 * 10**10] * 2), 4 * 10**10)[0]
        for _ in range(500)
    ]
    assert np.std(large_draws) == pytest.approx((8 * 10**10 / 16) ** 0.5, rel=0.1)


@pytest.mark.parametrize(
    ("count", "shards"), [(1, 1), (5, 24), (1_000, 24), (1_001, 7)]
)
def test_exchange_matrix_marginals_match_block_and_cell_sizes(count, shards):
    exchange = Exchange(count, shards, seed=3)
    block_sizes = np.bincount(np.arange(count) // exchange.side)
    matrix = np.array([exchange.matrix_row(block) for block in range(len(block_sizes))])
    assert np.array_equal(matrix.sum(axis=1), block_sizes) and np.array_equal(
        matrix.sum(axis=0), exchange.cells()[2]
    )


def test_shard_assignments_are_uniformly_distributed():
    exchanges = (Exchange(4, 2, seed) for seed in range(3_000))
    assignment_counts = Counter(
        (*exchange.targets(0), *exchange.targets(1)) for exchange in exchanges
    )
    assert list(assignment_counts.values()) == pytest.approx([500] * 6, rel=0.15)


def test_sharding_uses_one_shuffle_and_is_independent_of_input_splits(
    spark, settings, tmp_path
):
    path = str(tmp_path / "in")
    spark.range(5_003, numPartitions=3).write.option(
        "parquet.block.size", 1024
    ).parquet(path)
    sharded_df = shard_table(spark, path, 24)
    assignments = collect_sorted_tuples(sharded_df)
    assert sorted(row[1:] for row in assignments) == sorted(
        divmod(i, 24)[::-1] for i in range(5_003)
    )
    assert np.abs(np.corrcoef(np.array(assignments).T)[0, 1:]).max() < 0.05
    assert count_shuffles(get_executed_plan(sharded_df)) == 1
    with settings(
        {"spark.sql.files.maxPartitionBytes": "4k", "spark.sql.shuffle.partitions": "3"}
    ):
        assert (
            collect_sorted_tuples(shard_table(spark, path, 24))
            == assignments
            != collect_sorted_tuples(shard_table(spark, path, 24, seed=1))
        )


def test_edge_case_rows_round_trip_through_written_shards(spark, tmp_path):
    docs_df = create_documents_df(spark, edge_case_rows())
    write_shards(
        shard_rows(docs_df.selectExpr("*", "text AS slot", "text AS _metadata"), 4),
        str(tmp_path / "out"),
    )
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_tuples(written_df, *docs_df.columns) == collect_sorted_tuples(
        docs_df
    )
    assert collect_sorted_tuples(written_df.groupBy("shard").max("slot")) == [
        (0, 3),
        (1, 3),
        (2, 3),
        (3, 2),
    ]
    assert not rows(shard_rows(create_documents_df(spark, []), 4))

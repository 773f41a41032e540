import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scanloom.llm import frames
from scanloom.llm.arrays import count_values
from scanloom.llm.exact_dedup import find_exact_duplicates
from scanloom.llm.queries import EXACT_COPIES_SQL
from scanloom.llm.quotient_filter import QuotientFilter, find_duplicate_fingerprints
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
)
from tests.support import rows, collect_sorted_tuples


@settings(deadline=None)
@given(
    st.sampled_from([0, 1, 5, 17, 63]),
    st.lists(st.lists(st.integers(0), min_size=1, max_size=60), min_size=1),
)
def test_quotient_filter_merge_is_lossless(bits, partitions):
    partitions = [[value % 2**bits for value in partition] for partition in partitions]
    merged = QuotientFilter.merge(
        [
            QuotientFilter.build(*count_values(np.array(partition)), bits)
            for partition in partitions
        ],
        bits,
    )
    assert list(zip(*merged.items())) == sorted(
        Counter(value for partition in partitions for value in partition).items()
    )


def test_high_count_fingerprint_uses_two_slots():
    quotient_filter = QuotientFilter.build(np.array([5]), np.array([10**12]), 48)
    assert (len(quotient_filter.slots), quotient_filter.items()[1].tolist()) == (
        12,
        [10**12],
    )


def test_finds_duplicate_fingerprints_across_partitions_and_shards(spark):
    fingerprints_df = spark.range(3_000, numPartitions=4).selectExpr(
        "id * id % 4093 AS fingerprint"
    )
    expected = [
        item
        for item in Counter(n * n % 4093 for n in range(3_000)).items()
        if item[1] > 1
    ]
    assert collect_sorted_tuples(
        find_duplicate_fingerprints(fingerprints_df, 3_000, 12, shard_rows=100)
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("bits", "broadcast_bytes"), [(56, frames.MAX_BROADCAST_BYTES), (2, -1)]
)
def test_duplicate_groups_match_reference_sql_despite_fingerprint_collisions(
    spark, settings, monkeypatch, bits, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(2)
    seeds = [0] * 150 + rng.choices(range(1, 120), k=150)
    texts = [
        generate_text(seed, 5).replace(" ", rng.choice(["", " ", "\t\r\n", "\u00a0"]))
        for seed in seeds
    ]
    docs_df = create_documents_df(spark, [*enumerate(texts), *edge_case_rows()])
    expected = (
        duckdb.connect()
        .register("documents", docs_df.select("doc_id", "text").toArrow())
        .sql(EXACT_COPIES_SQL)
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted_tuples(
            find_exact_duplicates(docs_df, bits), *expected.columns
        ) == sort_rows(expected.fetchall())


def test_dedup_keeps_one_longest_text_per_group_and_preserves_columns(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, "ab"),
            (3, "a b"),
            (3, "a b"),
            (4, "a\nb"),
            (None, " ab"),
            (1, "Ab"),
            (5, None),
        ],
    )
    verdicts_df = find_exact_duplicates(docs_df)
    assert collect_sorted_tuples(
        verdicts_df.filter("kept"), "keep_id", "group_size"
    ) == [(1, 1), (3, 5), (5, 1)]
    deduplicated_df = frames.apply_dedup_verdicts(docs_df, verdicts_df)
    assert (
        deduplicated_df.columns,
        collect_sorted_tuples(deduplicated_df, "doc_id", "text"),
    ) == (docs_df.columns, [(1, "Ab"), (3, "a b"), (5, None)])


def test_handles_empty_input(spark):
    assert not rows(find_exact_duplicates(create_documents_df(spark, [])))

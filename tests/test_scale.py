"""Tests for the query plans and primitives that determine how jobs scale on large and skewed data."""

import itertools
import random
import re
from collections import defaultdict
from functools import partial

import pytest
from pyspark.sql.functions import col, when

from scanloom.backends.stand_ins import STAND_INS
from scanloom.operators import ancestry, calls
from scanloom.operators.groups import top_k, deduplicate_by_id
from scanloom.operators.sequences import (
    BLOCK,
    assign_blocks_by_rank,
    with_preceding_aggregates,
)
from scanloom.plans import profile_training
from scanloom.plans.page_text import PageTextFlow
from scanloom.queries import archive, inbox, pages, profiles, route_log
from scanloom.queries import languages as language_queries
from scanloom.reports import lineage
from scanloom.sources.tables import read_repartitioned, read_table, count_scan_tasks
from scanloom.streaming.copies import deduplicate_within_batches
from tests.support import get_executed_plan, count_shuffles, collect_sorted_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def stored(monkeypatch):
    """Return a function that spies on a module's `materialize` calls and records the resulting tables by purpose."""

    def install_spy(module) -> dict[str, list]:
        tables = defaultdict(list)
        original_materialize = module.materialize

        def materialize_and_record(df, purpose):
            tables[purpose].append(original_materialize(df, purpose))
            return tables[purpose][-1]

        monkeypatch.setattr(module, "materialize", materialize_and_record)
        return tables

    return install_spy


def test_skewed_group_is_split_into_blocks_and_aggregated_in_order(spark, settings):
    rng = random.Random(3)
    data = [
        (rng.choice("hhhhhhab"), position, rng.choice([None, *range(9)]))
        for position in range(2000)
    ]
    df = spark.createDataFrame(
        rng.sample(data, len(data)), "key string, position int, value int"
    )
    with settings(NO_COALESCE_CONF):
        blocks_df = assign_blocks_by_rank(df, ["key"], ["position"])
    assert (
        max(size for _, size in collect_sorted_tuples(blocks_df.groupBy(BLOCK).count()))
        < len(data) / 5
    )

    result_df = with_preceding_aggregates(
        blocks_df,
        ["key"],
        ["position"],
        {"previous": col("position")},
        {"total": col("value")},
    )
    expected = []
    for key in "hab":
        positions, values = zip(
            *(row[1:] for row in data if row[0] == key), strict=True
        )
        expected += zip(
            positions,
            [None, *positions],
            itertools.accumulate((value or 0 for value in values), initial=0),
        )
    assert collect_sorted_tuples(result_df, "position", "previous", "total") == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("query", [route_log.failure_streaks, archive.rerun_changes])
def test_results_do_not_depend_on_block_boundaries(spark, odd_dir, settings, query):
    baseline = collect_sorted_tuples(query(spark, odd_dir))
    with settings(NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "37"}):
        assert collect_sorted_tuples(query(spark, odd_dir)) == baseline


def test_trace_roots_uses_skew_join_for_hot_parent_and_skips_leaf_traversal(
    spark, settings, stored
):
    tables = stored(ancestry)
    nodes_df = spark.range(0, 200_000, numPartitions=8).select(
        "id", when(col("id") > 0, 0).cast("bigint").alias("parent")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(skew_join_conf):
        roots_df = ancestry.trace_roots(nodes_df, "id")
        assert "skew=true" in get_executed_plan(roots_df)
    assert collect_sorted_tuples(roots_df.groupBy("root_id", "depth").count()) == [
        (0, 0, 1),
        (0, 1, 199_999),
    ]
    assert [table.count() for table in tables["ancestry"]] == [1]


def test_advance_walks_uses_skew_join_for_hot_parent(spark, settings):
    walks_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "id",
        "0L AS root_id",
        "least(id, 1) AS depth",
        "id AS root_value",
        "id = 0 AS done",
        "false AS carried",
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(skew_join_conf):
        walks_df, _, _ = ancestry._materialize_walks(walks_df)
        assert "skew=true" in get_executed_plan(
            ancestry._advance_walks(walks_df, walks_df)
        )


def test_trace_roots_iteration_count_is_logarithmic_in_depth(spark, stored):
    iteration_tables = stored(ancestry)["ancestry"]
    chain_df = spark.range(1000).select(
        "id", when(col("id") > 0, col("id") - 1).alias("parent")
    )
    assert (
        ancestry.trace_roots(chain_df, "id")
        .filter("depth = id AND root_id = 0")
        .count()
        == 1000
    )
    assert len(iteration_tables) == 11


@pytest.mark.parametrize(
    ("report", "rows_per_file"),
    [
        (lineage.document_progress, 1),
        (lineage.lineage_roots, 4),
        (partial(lineage.recall_descendants, worker="w"), 3),
    ],
)
def test_lineage_reports_bound_partition_size_on_large_logs(
    spark, settings, stored, monkeypatch, report, rows_per_file
):
    monkeypatch.setattr(lineage, "TASK_EVENTS", 100, raising=False)
    monkeypatch.setattr(lineage, "TASK_SHUFFLE_BYTES", 1, raising=False)
    tables = stored(ancestry)
    events_df = spark.range(2_000).selectExpr(
        *(
            "id AS event_id",
            "id AS record_id",
            "if(id % 4 = 0, NULL, id - id % 4) AS parent_id",
            "'split' AS stage",
        ),
        *(
            "if(id % 4 = 0, 'original', 'files') AS route",
            "timestamp_seconds(id) AS event_time",
        ),
        *("'a.pdf' AS filename", "'w' AS worker"),
    )
    with settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}):
        conf_before = spark.conf.getAll
        assert report(events_df).count() == 500 * rows_per_file
        assert spark.conf.getAll == conf_before
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(
                tables["nodes"][0].groupBy("_metadata.file_path").count()
            )
        )
        < 150
    )


def test_top_k_limits_rows_before_the_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("key", col("id") % 2)
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .* Partial",
        get_executed_plan(top_k(df, ["key"], [col("id")], 3)),
    )
    with pytest.raises(ValueError):
        top_k(df, ["key"], [col("id")], 1_000_000)


def test_page_flow_plan_has_one_shuffle_and_one_udf_node_per_backend(
    spark, odd_dir, languages
):
    plan = get_executed_plan(
        PageTextFlow(STAND_INS, languages).process(
            read_table(spark, odd_dir, "inbox_files")
        )
    )
    assert (
        count_shuffles(plan),
        plan.count("ArrowEvalPython"),
        plan.count("SortMergeJoin"),
    ) == (1, 3, 0)


def test_catalog_scans_each_file_once_in_the_jvm(spark, odd_dir, settings):
    with settings({"spark.sql.debug.maxToStringFields": "1000"}):
        plan = get_executed_plan(inbox.catalog_summary(spark, odd_dir))
    assert "Python" not in plan
    assert plan.count("obj|(trailer))") == 1


@pytest.mark.parametrize(
    "query",
    [
        inbox.filter_files,
        language_queries.resolve_language_site_rules,
        language_queries.language_from_filename,
    ],
)
def test_filename_based_queries_prune_content_column(spark, odd_dir, query):
    assert "content#" not in get_executed_plan(query(spark, odd_dir))


def test_texts_are_scored_before_any_shuffle(spark, odd_dir):
    plan = get_executed_plan(language_queries.document_languages(spark, odd_dir))
    assert "Exchange" not in plan[plan.index("ArrowEvalPython") :]


def test_deduplicates_within_batches_without_a_shuffle(spark):
    df = spark.range(30_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "'a' AS path"
    )
    deduplicated_df = deduplicate_within_batches(df, ["key", "path"])
    assert count_shuffles(get_executed_plan(deduplicated_df)) == 0
    assert collect_sorted_tuples(deduplicated_df.groupBy(col("key") == -1).count()) == [
        (False, 20_000),
        (True, 3),
    ]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_deduplicate_by_id_aggregates_only_duplicate_rows(spark, settings, threshold):
    df = (
        spark.range(3_000, numPartitions=3)
        .selectExpr("if(id % 3 = 0, -1, id) AS id")
        .selectExpr("hex(id)", "id")
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        deduplicated_df = deduplicate_by_id(df.toDF("text", "id"), "id")
        assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
            df.distinct()
        )
        unique_rows_plan = get_executed_plan(deduplicated_df).split("HashAggregate")[0]
    assert (count_shuffles(unique_rows_plan) == 0) == (threshold != "-1")


def test_table_is_repartitioned_only_when_scan_leaves_cores_idle(
    spark, large_dir, settings
):
    with settings({"spark.sql.files.maxPartitionBytes": "4k"}):
        assert (
            count_shuffles(
                get_executed_plan(
                    read_repartitioned(spark, large_dir, "language_samples")
                )
            )
            == 0
        )
    num_tasks = count_scan_tasks(
        read_repartitioned(spark, large_dir, "language_samples")
    )
    assert num_tasks >= min(2, spark.sparkContext.defaultParallelism)


def test_single_row_group_file_is_repartitioned_even_if_spark_splits_it(
    spark, large_dir, settings
):
    with settings({"spark.sql.files.openCostInBytes": "1"}):
        assert (
            count_shuffles(
                get_executed_plan(read_repartitioned(spark, large_dir, "page_texts"))
            )
            == 1
        )


def test_large_backend_results_are_chunked_and_stay_aligned_with_input_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(calls, "PORTION_BYTES", 10)

    def create_repeat_backend(letter: str):
        return lambda divisor: letter * (12 // divisor)

    input_df = spark.range(50, numPartitions=1).selectExpr(
        "id", "if(id % 2 = 0, 'a', 'b') AS letter", "id % 7 AS times"
    )
    result_col = calls.call_backend(
        create_repeat_backend, "string", col("id") % 5 != 4, ["times"], ["letter"]
    )
    expected = {
        row_id: (
            "ab"[row_id % 2] * (12 // (row_id % 7))
            if row_id % 7 and row_id % 5 != 4
            else None
        )
        for row_id in range(50)
    }
    assert dict(collect_sorted_tuples(input_df, "id", result_col["value"])) == expected


@pytest.mark.parametrize(
    "query", [pages.language_demand, pages.page_text_lineage, pages.quarantine_summary]
)
def test_reading_a_report_does_not_call_backends(spark, odd_dir, query):
    assert "Python" not in get_executed_plan(query(spark, odd_dir))


def test_adapt_profiles_materializes_texts_once(spark, odd_dir, stored):
    tables = stored(profile_training)
    profiles.adapt_profiles(spark, odd_dir)
    assert (
        sum(
            "text" in table.columns
            for purpose_tables in tables.values()
            for table in purpose_tables
        )
        == 1
    )


def test_only_rerun_texts_are_shuffled(spark, odd_dir):
    plan = get_executed_plan(archive.rerun_changes(spark, odd_dir))
    assert count_shuffles(plan[plan.index("BroadcastHashJoin") :]) == 0


def test_exported_files_are_read_back_without_directory_listing(spark, odd_dir):
    assert "listing" not in str(archive.export_text_files(spark, odd_dir).inputFiles())

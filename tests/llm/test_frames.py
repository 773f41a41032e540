from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat

from scanloom.llm import frames
from tests.support import get_executed_plan, collect_sorted_tuples


def test_materialized_table_is_broadcast_only_within_size_limit(
    spark, settings, monkeypatch
):
    table = frames.materialize_table(
        spark.range(100).withColumn("text", repeat(lit("x"), 1_000)), "test"
    )
    assert (table.count, table.size) == (100, 102_400)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_executed_plan(spark.range(9).join(table.lookup, "id"))
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 100_000)
        assert "Broadcast" not in get_executed_plan(
            spark.range(9).join(table.lookup, "id")
        )


def test_small_result_is_written_to_one_file_with_aqe_coalescing_disabled(
    spark, settings
):
    with settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "20",
        }
    ):
        counts_df = spark.range(1_000).groupBy((col("id") % 500).alias("key")).count()
        materialized_df, metrics = frames.materialize_with_metrics(
            counts_df, "test", number="row", rows=F.sum("count")
        )
    assert (
        len(materialized_df.inputFiles()),
        metrics,
        len(set(collect_sorted_tuples(materialized_df, "row"))),
    ) == (1, {"rows": 1_000}, 500)


def test_salted_aggregation_returns_hot_key_totals_for_each_salt(spark):
    skewed_df = spark.range(900).selectExpr("id", "if(id < 300, -1, id) AS key")
    salted_df = skewed_df.withColumn("salt", frames.compute_salt(skewed_df, "id"))
    totals_df = frames.aggregate_with_salt(
        salted_df, ["key"], size=(F.sum, lit(1)), last=(F.max, "id")
    )
    assert collect_sorted_tuples(
        totals_df.filter("key = -1"), "salt", "size", "last"
    ) == [(salt, 300, 299) for salt in range(8)]

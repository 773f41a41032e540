"""Connected components of a graph whose nodes are integers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from scanloom.llm.frames import MaterializedTable, materialize_table

EDGES_PER_TASK = 1 << 20


def local_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label nodes 0 to `num_nodes - 1` of an in-memory graph with the smallest node in their component."""
    labels = np.arange(num_nodes)
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars, linking each node to the smallest node in its local component."""
    if edge_arrays := [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        nodes, endpoints = np.unique(
            np.concatenate(edge_arrays, axis=1), return_inverse=True
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[
                    local_components(len(nodes), *endpoints.reshape(2, -1))
                ],
            }
        )


def _hook_to_min_neighbour(edges: DataFrame, has_changed: Column) -> MaterializedTable:
    """Keep each node's edge to its smallest neighbour, and reconnect its other smaller neighbours to that neighbour."""
    distinct_edges = edges.groupBy("high", "low").agg(F.max(has_changed).alias("moved"))
    min_neighbour = col("least")
    is_parent_edge = col("low") == min_neighbour
    hooked_edges = distinct_edges.withColumn(
        "least", F.min("low").over(Window.partitionBy("high"))
    ).select(
        when(is_parent_edge, col("high")).otherwise(col("low")).alias("high"),
        min_neighbour.alias("low"),
        is_parent_edge.alias("hooks"),
        (col("moved") | ~is_parent_edge).alias("moved"),
    )
    return materialize_table(hooked_edges, "components", moved=count_if("moved"))


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `node` and `component` (the component's smallest node) for every node with an edge to another node.

    `edges` must have two columns. It is split into partitions of about `edges_per_task` edges, each contracted locally.
    With multiple partitions, hooking and pointer jumping then shorten paths geometrically until the graph is a set of
    stars. Each iteration is materialized, and the root of a star is never used as a grouping key.
    """
    src_col, dst_col = edges.columns
    distinct_edges = materialize_table(
        edges.filter(col(src_col) != col(dst_col)).distinct(), "edges"
    )
    num_partitions = distinct_edges.count // edges_per_task + 1
    stars = distinct_edges.rows.repartition(num_partitions).mapInArrow(
        _contract_to_stars, "node bigint, component bigint"
    )
    if num_partitions == 1:
        return stars
    graph = _hook_to_min_neighbour(
        stars.toDF("high", "low").filter(col("high") != col("low")), lit(True)
    )
    while graph.totals["moved"]:
        parents = graph.lookup.filter("hooks").select(
            col("high").alias("low"), col("low").alias("above")
        )
        shortcut_edges = graph.rows.join(parents, "low", "left").withColumn(
            "low", coalesce("above", "low")
        )
        graph = _hook_to_min_neighbour(shortcut_edges, col("above").isNotNull())
    roots = graph.rows.select(col("low").alias("high"), "low").distinct()
    return graph.rows.select("high", "low").union(roots).toDF("node", "component")

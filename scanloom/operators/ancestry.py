"""Resolve each node's root by following parent links to any depth."""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from scanloom.scratch import materialize

# Pruning finished walks costs a second join, which is only worthwhile once they far outnumber the active ones.
MAX_WALKS_PER_OPEN = 4


def _materialize_walks(walks: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize the walks and return them with their total and active counts."""
    observation = Observation()
    counts = (count("*").alias("all"), count_if(~col("done")).alias("open"))
    materialized = materialize(walks.observe(observation, *counts), "ancestry")
    return materialized, observation.get["all"], observation.get["open"]


def _advance_walks(to_advance: DataFrame, walks: DataFrame) -> DataFrame:
    """Extend each walk in `to_advance` by the walk of its last node. Finished walks join to themselves, unchanged."""
    join_key = when(col("moving.done"), col("moving.id")).otherwise(
        col("moving.root_id")
    )
    depth = when(col("moving.done"), 0).otherwise(col("moving.depth")) + col(
        "onward.depth"
    )
    joined = to_advance.alias("moving").join(
        walks.alias("onward"), join_key == col("onward.id")
    )
    return joined.select(
        "moving.id",
        "onward.root_id",
        depth.alias("depth"),
        "onward.root_value",
        "onward.done",
        "moving.carried",
    )


def _walk(parents: DataFrame, root_value: str) -> DataFrame:
    """Return `id`, `root_id`, `depth` and `root_value` for the nodes that lead to a root.

    Uses pointer jumping: each iteration joins every active walk to the walk of its last node, doubling its length, so
    depth d takes log2(d) iterations. Once finished walks far outnumber active ones, they are pruned from the working
    set, except those an active walk references, which are marked `carried`. If an iteration finishes no walks, the
    rest are in cycles.
    """
    is_root = col("parent").isNull()
    is_done = col("done")
    is_carried = col("carried")
    initial_state = {
        "root_id": coalesce("parent", "id"),
        "depth": when(is_root, 0).otherwise(1).cast("bigint"),
        "root_value": when(is_root, col(root_value)),
        "done": is_root,
    }
    walks, total_count, active_count = _materialize_walks(
        parents.withColumns(initial_state).select(
            "id", *initial_state, lit(False).alias("carried")
        )
    )
    finished_walks, previous_active_count = [], None
    while 0 < active_count != previous_active_count:
        previous_active_count = active_count
        if total_count <= MAX_WALKS_PER_OPEN * active_count:
            advanced = _advance_walks(walks, walks)
        else:
            finished_walks.append(walks.filter(is_done & ~is_carried))
            referenced_ids = (
                walks.filter(~is_done).select(col("root_id").alias("id")).distinct()
            )
            referenced_walks = (
                walks.filter(is_done)
                .join(referenced_ids, "id", "semi")
                .withColumn("carried", lit(True))
            )
            advanced = _advance_walks(walks.filter(~is_done), walks).unionByName(
                referenced_walks
            )
        walks, total_count, active_count = _materialize_walks(advanced)
    finished_walks.append(walks.filter(is_done & ~is_carried))
    return reduce(DataFrame.unionByName, finished_walks).select(
        "id", "root_id", "depth", "root_value"
    )


def trace_roots(
    nodes: DataFrame, root_value: str, is_parent_column: str | None = None
) -> DataFrame:
    """Add `root_id`, `depth` and `root_value`, the root's value in the named column. Nodes leading to a cycle get nulls.

    `nodes` must have one row per `id`, and every non-null `parent` must be one of those ids. If a column is true for
    at least all parent nodes, pass its name as `is_parent_column` to skip the semi join that finds them.

    Only parent nodes are traversed, without their other columns. A final join then attaches each parent's result to
    its children. The parent key can be skewed; both sides of each join are materialized tables, so that adaptive query
    execution can split a skewed key across tasks or broadcast a small side.
    """
    nodes = materialize(nodes, "nodes")
    is_root = col("parent").isNull()
    if is_parent_column:
        parents = nodes.filter(col(is_parent_column))
    else:
        parents = nodes.join(
            nodes.select(col("parent").alias("id")).distinct(), "id", "semi"
        )
    parent_roots = _walk(parents, root_value)
    parent_lookup = parent_roots.select(
        col("id").alias("_above"),
        struct("root_id", "depth", "root_value").alias("_walk"),
    )
    root_columns = {
        "root_id": when(is_root, col("id")).otherwise(col("_walk.root_id")),
        "depth": when(is_root, 0).otherwise(col("_walk.depth") + 1).cast("int"),
        "root_value": when(is_root, col(root_value)).otherwise(col("_walk.root_value")),
    }
    joined = nodes.join(
        parent_lookup, coalesce("parent", "id") == col("_above"), "left"
    )
    return joined.withColumns(root_columns).drop("_above", "_walk")

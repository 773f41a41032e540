"""Link documents with similar word n-gram sets and cluster them by those links. There are no false negatives.

1. Identical sets are deduplicated into one node.
2. The nodes are partitioned into neighbourhoods that no link crosses. Bitmaps OR-combined over the whole corpus
   would saturate and prune nothing.
3. Each neighbourhood is split into tiles of bounded size. A task builds a signature tree for each of two tiles and
   traverses them together.
4. Each task emits one row per linked node rather than per pair, and connected components merge the tasks' clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from scanloom.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    from_binary_array,
    segment_sums,
    mix_hash64,
    split_batches,
    count_values,
)
from scanloom.llm.components import connected_components, local_components
from scanloom.llm.frames import (
    MaterializedTable,
    join_documents,
    materialize,
    compute_salt,
    aggregate_with_salt,
    materialize_table,
    materialize_with_metrics,
    text_key,
    select_texts,
)
from scanloom.llm.neighbourhoods import (
    LAYOUTS_TYPE,
    find_neighbourhoods,
    build_set_layouts,
)
from scanloom.llm.signature_tree import is_in_core, find_similar_pairs
from scanloom.llm.words import hash_ngrams, tokenize_lowercase

SIGNATURE_SCHEMA = f"doc_id bigint, text_key bigint, n_shingles bigint, digest_high bigint, digest_low bigint, layouts {LAYOUTS_TYPE}"
LINK_SCHEMA = "node bigint, anchor bigint, links bigint"
# Above this many tiles, it is cheaper to find a neighbourhood's largest cluster first.
HIGH_TILE_COUNT = 16


def build_shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text and the size of each set."""
    words = tokenize_lowercase(texts)
    shingles, counts = hash_ngrams(words.hashes(), words.borders, n)
    offsets = sizes_to_offsets(counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], segment_sums(is_first, offsets)


def _group_identical_sets(signatures: DataFrame) -> DataFrame:
    """Annotate each row with the `first` row and number of `copies` of its set. Empty sets are not grouped."""
    digest = when(col("n_shingles") > 0, col("digest_low")).otherwise(col("node"))
    rows = signatures.drop("layouts").withColumns(
        {"digest_low": digest, "salt": compute_salt(signatures, "node")}
    )
    keys = ["n_shingles", "digest_high", "digest_low"]
    sort_key = struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "node"
    )
    groups = aggregate_with_salt(
        rows, keys, first=(F.min, sort_key), copies=(F.sum, lit(1))
    ).filter(col("copies") > 1)
    group_cols = coalesce("first", sort_key).alias("first"), coalesce(
        "copies", lit(1)
    ).alias("copies")
    annotated = rows.join(groups, [*keys, "salt"], "left").select(
        "doc_id", "text_key", "node", "n_shingles", *group_cols
    )
    return materialize(annotated, "equal-sets")


def _compute_signatures(
    n: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles, sizes = build_shingle_sets(batch["text"], n)
        high, low = (
            segment_sums(hashes, sizes_to_offsets(sizes)).view(np.int64)
            for hashes in (shingles, mix_hash64(shingles))
        )
        layouts = build_set_layouts(shingles, sizes, threshold)
        columns = {
            "n_shingles": sizes,
            "digest_high": high,
            "digest_low": low,
            "layouts": layouts,
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text_key": batch["text_key"]} | columns
        )


def _compute_shingles(
    n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles, sizes = build_shingle_sets(batch["text"], n)
        with_sizes = batch.drop_columns("text").append_column(
            "n_shingles", pa.array(sizes)
        )
        yield with_sizes.append_column(
            "shingles", to_binary_array(shingles, sizes_to_offsets(sizes))
        )


def _link_tiles(threshold: Fraction, rows: pa.Table) -> pa.Table:
    """Return the `links` count and `anchor` (smallest node in its component) of each linked set in a tile pair."""
    nodes, copies, tile_ids = (
        rows[name].to_numpy() for name in ("node", "copies", "tile")
    )
    left = right = np.empty(0, np.int64)
    if (tile_ids.min(), tile_ids.max()) == (
        rows["low"][0].as_py(),
        rows["high"][0].as_py(),
    ):
        left, right = find_similar_pairs(
            *from_binary_array(rows["shingles"], np.uint64), tile_ids, threshold
        )
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, np.append(left, right), copies[np.append(right, left)])
    components = local_components(len(nodes), left, right)
    anchors = nodes.copy()
    is_linked = link_counts > 0
    np.minimum.at(anchors, components, nodes)
    return pa.table(
        {
            "node": nodes[is_linked],
            "anchor": anchors[components[is_linked]],
            "links": link_counts[is_linked],
        }
    )


def _compute_centre(sample: pa.Table) -> pa.Table:
    """Return a neighbourhood's centre: the shingles that occur in more than half of the sampled sets."""
    shingles, set_counts = count_values(
        from_binary_array(sample["shingles"], np.uint64)[0]
    )
    centre = shingles[2 * set_counts > sample.num_rows].tobytes()
    return pa.table({"neighbourhood": sample["neighbourhood"][:1], "centre": [centre]})


def _find_core_members(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "shingles"):
        neighbourhoods = batch["neighbourhood"].to_numpy()
        for neighbourhood in np.unique(neighbourhoods):
            members = batch.filter(neighbourhoods == neighbourhood)
            centre = np.frombuffer(members["centre"][0].as_py(), np.uint64)
            core_mask = is_in_core(
                *from_binary_array(members["shingles"], np.uint64), centre, threshold
            )
            yield members.select(["neighbourhood", "node", "copies"]).filter(core_mask)


def _total_tile_count() -> Column:
    return col("open_tiles") + col("settled_tiles")


@dataclass(frozen=True)
class _Tiling:
    threshold: Fraction
    tile_sets: int
    tile_shingles: int

    def count_tiles(self, sets: DataFrame) -> MaterializedTable:
        """Return tile counts for neighbourhoods that need more than one tile. `settled` sets are tiled separately."""

        def required_tiles(condition: Column) -> Column:
            num_sets = count_if(condition)
            num_shingles = F.sum(when(condition, col("n_shingles")).otherwise(0))
            return least(
                num_sets,
                ceil(
                    greatest(
                        num_sets / self.tile_sets, num_shingles / self.tile_shingles
                    )
                ),
            )

        counts = sets.groupBy("neighbourhood").agg(
            required_tiles(~col("settled")).alias("open_tiles"),
            required_tiles(col("settled")).alias("settled_tiles"),
        )
        multi_tile = counts.filter((col("open_tiles") > 1) | (col("settled_tiles") > 0))
        return materialize_table(multi_tile, "tiles", most=F.max("open_tiles"))

    def compare(
        self, sets: DataFrame, tile_counts: MaterializedTable, num_partners: Column
    ) -> DataFrame:
        """Compare each set with the first `num_partners` tiles, returning its `links` and `anchor` per tile pair."""
        tiled = sets.join(tile_counts.lookup, "neighbourhood", "left").fillna(
            {"open_tiles": 1, "settled_tiles": 0}
        )
        node_hash = xxhash64("node")
        tile = when(
            col("settled"), col("open_tiles") + pmod(node_hash, "settled_tiles")
        )
        tiled = tiled.withColumn("tile", tile.otherwise(pmod(node_hash, "open_tiles")))
        paired = tiled.withColumn(
            "partner",
            explode(when(num_partners > 0, sequence(lit(0), num_partners - 1))),
        )
        pair_cols = least("tile", "partner").alias("low"), greatest(
            "tile", "partner"
        ).alias("high")
        rows = paired.select(
            "neighbourhood", *pair_cols, "tile", "node", "copies", "shingles"
        )
        threshold = self.threshold
        tile_pairs = rows.groupBy("neighbourhood", "low", "high")
        return materialize(
            tile_pairs.applyInArrow(
                lambda pair: _link_tiles(threshold, pair), LINK_SCHEMA
            ),
            "links",
        )

    def link_cores(
        self, sets: DataFrame, tile_counts: MaterializedTable
    ) -> tuple[DataFrame, DataFrame]:
        """Return the link counts and members of each large neighbourhood's core, without enumerating pairs.

        The centre is estimated from one tile. Any centre gives the same result, but a good one gives a larger core.
        """
        oversized = sets.join(tile_counts.lookup, "neighbourhood").filter(
            col("open_tiles") > HIGH_TILE_COUNT
        )
        sample = oversized.filter(pmod(xxhash64("node"), "open_tiles") == 0).select(
            "neighbourhood", "shingles"
        )
        centres = sample.groupBy("neighbourhood").applyInArrow(
            _compute_centre, "neighbourhood bigint, centre binary"
        )
        cores = sets.join(
            materialize_table(centres, "centres").lookup, "neighbourhood"
        ).mapInArrow(
            partial(_find_core_members, self.threshold),
            "neighbourhood bigint, node bigint, copies bigint",
        )
        cores = materialize(
            cores.withColumn("salt", compute_salt(cores, "node")), "cores"
        )
        totals = aggregate_with_salt(
            cores, ["neighbourhood"], anchor=(F.min, "node"), size=(F.sum, "copies")
        )
        links = (col("size") - col("copies")).alias("links")
        return (
            cores.join(totals, ["neighbourhood", "salt"]).select(
                "node", "anchor", links
            ),
            cores,
        )

    def link_samples(
        self, sets: DataFrame, tile_counts: MaterializedTable
    ) -> tuple[DataFrame, DataFrame]:
        """Return each large neighbourhood's links to tile 0 (a random sample) and the largest component they form."""
        num_partners = (
            when(_total_tile_count() <= HIGH_TILE_COUNT, 0)
            .when(col("tile") == 0, _total_tile_count())
            .otherwise(1)
        )
        sample_links = self.compare(sets, tile_counts, num_partners)
        components = connected_components(sample_links.select("node", "anchor")).join(
            sets.select("node", "neighbourhood"), "node"
        )
        sizes = components.groupBy("neighbourhood", "component").count()
        largest_id = max_by("component", struct("count", "component")).alias(
            "component"
        )
        largest = materialize_table(
            sizes.groupBy("neighbourhood").agg(largest_id), "largest-groups"
        )
        return sample_links, components.join(largest.lookup, "component", "semi")

    def find_links(self, sets: DataFrame, count_links: bool) -> DataFrame:
        """Find links. In large neighbourhoods, a linear pass first marks as `settled` the sets that can skip each other.

        With `count_links`, those sets must all be guaranteed to link. Otherwise they only need to be in the same
        component. Only the remaining sets are then compared with the whole neighbourhood.
        """
        unsettled = sets.withColumn("settled", lit(False))
        tile_counts = self.count_tiles(unsettled)
        if tile_counts.totals["most"] <= HIGH_TILE_COUNT:
            return self.compare(unsettled, tile_counts, _total_tile_count())

        initial_links, settled = (
            self.link_cores if count_links else self.link_samples
        )(unsettled, tile_counts)
        settled = materialize_table(
            settled.select("node", lit(True).alias("settled")), "settled"
        )
        flagged = sets.join(settled.lookup, "node", "left").fillna({"settled": False})
        num_partners = when(col("settled"), col("open_tiles")).otherwise(
            _total_tile_count()
        )
        return initial_links.union(
            self.compare(flagged, self.count_tiles(flagged), num_partners)
        )


def jaccard_join(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    tile_sets: int = 512,
    tile_shingles: int = 1 << 19,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `n_links`, `kept` and `text_key` for every row.

    Each document is represented by its set of `n`-word shingles, split on ASCII whitespace with A to Z lowercased. Two
    documents are linked if their Jaccard similarity is at least `threshold`, computed in exact arithmetic over 64-bit
    shingle hashes. `component_id` is the smallest id in the connected component, and that row is `kept`. The tile sizes
    bound task memory and don't affect the result.

    In a large cluster of near-duplicates, links among documents close to the common text are counted in linear time,
    and each less similar document is compared with the whole cluster. With `count_links=False`, `n_links` is omitted,
    the clusters are the same, and the less similar documents also take roughly linear time.

    A text with fewer than `n` words is a single shingle. Texts that are null or have no words are never linked. Null
    ids sort last. Duplicate rows link to each other, and one of them is `kept`. Other columns are ignored.
    """
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError(
            f"Shingles need a word and a threshold above 0 and up to 1, not {n} and {threshold}"
        )
    texts = select_texts(docs)
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    signatures = texts.withColumn("text_key", text_key()).mapInArrow(
        partial(_compute_signatures, n, exact_threshold), SIGNATURE_SCHEMA
    )
    key_bytes = aggregate(
        "layouts",
        lit(0).cast("bigint"),
        lambda acc, layout: acc + octet_length(layout["keys"]),
    )
    signatures, metrics = materialize_with_metrics(
        signatures, "signatures", number="node", key_bytes=F.sum(key_bytes)
    )
    rows = _group_identical_sets(signatures)
    nodes = rows.filter(col("node") == col("first.node"))

    neighbourhoods = find_neighbourhoods(
        signatures, metrics["key_bytes"] // 8, nodes.select("node")
    )
    members = materialize_table(
        nodes.select("doc_id", "text_key", "node", "copies").join(
            neighbourhoods, "node"
        ),
        "neighbours",
    )
    member_texts = join_documents(texts, members.lookup, "inner").dropDuplicates(
        ["node"]
    )
    sets = member_texts.select("neighbourhood", "node", "copies", "text").mapInArrow(
        partial(_compute_shingles, n),
        "neighbourhood bigint, node bigint, copies bigint, n_shingles bigint, shingles binary",
    )
    links = _Tiling(exact_threshold, tile_sets, tile_shingles).find_links(
        materialize(sets, "shingle-sets"), count_links
    )

    linked = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(nodes.select("node", "first"), "node")
    )
    linked = linked.join(connected_components(links.select("node", "anchor")), "node")
    linked = materialize(
        linked.withColumn("salt", compute_salt(linked, "node")), "linked"
    )
    representatives = aggregate_with_salt(
        linked, ["component"], leader=(F.min, "first")
    )
    assignments = linked.join(representatives, ["component", "salt"]).select(
        col("node").alias("set"), "links", "leader"
    )

    representative = coalesce("leader", "first")
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    return rows.join(
        materialize_table(assignments, "groups").lookup,
        col("first.node") == col("set"),
        "left",
    ).select(
        "doc_id",
        "n_shingles",
        representative.doc_id.alias("component_id"),
        *([n_links.alias("n_links")] if count_links else []),
        (col("node") == representative.node).alias("kept"),
        "text_key",
    )

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from scanloom.llm import frames, neighbourhoods
from scanloom.llm.arrays import mix_hash64
from scanloom.llm.components import connected_components, local_components
from scanloom.llm.jaccard_join import jaccard_join
from scanloom.llm.neighbourhoods import build_set_layouts
from scanloom.llm.signature_tree import is_in_core, find_similar_pairs
from tests.llm.corpus import (
    create_documents_df,
    id_order,
    sort_rows,
    tokenize_lowercase,
    edge_case_rows,
    generate_text,
)
from tests.support import rows, collect_sorted_tuples

THRESHOLDS = [Fraction(3, 10), Fraction(4, 5), Fraction(9, 10), Fraction(1)]


def links(sets: list[set], threshold: Fraction) -> set[tuple[int, int]]:
    pairs = itertools.combinations(enumerate(sets), 2)
    return {
        (i, j)
        for (i, left), (j, right) in pairs
        if left and len(left & right) >= threshold * len(left | right)
    }


def groups(num_nodes: int, edges) -> list[set[int]]:
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        for node in (merged := components[src] | components[dst]):
            components[node] = merged
    return components


def brute_force_clusters(docs: list[tuple], n: int, threshold: Fraction) -> list[tuple]:
    tokenized_docs = [tokenize_lowercase(text) for _, text in docs]
    shingle_sets = [
        {tuple(tokens[i : i + n]) for i in range(max(1, len(tokens) - n + 1))} - {()}
        for tokens in tokenized_docs
    ]
    edges = links(shingle_sets, threshold)
    return [
        (
            doc_id,
            len(shingle_sets[node]),
            min((docs[member][0] for member in component), key=id_order),
            sum(node in edge for edge in edges),
        )
        for node, ((doc_id, _), component) in enumerate(
            zip(docs, groups(len(docs), edges))
        )
    ]


def generate_overlapping_sets() -> tuple[list[set], np.ndarray, np.ndarray]:
    """Generate integer ranges of every small size and many larger ones, so pairs fall on both sides of every bound."""
    rng = random.Random(4)
    sizes = [*range(1, 90), *(rng.randrange(60, 400) for _ in range(90))]
    sets = [
        set(range(start := rng.randrange(size // 8 + 1), start + size))
        for size in sizes
    ]
    tokens = [
        np.sort(mix_hash64(np.array(list(values), np.uint64) + np.uint64(1)))
        for values in sets
    ]
    return sets, np.concatenate(tokens), np.array(sizes)


def generate_near_duplicates(num_base_texts: int, num_copies: int) -> list[tuple]:
    rng, texts = random.Random(6), []
    for base_id in range(num_base_texts):
        for _ in range(num_copies):
            words = generate_text(base_id, 90 - 7 * base_id).split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = generate_text(
                    rng.randrange(10**6), 1
                )
            texts.append(" ".join(words + generate_text(99, 12).split()))
    return list(enumerate(rng.sample(texts, len(texts))))


@pytest.mark.parametrize("threshold", THRESHOLDS)
@pytest.mark.parametrize("side_count", [1, 2])
def test_similar_pairs_match_brute_force(threshold, side_count):
    sets, tokens, sizes = generate_overlapping_sets()
    sides = (np.arange(len(sets)) % 7 == 0) % side_count
    actual = sorted(
        tuple(sorted(pair))
        for pair in zip(*find_similar_pairs(tokens, sizes, sides, threshold))
    )
    assert actual == sorted(
        (i, j)
        for i, j in links(sets, threshold)
        if side_count == 1 or sides[i] != sides[j]
    )


@pytest.mark.parametrize("threshold", THRESHOLDS)
def test_core_sets_are_pairwise_similar_for_any_centre(threshold):
    sets, tokens, sizes = generate_overlapping_sets()
    similar_pairs = links(sets, threshold)
    for centre_index, centre in enumerate(np.split(tokens, np.cumsum(sizes))):
        core = np.flatnonzero(is_in_core(tokens, sizes, centre, threshold)).tolist()
        assert centre_index in core if len(centre) else not core
        assert similar_pairs.issuperset(itertools.combinations(core, 2))


@pytest.mark.parametrize("threshold", THRESHOLDS)
def test_similar_sets_share_minimum_number_of_keys(threshold):
    sets, tokens, sizes = generate_overlapping_sets()
    keys = [
        {
            layout["size_class"]: set(np.frombuffer(layout["keys"], np.uint64))
            for layout in layouts
        }
        for layouts in build_set_layouts(tokens, sizes, threshold).to_pylist()
    ]
    for i, j in links(sets, threshold):
        shared_counts = {
            size_class: len(class_keys & keys[j].get(size_class, set()))
            for size_class, class_keys in keys[i].items()
        }
        assert sets[i] == sets[j] or any(
            count >= 2**size_class // 4 + 2
            for size_class, count in shared_counts.items()
        )


@pytest.mark.parametrize("task_edges", [30, 1_000])
def test_connected_components_on_shuffled_path_and_star_graphs(spark, task_edges):
    nodes = random.Random(3).sample(range(120), 120)
    edges = [
        *itertools.pairwise(nodes[:60]),
        *((nodes[60], leaf) for leaf in nodes[61:100]),
        (nodes[110],) * 2,
    ]
    expected = groups(120, edges)
    assert local_components(120, *np.array(edges).T).tolist() == list(
        map(min, expected)
    )
    result_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), task_edges
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        (node, min(component))
        for node, component in enumerate(expected)
        if len(component) > 1
    )


def test_links_and_components_match_brute_force_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(neighbourhoods, "BUCKET_KEYS", 500)
    words = generate_text(70, 12).split()
    boundary_docs = [
        (800, " ".join(words)),
        (801, " ".join(words[:-1]).upper()),
        (802, " ".join(words[:-2])),
    ]
    docs = [*generate_near_duplicates(12, 14), *boundary_docs, *edge_case_rows()]
    expected = brute_force_clusters(docs, 3, Fraction(9, 10))
    assert [row[2] for row in expected if row[0] in (800, 801, 802)] == [800, 800, 802]
    result_df = jaccard_join(create_documents_df(spark, docs), 3, 0.9, tile_sets=4)
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_shingles", "component_id", "n_links"
    ) == sort_rows(expected)
    assert collect_sorted_tuples(result_df.filter("doc_id = 960"), "kept") == [
        (False,),
        (True,),
    ]


def test_large_components_match_brute_force_without_link_counts_or_broadcast(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    docs = generate_near_duplicates(2, 150)
    expected = [row[:3] for row in brute_force_clusters(docs, 5, Fraction(4, 5))]
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = jaccard_join(
            create_documents_df(spark, docs), count_links=False, tile_sets=5
        ).drop("text_key")
        assert collect_sorted_tuples(result_df) == sort_rows(
            (*row, row[0] == row[2]) for row in expected
        )


def test_links_in_and_around_dense_cores_match_brute_force(spark):
    docs = generate_near_duplicates(2, 150) + [
        (1000 + i, f"{generate_text(0, 90)} {generate_text(99, 12)} {i // 2}")
        for i in range(60)
    ]
    result_df = jaccard_join(create_documents_df(spark, docs), 3, 0.8, tile_sets=5)
    expected = brute_force_clusters(docs, 3, Fraction(4, 5))
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_shingles", "component_id", "n_links"
    ) == sort_rows(expected)


def test_counts_links_between_numbered_copies_without_tile_comparisons(
    spark, monkeypatch
):
    link_rows = []

    def materialize_spy(df, purpose):
        materialized_df = frames.materialize(df, purpose)
        link_rows.extend(rows(materialized_df) if purpose == "links" else [])
        return materialized_df

    monkeypatch.setattr("scanloom.llm.jaccard_join.materialize", materialize_spy)
    result_df = jaccard_join(
        create_documents_df(
            spark,
            [(doc_id, f"{generate_text(1, 40)} {doc_id}") for doc_id in range(500)],
        ),
        tile_sets=5,
    )
    assert collect_sorted_tuples(
        result_df.groupBy("component_id", "n_links").count()
    ) == [(0, 499, 500)]
    assert not link_rows


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert not rows(jaccard_join(create_documents_df(spark, [])))
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(create_documents_df(spark, []), threshold=0)

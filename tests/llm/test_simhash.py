"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison of fingerprints."""

import random
import re
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from metropanel.llm import queries
from metropanel.llm.components import connected_components, union_components
from metropanel.llm.simhash import (
    choose_anchors,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
    shard_fingerprints,
)
from tests.builders import make_df, sort_rows, largest_partition_share, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_extra_columns,
    make_documents,
    make_numbered_documents,
    get_executed_plan,
    make_prose,
)


def simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def partition(edges):
    components = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def expected_groups(rows):
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    group_by_fingerprint = {
        fingerprint: group
        for group in partition(near_pairs([v for _, v in doc_fingerprints], 3))
        for fingerprint in group
    }

    def get_min_doc_id(fingerprint):
        doc_ids = [
            doc_id
            for doc_id, other in doc_fingerprints
            if other in group_by_fingerprint.get(fingerprint, {fingerprint})
            and doc_id is not None
        ]
        return min(doc_ids, default=None)

    return sort_rows(
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    )


@pytest.mark.parametrize("distance", range(8))
def test_fingerprints_within_distance_always_share_an_anchor(distance):
    for differing_bytes in combinations(range(8), distance):
        assert any(
            set(anchor).isdisjoint(differing_bytes)
            for anchor in choose_anchors(distance)
        )


@pytest.mark.parametrize(
    ("distance", "block_size"), [(3, 2048), (3, 9), (3, 1), (1, 5), (6, 60), (6, 20)]
)
def test_edges_form_same_components_as_brute_force(distance, block_size):
    rng, fingerprints = random.Random(distance), set()
    for center in [0, -1, *(rng.getrandbits(64) for _ in range(6))]:
        for _ in range(50):
            flipped = center ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 2 * distance))
            )
            fingerprints.add((flipped + 2**63) % 2**64 - 2**63)
    edges = collect_sorted(
        find_near_duplicate_edges(
            make_df(
                "fingerprint long", [(fingerprint,) for fingerprint in fingerprints]
            ),
            distance,
            block_size,
        )
    )
    assert partition(edges) == partition(near_pairs(fingerprints, distance)) != set()


def test_dense_cluster_avoids_partition_skew_and_emits_few_edges(spark):
    edges_df = find_near_duplicate_edges(
        spark.range(2048).toDF("fingerprint"), block_size=256
    )
    assert largest_partition_share(edges_df) < 0.3
    assert edges_df.count() < len(near_pairs(range(2048), 3)) / 3


def test_splits_oversized_shards_without_losing_near_duplicate_pairs():
    # Flip the first and last bits of several bytes, including the sign bit.
    bits = [0, 7, 8, 15, 16, 23, 32, 39, 48, 55, 56, 63]
    rng = random.Random(1)
    fingerprints = {
        (sum(rng.getrandbits(1) << bit for bit in bits) + 2**63) % 2**64 - 2**63
        for _ in range(400)
    }
    sharded_df = shard_fingerprints(
        make_df("fingerprint long", [(fingerprint,) for fingerprint in fingerprints]),
        3,
        20,
    )
    shards = defaultdict(list)
    for *shard_key, fingerprint in collect_sorted(
        sharded_df, "depth", "anchor", "shard", "count", "fingerprint"
    ):
        shards[tuple(shard_key)].append(fingerprint)
    assert max(depth for depth, *_ in shards) > 1
    assert all(len(members) == count <= 20 for (*_, count), members in shards.items())
    colocated_pairs = {
        frozenset(pair)
        for members in shards.values()
        for pair in near_pairs(members, 3)
    }
    assert colocated_pairs == set(map(frozenset, near_pairs(fingerprints, 3)))


def test_edges_are_independent_of_input_order(spark):
    ascending_df, descending_df = (
        spark.range(*range_args).toDF("fingerprint")
        for range_args in ((0, 256), (255, -1, -1))
    )
    assert collect_sorted(
        find_near_duplicate_edges(ascending_df, block_size=100)
    ) == collect_sorted(find_near_duplicate_edges(descending_df, block_size=100))


@pytest.mark.parametrize("seed", range(5))
def test_batched_union_uses_smallest_node_as_root(seed):
    edges = np.random.default_rng(seed).integers(200, size=(160, 2))
    roots = np.arange(200)
    for batch in np.array_split(edges, 4):
        union_components(roots, *batch.T)
    expected_roots = {
        node: min(component)
        for component in partition(edges.tolist())
        for node in component
    }
    assert roots.tolist() == [expected_roots.get(node, node) for node in range(200)]


def test_contracts_chain_and_star_graphs_too_large_for_one_task(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    edges = [
        *pairwise(range(300)),
        *((-1, leaf) for leaf in range(1000, 2500)),
        (400, 400),
        (500, 501),
        (501, 500),
    ]
    node_labels = collect_sorted(
        connected_components(make_df("a long, b long", edges), links_at_once=100)
    )
    components = {
        frozenset(node for node, label in node_labels if label == component_id)
        for component_id in set(dict(node_labels).values())
    }
    assert components == partition(edges) and len(node_labels) == len(dict(node_labels))


def test_groups_match_brute_force_for_edge_cases_and_near_duplicates():
    long_text = make_prose(1, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper(),
        long_text + " changed",
        "one two",
        "One\ttwo ",
        "a b c d",
        make_prose(2),
    ]
    rows = [
        *enumerate(texts),
        (14, make_prose(2)),
        (None, make_prose(2)),
        (None, make_prose(3)),
        (3, make_prose(4)),
    ]
    actual = collect_sorted(
        find_near_duplicate_groups(with_extra_columns(make_documents(rows)))
    )
    assert actual == expected_groups(rows)
    assert [
        component for doc_id, _, component in actual if doc_id in (0, 1, 2, 8, 9, 10)
    ] == [0, 0, 0, 8, 8, 8]


def test_deduplication_keeps_one_row_per_group(large_data_plans):
    text_a = make_prose(1, 3000)
    text_b = make_prose(2)
    text_c = make_prose(3)
    rows = [
        (9, text_a),
        (4, text_a + " more"),
        (4, text_a + " more"),
        (None, text_a),
        (4, text_b),
        (7, ""),
        (6, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(make_documents([*rows, (None, text_c), (None, text_c)]))
    )
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sort_rows(
        [(4, text_a + " more"), (4, text_b), (6, None), (None, text_c)]
    )
    assert_extra_columns_preserved(deduplicated_df)
    assert get_executed_plan(deduplicated_df).count("Exchange") == 2


def test_empty_input_returns_no_rows():
    assert (
        collect_sorted(find_near_duplicate_groups(make_numbered_documents([])))
        == collect_sorted(drop_near_duplicates(make_numbered_documents([])))
        == []
    )


def test_query_matches_brute_force(spark, small_data):
    rows = collect_sorted(
        spark.read.parquet(f"{small_data}/documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted(
        queries.near_duplicates(spark, small_data)
    ) == expected_groups(rows)

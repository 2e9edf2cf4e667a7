"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from outlay.llm.near_duplicates import (
    ShardingConfig,
    agreement_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
    split_skewed_shards,
)
from outlay.llm.vantage_trees import VantageTree
from outlay.scale.scratch import materialize
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    find_connected_components,
    override_spark_conf,
    make_df_from_columns,
    collect_tuples,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def compute_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return to_signed_int64(
        sum(2**bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes))
    )


def find_near_duplicate_pairs(points):
    return [
        (left, right)
        for left, right in combinations(points, 2)
        if ((left ^ right) % 2**64).bit_count() <= 4
    ]


def flip_random_bits(point, num_bits, rng):
    return point ^ sum(2**bit for bit in rng.sample(range(64), num_bits))


@pytest.fixture(scope="module")
def points():
    """Generate random pairs at and just beyond the radius, a long chain, and a dense cluster with a third of all points."""
    rng = random.Random(1)
    random_points = [rng.getrandbits(64) for _ in range(300)]
    chain = [0]
    for _ in range(100):
        chain.append(flip_random_bits(chain[-1], 4, rng))
    cluster = [flip_random_bits(2**64 - 1, rng.randint(0, 3), rng) for _ in range(500)]
    neighbours = [
        flip_random_bits(point, rng.choice([4, 5]), rng) for point in random_points
    ]
    return sorted(map(to_signed_int64, {*random_points, *neighbours, *chain, *cluster}))


@pytest.mark.parametrize(
    "sharding",
    [
        ShardingConfig(1),
        ShardingConfig(),
        ShardingConfig(8, tree_points=150),
        ShardingConfig(2, tree_points=500, task_points=60),
    ],
)
def test_spanning_edges_preserve_connected_components(spark, points, sharding):
    edges = collect_tuples(
        find_spanning_edges(
            materialize(make_df_from_columns(spark, fingerprint=points)), 4, sharding
        )
    )
    pairs = find_near_duplicate_pairs(points)
    assert find_connected_components(set(edges)) == find_connected_components(pairs)
    assert len(set(edges)) < len(pairs) / 4


def test_splitting_skewed_shard_preserves_candidate_pairs(spark):
    sharded_df = spark.range(700).selectExpr(
        "7L AS shard", "id >= 600 AS visits", "id AS fingerprint"
    )
    tiled_rows = collect_tuples(split_skewed_shards(sharded_df, task_points=100))
    primary_tiles = {
        point: tile for tile, is_probe, point in tiled_rows if not is_probe
    }
    assignments = {(tile, point) for tile, _, point in tiled_rows}
    assert (
        primary_tiles.keys() == set(range(600))
        and max(Counter(primary_tiles.values()).values()) < 130
    )
    for left, right in combinations(range(700), 2):
        assert (
            left not in primary_tiles
            or (primary_tiles[left], right) in assignments
            or (primary_tiles.get(right), left) in assignments
        )


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(1).integers(0, 2**64, 8000, np.uint64)
    tree = VantageTree(points, leaf_points=32)
    assert all(
        np.array_equal(tree.leaves[leaf], indices)
        for leaf, indices in tree.route(points, 0)
    )
    assert (
        sum(
            len(tree.leaves[leaf]) * len(indices)
            for leaf, indices in tree.route(points, 4)
        )
        < len(points) ** 2 / 3
    )


@given(st.integers(0, 24), st.sets(st.integers(0, 63), max_size=4))
def test_fingerprints_within_radius_match_under_at_least_one_mask(
    min_bits, differing_bits
):
    masks = agreement_masks(min_bits, 4)
    assert all(min_bits <= mask.bit_count() and mask < 2**64 for mask in masks)
    assert any(not mask & sum(2**bit for bit in differing_bits) for mask in masks)


@pytest.mark.parametrize(
    "size", [{}, LARGE_DATA_SETTINGS], ids=["small", "as_if_large"]
)
def test_groups_match_brute_force_on_edge_case_rows(spark, size):
    text = generate_text(7, 1500)
    rows = [
        *make_edge_case_rows(),
        (303, text),
        (302, text.upper()),
        (301, f"{text} end"),
        (None, f"start\n{text}"),
    ]
    fingerprints = [compute_simhash(text) for _, text in rows]
    group_by_fingerprint = {
        member: group
        for group in find_connected_components(
            find_near_duplicate_pairs(fingerprints * 2)
        )
        for member in group
    }

    def get_min_doc_id(fingerprint):
        return min(
            {
                doc_id
                for (doc_id, _), candidate in zip(rows, fingerprints)
                if candidate in group_by_fingerprint[fingerprint]
            }
            - {None},
            default=None,
        )

    assert len(group_by_fingerprint[fingerprints[-1]]) > 1
    with override_spark_conf(spark, size):
        groups_df = find_near_duplicate_groups(make_documents_df(spark, rows))
        assert_same_rows(
            groups_df,
            [
                (doc_id, fingerprint, get_min_doc_id(fingerprint))
                for (doc_id, _), fingerprint in zip(rows, fingerprints)
            ],
        )


def test_keeps_exactly_one_document_per_group(spark):
    unique_rows = [
        (1, None),
        (3, generate_text(1, 900)),
        (5, generate_text(2, 50)),
        (5, generate_text(3, 50)),
        (None, generate_text(4, 50)),
    ]
    duplicate_rows = [
        (2, " "),
        (4, generate_text(1, 901)),
        (None, generate_text(1, 900)),
        unique_rows[2],
        unique_rows[2],
        unique_rows[4],
    ]
    assert_same_rows(
        drop_near_duplicates(make_documents_df(spark, duplicate_rows + unique_rows)),
        make_documents_df(spark, unique_rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()

"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random
import re

import pytest
import xxhash
from pyspark.sql.functions import col

from hushmark.llm import queries
from hushmark.llm.components import connected_components
from hushmark.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from hushmark.operators.frames import create_small_df
from hushmark.runtime import BROADCAST_SETTING
from tests.llm.support import (
    documents,
    generate_prose,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, cluster_like, read_stored_rows


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance=4):
    roots = {}
    for start in sorted(fingerprints):
        stack = [] if start in roots else [start]
        while stack:
            roots[node := stack.pop()] = start
            neighbors = (
                other
                for other in fingerprints
                if ((fingerprints[node] ^ fingerprints[other]) % 2**64).bit_count()
                <= max_distance
            )
            stack += [
                other
                for other in neighbors
                if other not in roots and other not in stack
            ]
    return roots


@pytest.fixture
def without_broadcasts(spark):
    session = cluster_like(spark)
    session.conf.set(BROADCAST_SETTING, "0")
    return session


def test_groups_match_pairwise_reference(spark, corpus):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_stored_rows(corpus, "documents")
    }
    roots = reference_connected_components(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root) for doc_id, root in roots.items()
    ]
    assert_same_rows(queries.near_duplicate_components(spark, corpus), expected)
    assert len(set(roots.values())) < len(roots)


@pytest.mark.parametrize(
    "settings", [SimHash(block_size=16), SimHash(max_distance=3, segment_bits=8)]
)
def test_grid_join_connects_all_matches_in_dense_cells_and_at_max_distance(
    spark, settings
):
    rng = random.Random(3)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [rng.getrandbits(64) for _ in range(150)]
    values = {
        *centres,
        *(flip_random_bits(centre, rng.choice([3, 4, 5])) for centre in centres),
    }
    values |= {
        flip_random_bits(flip_random_bits(centres[0], 1) ^ 31, 3) for _ in range(200)
    }
    signed_values = {value - 2**64 * (value >= 2**63) for value in values}
    fingerprints_df = create_small_df(
        spark, [(value,) for value in signed_values], "fingerprint BIGINT"
    )
    roots = dict(
        connected_components(link_fingerprints(fingerprints_df, settings)).collect()
    )
    assert {
        value: roots.get(value, value) for value in signed_values
    } == reference_connected_components(
        {value: value for value in signed_values}, settings.max_distance
    )


@pytest.mark.parametrize("n_points", [10, 10**8, 10**11])
def test_any_four_axes_are_excluded_by_at_least_one_grid_mask(n_points):
    rng = random.Random(n_points)
    grid_masks = SimHash().grids(n_points)
    for _ in range(2000):
        changed_bits = sum(3 << 2 * axis for axis in rng.sample(range(32), 4))
        assert any(not mask & changed_bits for mask in grid_masks)


def test_finds_components_of_chain_and_star_graphs_without_broadcast(
    without_broadcasts,
):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (7000, 7000),
        (100, 999),
    ]
    components_df = connected_components(
        create_small_df(without_broadcasts, edges, "a BIGINT, b BIGINT")
    )
    assert_same_rows(
        components_df,
        [
            *((node, -20) for node in chain),
            *((node, 100) for node in (999, *range(100, 400))),
        ],
    )


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(
    without_broadcasts,
):
    long_text = generate_prose(40_000, 1)
    text_a = generate_prose(50, 2)
    text_b = generate_prose(50, 3)
    text_c = generate_prose(50, 4)
    rows = [
        (5, long_text),
        (3, f"{long_text} extra"),
        (3, f"{long_text} extra"),
        (3, text_a),
        (None, long_text),
    ]
    rows += [
        (None, text_b),
        (None, text_b),
        (8, None),
        (9, " "),
        (7, text_c),
        (9, text_c.upper()),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(without_broadcasts, rows),
        "id",
        "fingerprint",
        "row",
        "leader",
        "key",
    )
    groups_df = find_near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert_same_rows(
        groups_df,
        zip((doc_id for doc_id, _ in rows), [3, 3, 3, 3, 3, None, None, 8, 8, 7, 7]),
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (3, f"{long_text} extra"),
        (3, text_a),
        (None, text_b),
        (8, None),
        (7, text_c),
    ]
    assert_same_rows(
        deduplicated_df.filter(col("fingerprint") == "mine").select("doc_id", "text"),
        expected,
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []

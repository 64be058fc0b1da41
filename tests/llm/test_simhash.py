import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from quotemill.graph.components import label_components
from quotemill.llm import queries
from quotemill.llm.golay import GolayKeys
from quotemill.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)
from tests.llm.corpus import collect_by_id, documents, edge_case_rows, make_prose
from tests.support import create_dataframe, settings


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    components = {node_id: {node_id} for node_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            fingerprints[left] ^ fingerprints[right]
        ).bit_count() <= max_distance and right not in components[left]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node_id: min(component) for node_id, component in components.items()}


def test_fingerprints_within_hamming_distance_three_share_a_key():
    bit_masks = [0, *(1 << bit for bit in range(64))]
    error_masks = {a ^ b ^ c for a, b, c in combinations([0, *bit_masks], 3)}
    error_masks = np.array(list(map(signed, error_masks)))
    golay = GolayKeys()
    for bits in (0, 2**64 - 1, *map(random.Random(1).getrandbits, [64] * 6)):
        base_keys, _ = golay.keys(np.array([signed(bits)]))
        neighbor_keys, neighbor_indices = golay.keys(error_masks ^ signed(bits))
        assert (
            len(np.unique(neighbor_indices[np.isin(neighbor_keys, base_keys)]))
            == len(error_masks)
            == 43_744
        )


def test_random_fingerprints_have_few_keys_and_rare_collisions():
    fingerprints = np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    keys, _ = GolayKeys().keys(fingerprints)
    assert len(keys) < 50 * len(fingerprints) and len(keys) - len(np.unique(keys)) < 50


def test_near_duplicate_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = collect_by_id(queries.read_documents(spark, data_dir))
    fingerprints = {doc_id: reference_simhash(row.text) for doc_id, row in docs.items()}
    components = reference_components(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    ]
    assert sorted(
        queries.near_duplicate_components(spark, data_dir).collect()
    ) == sorted(expected)


@pytest.mark.parametrize(("distance", "max_bucket"), [(3, 4096), (3, 2), (1, 4096)])
def test_components_of_clusters_and_chains_match_brute_force(
    spark, as_if_large, distance, max_bucket
):
    rng, fingerprints = random.Random(2), set()
    for _ in range(3):
        cluster_center = chain_node = rng.getrandbits(64)
        for _ in range(60):
            chain_node ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
            noise_mask = sum(
                1 << bit for bit in rng.sample(range(3, 64, 4), rng.randint(1, 5))
            )
            fingerprints |= {chain_node, cluster_center ^ noise_mask}
    nodes_df = create_dataframe(
        spark, "id bigint", [(signed(bits),) for bits in fingerprints]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        edges_df = fingerprint_links(nodes_df.toDF("fingerprint"), distance, max_bucket)
        actual = dict(label_components(edges_df, nodes_df).collect())
    assert actual == reference_components(
        {signed(bits): bits for bits in fingerprints}, distance
    )


def test_edge_case_fingerprints_match_reference_and_blank_texts_share_a_group(spark):
    result = near_duplicate_groups(documents(spark, edge_case_rows())).collect()
    expected = [signed(reference_simhash(text)) for _, text, *_ in edge_case_rows()]
    assert sorted(row.fingerprint for row in result) == sorted(expected)
    assert {
        (row.doc_id, row.component_id) for row in result if not row.fingerprint
    } == {(doc_id, 1) for doc_id in (1, 2, 3, None)}


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = make_prose(1, 300)
    rows = [
        (5, text + " More.", "aa", "web"),
        (None, text, "aa", "web"),
        (3, text.upper(), "aa", "web"),
        (3, text.upper(), "aa", "books"),
        (3, make_prose(2), "aa", "news"),
        (None, make_prose(3), "aa", "web"),
    ]
    deduplicated = (
        drop_near_duplicates(documents(spark, rows))
        .select("source", "doc_id")
        .collect()
    )
    assert sorted(deduplicated) == [("books", 3), ("news", 3), ("web", None)]

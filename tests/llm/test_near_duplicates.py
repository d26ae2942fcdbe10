"""Test SimHash fingerprints, Golay keys and near-duplicate groups against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from playweave.llm import jobs
from playweave.llm.components import connected_components
from playweave.llm.kernels.simhash import GolayKeys
from playweave.llm.near_duplicates import drop_near_duplicates, cluster_fingerprints
from playweave.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_corpus_dataset,
    generate_text,
    table,
    add_extra_columns,
)
from tests.support import configured, collect_tuples


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(
    fingerprints: dict[int, int], distance: int
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    ]
    return reference_connected_components(fingerprints, edges)


def signed(bits: int) -> int:
    return (bits ^ 2**63) - 2**63


@pytest.mark.parametrize("distance", range(5))
def test_fingerprints_within_distance_share_a_golay_key(distance):
    rng = random.Random(distance)
    bit_flips = [rng.sample(range(64), distance) for _ in range(20_000)]
    bit_flips += combinations(range(64), min(distance, 2))
    left = [rng.getrandbits(64) for _ in bit_flips]
    right = [
        bits ^ sum(1 << bit for bit in flips) for bits, flips in zip(left, bit_flips)
    ]

    def get_key_sets(fingerprints):
        flat_keys, counts = GolayKeys(distance).of(
            np.array([*map(signed, fingerprints)])
        )
        assert 3 <= counts.min() and counts.max() == 33
        return map(set, np.split(flat_keys, np.cumsum(counts)[:-1]))

    assert all(
        left_keys & right_keys
        for left_keys, right_keys in zip(get_key_sets(left), get_key_sets(right))
    )


def test_groups_match_brute_force_on_edge_case_and_edited_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 30) for seed in range(20)),
    ]
    texts += [
        f"{generate_text(1, 900)} {generate_text(seed, seed % 9)}" for seed in range(40)
    ]
    fingerprints = {i - 5: reference_simhash(text) for i, text in enumerate(texts)}
    dataset = create_corpus_dataset(tmp_path, documents=[*zip(fingerprints, texts)])
    groups = reference_duplicate_groups(fingerprints, 2)
    expected = [
        (doc_id, f"{bits:016x}", groups[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert (
        sorted(collect_tuples(jobs.simhash_groups(spark, dataset.folder))) == expected
    )
    assert len(set(groups.values())) < len(set(fingerprints.values()))


@pytest.mark.parametrize("distance, paired_size", [(1, 2), (2, 8), (2, 1000), (3, 100)])
def test_clustering_matches_brute_force_for_large_and_small_buckets(
    spark, distance, paired_size
):
    rng = random.Random(3)
    center = rng.getrandbits(64) | 2**63
    values = [
        center ^ sum(1 << 4 * bit for bit in rng.sample(range(16), 4))
        for _ in range(250)
    ]
    for _ in range(250):
        flips = rng.sample(range(64), rng.randint(0, 4))
        values.append(values[-1] ^ sum(1 << bit for bit in flips))
    fingerprints = dict(zip(rng.sample(range(10_000), len(values)), values))
    rows = [(doc_id, signed(bits)) for doc_id, bits in fingerprints.items()] + [
        (None, signed(center))
    ]
    fingerprints_df = table(spark, rows, "doc_id bigint, fingerprint bigint")
    clusters_df = cluster_fingerprints(fingerprints_df, distance, paired_size).select(
        "doc_id", "component_id"
    )
    assert dict(collect_tuples(clusters_df)) == reference_duplicate_groups(
        fingerprints, distance
    ) | {None: None}


def test_connected_components_handles_long_chains_and_hub_across_partitions(
    spark, large_data_paths
):
    nodes = random.Random(4).sample(range(-500, 500), 600)
    edges = [
        *zip(nodes[:150], nodes[1:150]),
        *((nodes[200], spoke) for spoke in nodes[200:400]),
    ]
    edges += [*zip(nodes[400::2], nodes[401::2])] * 2
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_tuples(
            connected_components(table(spark, edges, "a bigint, b bigint"))
        )
    expected = reference_connected_components(nodes, edges).items()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected if node != root
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    first_text = generate_text(1, 50)
    second_text = generate_text(2, 50)
    rows = [
        (3, first_text),
        (1, first_text.upper()),
        (1, first_text.upper()),
        (5, second_text),
        (None, second_text),
    ]
    rows += [(7, None), (8, ""), (8, "")]
    docs = add_extra_columns(
        table(spark, rows, DOCUMENTS.ddl), "fingerprint", "component_id", "row"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(collect_tuples(deduped_df.select("doc_id")), key=str) == [
        (1,),
        (5,),
        (7,),
        (None,),
    ]
    assert_extra_columns_preserved(deduped_df, "fingerprint", "component_id", "row")


def test_rows_with_same_id_are_deduplicated_by_text(spark):
    a, b, c = (generate_text(seed, 900) for seed in range(3))
    rows = [(0, a, "en"), (1, a, "en"), (1, b, "fr"), (1, b, "de")]
    rows += [(1, c, "en"), (1, f"{c} ba", "en")]
    deduped_rows = drop_near_duplicates(table(spark, rows, DOCUMENTS.ddl)).collect()
    actual = sorted((row.doc_id, row.text[:50], row.lang) for row in deduped_rows)
    assert actual == sorted([(0, a[:50], "en"), (1, b[:50], "de"), (1, c[:50], "en")])

"""Tests that PQ codes match Lloyd's algorithm and only reassigned subvectors are shuffled."""

import hashlib
import math
import random
from collections import Counter
from contextlib import ExitStack

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from playweave.llm import jobs
from playweave.llm.tables import EMBEDDINGS
from playweave.llm.vector_codes import PartitionedSubvectors, ProductCodebooks
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_corpus_dataset,
    table,
    add_extra_columns,
)
from tests.support import simulate_executor_loss, collect_tuples


def reference_pq_codes(
    rows: list[tuple],
    num_subspaces: int = 16,
    num_centroids: int = 64,
    iterations: int = 2,
) -> list:
    """Compute product quantization codes with Lloyd's algorithm per subspace on Python integers."""

    def find_nearest(subvector, codebook):
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, c)), i)
            for i, c in enumerate(codebook)
        )

    valid_rows = sorted(
        (key, [math.floor(256 * x) for x in vector], label)
        for key, vector, label in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    )
    subspace_dim = len(valid_rows[0][1]) // num_subspaces
    codebook_values = []
    nearest_by_subspace = []
    for start in range(0, num_subspaces * subspace_dim, subspace_dim):
        subvectors = [
            vector[start : start + subspace_dim] for _, vector, _ in valid_rows
        ]
        codebook = subvectors[:num_centroids]
        for _ in range(iterations):
            assignments = [
                find_nearest(subvector, codebook)[1] for subvector in subvectors
            ]
            for cluster in set(assignments):
                members = [
                    subvector
                    for subvector, assigned in zip(subvectors, assignments)
                    if assigned == cluster
                ]
                codebook[cluster] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        codebook_values += [str(x) for centroid in codebook for x in centroid]
        nearest_by_subspace.append(
            [find_nearest(subvector, codebook) for subvector in subvectors]
        )
    digest = hashlib.sha256(",".join(codebook_values).encode()).hexdigest()
    error_by_label = Counter()
    encoded = []
    for (key, _, label), *nearest in zip(valid_rows, *nearest_by_subspace):
        errors, indexes = zip(*nearest)
        error_by_label[label] += sum(errors)
        encoded.append((key, bytes(indexes).hex(), sum(errors), label))
    return sorted((*row, error_by_label[label], digest) for *row, label in encoded)


def generate_vectors(count: int, dim: int, spread: int = 300) -> list[tuple]:
    rng = random.Random(count)
    return [
        (
            key,
            [rng.randint(-spread, spread) / 512 for _ in range(dim)],
            rng.choice([1, None]),
        )
        for key in rng.sample(range(-count, count), count)
    ]


def test_sample_corpus_codes_match_reference(spark, corpus):
    expected = reference_pq_codes(
        corpus.rows("SELECT vec_id, embedding, label FROM embeddings")
    )
    assert sorted(collect_tuples(jobs.vector_codes(spark, corpus.folder))) == expected


@pytest.mark.parametrize("count, spread", [(5, 300), (150, 2), (80, 2**23)])
def test_handles_few_rows_ties_duplicates_large_values_and_invalid_vectors(
    spark, tmp_path, count, spread
):
    rows = generate_vectors(count, 32, spread)
    rows += [(1000 + key, rows[0][1], 2) for key in range(count // 2)] + [
        (2000, [2.0**18] * 32, 3)
    ]
    rows += [rows[-1], (-5000, None, 1)]
    rows += [
        (-4000, [invalid] + [0.0] * 31, 1) for invalid in (None, math.nan, -math.inf)
    ]
    data_dir = create_corpus_dataset(tmp_path, embeddings=rows).folder
    assert sorted(
        collect_tuples(jobs.vector_codes(spark, data_dir))
    ) == reference_pq_codes(rows)


def test_codes_match_reference_after_lineage_truncation(spark, output):
    rows = generate_vectors(200, 4)
    vectors_df = add_extra_columns(
        table(spark, rows, EMBEDDINGS.ddl), "code", "part", "salt", "vector"
    )
    codebooks = ProductCodebooks.fit(vectors_df, parts=2, entries=5, rounds=6).save(
        spark, output
    )
    encoded_df = codebooks.encode(vectors_df)
    actual = sorted(
        (row.vec_id, row.code.hex(), row.error) for row in encoded_df.collect()
    )
    assert actual == [row[:3] for row in reference_pq_codes(rows, 2, 5, 6)]
    assert_extra_columns_preserved(encoded_df, "part", "salt", "vector")


def test_recomputes_assignments_after_executor_loss_in_each_iteration(
    spark, monkeypatch
):
    def update_after_executor_loss(subvectors, codebooks):
        lost_cache_counts.append(simulate_executor_loss(spark))
        return original_updated(subvectors, codebooks)

    rows = generate_vectors(200, 4)
    lost_cache_counts = []
    original_updated = PartitionedSubvectors.updated
    monkeypatch.setattr(PartitionedSubvectors, "updated", update_after_executor_loss)
    codebooks = ProductCodebooks.fit(table(spark, rows, EMBEDDINGS.ddl), 2, 5, rounds=3)
    assert len(lost_cache_counts) == 3 and all(lost_cache_counts)
    assert codebooks.sha256 == reference_pq_codes(rows, 2, 5, 3)[0][-1]


def test_only_reassigned_subvectors_change_partition(spark):
    def collect_placements() -> dict[int, tuple]:
        members_df = subvectors.members.select(
            "part", "entry", "salt", spark_partition_id()
        )
        return {value: placement for (value,), *placement in members_df.collect()}

    vectors_df = spark.createDataFrame(
        [(x, [x]) for x in (0, 10, 11, 40, 41)], ["vec_id", "vector"]
    )
    initial_codebooks = ProductCodebooks(np.array([[[0], [10]]]))
    with ExitStack() as cache_stack:
        subvectors = PartitionedSubvectors(
            vectors_df, 5, initial_codebooks, cache_stack
        )
        before = collect_placements()
        subvectors.migrate(subvectors.updated(initial_codebooks))
        after = collect_placements()
        assert subvectors.updated(initial_codebooks).entries.ravel().tolist() == [7, 40]
    assert {value for value in after if after[value] != before[value]} == {10, 11}
    partition_by_key = {
        (cluster, salt): partition for cluster, salt, partition in after.values()
    }
    assert all(
        partition_by_key[cluster, salt] == partition
        for cluster, salt, partition in after.values()
    )


def test_pads_ragged_vectors_and_clamps_large_values(spark):
    rows = [
        (None, [0.5], None),
        (1, [], None),
        (2, [0.25, -0.5, 1.0], None),
        (3, [3e38], None),
    ]
    vectors_df = table(spark, rows, EMBEDDINGS.ddl)
    codebooks = ProductCodebooks.fit(vectors_df, parts=2)
    decoded = {
        row.vec_id: row
        for row in codebooks.decode(codebooks.encode(vectors_df)).collect()
    }
    assert [row.error for row in decoded.values()] == [0] * 4
    for key, vector, _ in rows[:3]:
        padded = vector + [0.0] * (4 - len(vector))
        assert decoded[key].embedding == pytest.approx(padded, abs=1 / 256)

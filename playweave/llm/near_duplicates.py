"""Near-duplicate detection with SimHash, using Golay-code fuzzy hashing for candidate generation."""

from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    min_by,
    split,
    struct,
    to_json,
    when,
)

from playweave.kernels.arrays import as_list_array
from playweave.llm.columns import per_text
from playweave.llm.components import connected_components
from playweave.llm.kernels.simhash import GolayKeys, fingerprint
from playweave.llm.tables import broadcast_if_small
from playweave.operators.joins import skew_join
from playweave.operators.ranking import add_row_index
from playweave.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_PAIRWISE_BUCKET_SIZE = 8


def add_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add or overwrite ``fingerprint``, the SimHash of the full text as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. Each shingle is hashed with XXH64 and
    weighted by its frequency; tied bits are 0. A text shorter than ``shingle_words`` is a single
    shingle, and a null text or one without words has fingerprint 0.
    """

    def compute_fingerprints(texts: list[str]) -> list[int]:
        return [(fingerprint(text, shingle_words) ^ 2**63) - 2**63 for text in texts]

    return docs.withColumn(
        "fingerprint", per_text(lambda: compute_fingerprints, "bigint")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``; see :func:`cluster_fingerprints`."""
    fingerprints = add_simhash(docs, shingle_words).select("doc_id", "fingerprint")
    return cluster_fingerprints(materialize(fingerprints), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows that share an id are each evaluated on their own text; if they are near-duplicates, one is
    chosen deterministically. Rows with a null id are always kept. Empty input gives empty output.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance).dropna(
        subset="doc_id"
    )
    is_canonical = col("component_id") == col("doc_id")
    by_id = groups.groupBy("doc_id").agg(
        F.max(is_canonical).alias("stays"), count("*").alias("rows")
    )
    duplicates = materialize(by_id.filter("NOT stays OR rows > 1"))
    excluded_ids = broadcast_if_small(duplicates.select("doc_id"))
    retained = docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
    if duplicates.filter("stays").isEmpty():
        return retained

    # Duplicate ids cannot identify a group, so recluster with a surrogate key per (id, fingerprint).
    repeated_ids = broadcast_if_small(duplicates.filter("stays").select("doc_id"))
    distinct_keys = groups.selectExpr("doc_id AS id", "fingerprint").distinct()
    indexed = add_row_index(distinct_keys, distinct_keys.columns, "doc_id")
    canonical = cluster_fingerprints(indexed, max_distance).filter(is_canonical)
    canonical_keys = indexed.join(canonical, "doc_id", "semi").selectExpr(
        "id AS doc_id", "fingerprint"
    )
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    repeated_rows = add_simhash(
        rows.join(repeated_ids, "doc_id", "left_semi"), shingle_words
    )
    deduped = repeated_rows.groupBy(canonical_keys.columns).agg(
        min_by("row", to_json("row")).alias("row")
    )
    return retained.unionByName(
        deduped.join(canonical_keys, canonical_keys.columns, "left_semi").select(
            "row.*"
        )
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_pairwise_size: int = MAX_PAIRWISE_BUCKET_SIZE,
) -> DataFrame:
    """Add ``component_id``: the smallest ``doc_id`` connected by Hamming distances <= ``max_distance``.

    ``fingerprints`` is read several times, so materialize it first. Every row is returned, including
    duplicates. Rows with a null id are not linked and get a null component. Identical fingerprints
    are collapsed into one node first, so exact duplicates add no search cost. ``max_pairwise_size``
    only selects how a bucket's edges are found and never affects the resulting clusters.
    """
    nodes = materialize(
        fingerprints.dropna(subset="doc_id")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
    )
    members = _get_bucket_members(nodes.drop("copies"), max_distance)
    is_large_bucket = col("size") > max_pairwise_size
    edges = _find_verified_pairs(members.filter(~is_large_bucket), max_distance).union(
        _link_via_midpoints(members.filter(is_large_bucket), max_distance)
    )
    clustered = nodes.join(connected_components(edges), "node", "left")
    roots = clustered.filter("copies > 1 OR root IS NOT NULL").select(
        "fingerprint", coalesce("root", "node").alias("root")
    )
    component_id = when(isnotnull("doc_id"), coalesce("root", "doc_id"))
    labelled = skew_join(
        fingerprints.select("doc_id", "fingerprint"), roots, "fingerprint"
    )
    return labelled.select("doc_id", "fingerprint", component_id.alias("component_id"))


def _get_bucket_members(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Bucket nodes by Golay ``key`` and add each bucket's ``size``, dropping singleton buckets."""
    hasher = GolayKeys(max_distance)

    @arrow_udf("array<bigint>")
    def compute_golay_keys(fingerprints: pa.Array) -> pa.Array:
        return as_list_array(*hasher.of(fingerprints.to_numpy()))

    keyed = nodes.withColumn("key", explode(compute_golay_keys("fingerprint")))
    bucket_sizes = keyed.groupBy("key").agg(count("*").alias("size")).filter("size > 1")
    return materialize(keyed.join(broadcast_if_small(bucket_sizes), "key"))


def _find_verified_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    left = members.select("key", "node", "fingerprint")
    pairs = left.join(left.toDF("key", "other", "other_fingerprint"), "key")
    hamming_distance = bit_count(
        col("fingerprint").bitwiseXOR(col("other_fingerprint"))
    )
    is_match = (col("other") < col("node")) & (hamming_distance <= max_distance)
    return pairs.filter(is_match).select("node", "other").distinct()


def _link_via_midpoints(members: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that give the exact components of large buckets, at a constant cost per member.

    Two fingerprints match if and only if some bit string is within half of ``max_distance`` of both.
    Nodes that share such a midpoint are linked to a single hub node instead of pairwise.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    masks = (
        (sum(1 << bit for bit in bits) ^ 2**63) - 2**63
        for num_bits in range(outer_radius + 1)
        for bits in combinations(range(64), num_bits)
    )
    flip_masks = split(lit(",".join(map(str, masks))), ",").cast("array<bigint>")
    midpoints = (
        members.select("node", "fingerprint")
        .distinct()
        .withColumn("flip", explode(flip_masks))
        .withColumn("midpoint", col("fingerprint").bitwiseXOR(col("flip")))
    )
    # Each midpoint has at most one fingerprint per flip mask, which bounds the collected lists.
    by_midpoint = midpoints.groupBy("midpoint").agg(
        F.min(when(bit_count("flip") <= inner_radius, col("node"))).alias("hub"),
        collect_list("node").alias("nodes"),
    )
    edges = by_midpoint.dropna().select(
        explode(array_remove("nodes", col("hub"))), "hub"
    )
    return edges.distinct()

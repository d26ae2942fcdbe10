"""A Merkle manifest: a root digest for a dataset, and a short inclusion proof for each row.

Each source has its own tree, so it can be verified or replaced independently, and a top-level tree
combines their roots. Each level is built by a self-join on computed sibling indices, after which
the first node of each sibling group emits the parent. A source's rows are never collected into one
group, so large sources cause no skew, and texts are hashed before any shuffle. Digests are SHA-256.
They are hashed and returned as lowercase hex, but stored and shuffled as 32 raw bytes.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    exists,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from playweave.functions.numbers import ColumnOrName, as_column
from playweave.operators.joins import skew_join, union_by_name
from playweave.operators.ranking import add_row_index
from playweave.session import run_concurrently
from playweave.sources import files
from playweave.sources.scratch import kept_until, materialize
from playweave.sources.storable import Persistable, write_tables

DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
PROOF_SCHEMA = "array<struct<before binary, after binary>>"
MANIFEST_TABLES = ("leaves", "branches", "sources")


def leaf_digest(fields: Sequence[str] = DEFAULT_FIELDS) -> Column:
    """Hash a row. Values are length-prefixed and nulls are ``-``, so the encoding is unambiguous."""
    values = (col(name).cast("string") for name in fields)
    prefixed = (concat(octet_length(value), lit(":"), value) for value in values)
    return sha2(concat(*(coalesce(value, lit("-")) for value in prefixed)), 256)


def compute_root_from_proof(digest: ColumnOrName, proof: ColumnOrName) -> Column:
    """Recompute the Merkle root by hashing the digest with its siblings at each proof step."""
    return aggregate(
        proof,
        as_column(digest),
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


@dataclass(frozen=True)
class Manifest(Persistable):
    """A dataset's Merkle ``root`` and the tables needed to build its inclusion proofs.

    ``leaves`` holds each row's digest and first proof step. ``branches`` holds the path from each
    leaf parent to its ``subroot``, and ``sources`` the path from each source's subroot to the root.
    """

    root: str | None
    fields: Sequence[str]
    arity: int
    leaves: DataFrame
    branches: DataFrame
    sources: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, fields: Sequence[str] = DEFAULT_FIELDS, arity: int = ARITY
    ) -> Self:
        """Hash the ``fields`` of every row, then hash groups of ``arity`` nodes up to a single root.

        Leaves within a ``source`` are sorted by ``doc_id`` (nulls first), then by digest. Sources are
        sorted bytewise (null first). An incomplete last group is hashed normally, but a single-node
        tree uses that node as its root. Duplicate rows get separate leaves, empty and null texts hash
        differently, and other columns are ignored. The root of an empty DataFrame is None.
        """
        if arity < 2:
            raise ValueError("a tree needs an arity of at least 2")
        return cls._crowned(fields, arity, *_build_source_trees(docs, fields, arity))

    def with_sources(self, docs: DataFrame, dropped: Sequence[str | None] = ()) -> Self:
        """Return a manifest with every source in ``docs`` added or replaced, including the null source.

        Other sources are retained unless listed in ``dropped``. Their rows are not needed, as only the
        new trees and the top-level tree are hashed. The result equals a :meth:`build` over all rows.
        """
        (max_tree_id,) = self.sources.agg(zeroifnull(F.max("tree"))).first()
        leaves, branches, subroots = _build_source_trees(
            docs, self.fields, self.arity, max_tree_id + 1
        )
        dropped_names = lit([*dropped]).cast("array<string>")
        is_dropped = exists(dropped_names, lambda name: name.eqNullSafe(col("source")))
        other_sources = _null_safe_anti_join(self.sources, subroots, "source").select(
            subroots.columns
        )
        retained = materialize(other_sources.filter(~is_dropped))

        def merge_trees(old: DataFrame, new: DataFrame) -> DataFrame:
            return union_by_name(
                [new, skew_join(old, retained.select("tree"), "tree", "left_semi")]
            )

        trees = merge_trees(self.leaves, leaves), merge_trees(self.branches, branches)
        return self._crowned(
            self.fields, self.arity, *trees, union_by_name([subroots, retained])
        )

    def changes_since(self, older: Self) -> DataFrame:
        """Return each changed ``doc_id`` and ``source``, with ``change`` 'added', 'removed' or 'altered'.

        Sources with an unchanged subroot are pruned before leaves are compared. A moved row is
        reported as removed from one source and added to another, and a new duplicate as added.
        """
        if (*self.fields, self.arity) != (*older.fields, older.arity):
            raise ValueError(
                "only manifests of the same fields and arity can be compared"
            )

        def get_changed_tree_leaves(
            manifest: Manifest, other: Manifest, sign: int
        ) -> DataFrame:
            trees = _null_safe_anti_join(
                manifest.sources, other.sources, "source", "subroot"
            ).select("tree")
            leaves = skew_join(manifest.leaves, materialize(trees), "tree", "left_semi")
            return leaves.withColumn("gain", lit(sign))

        deltas = union_by_name(
            [
                get_changed_tree_leaves(self, older, 1),
                get_changed_tree_leaves(older, self, -1),
            ]
        )
        net_deltas = deltas.groupBy("doc_id", "source", "leaf").agg(
            F.sum("gain").alias("gain")
        )
        change_type = when(F.min("gain") > 0, "added").when(
            F.max("gain") < 0, "removed"
        )
        changed = net_deltas.filter("gain != 0").groupBy("doc_id", "source")
        return changed.agg(change_type.otherwise("altered").alias("change"))

    def write(self, spark: SparkSession, folder: str) -> None:
        write_tables(
            spark, folder, **{name: getattr(self, name) for name in MANIFEST_TABLES}
        )
        metadata = {"root": self.root, "fields": self.fields, "arity": self.arity}
        files.write_json(spark, f"{folder}/root.json", metadata)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        tables = {
            name: spark.read.parquet(f"{folder}/{name}") for name in MANIFEST_TABLES
        }
        return cls(**files.read_json(spark, f"{folder}/root.json"), **tables)

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``.

        A proof lists the siblings ``before`` and ``after`` each node on the path from leaf to root.
        """
        return self._with_proofs(self.leaves)

    def verify(self, replica: DataFrame) -> DataFrame:
        """Return :meth:`proofs` plus the ``folded_root`` recomputed from ``replica`` and ``verified``.

        Rows are matched by a null-safe join on ``doc_id``. For duplicate ids, an unchanged row is
        preferred, then the row with the smallest digest. A missing row has a null ``folded_root``.
        """
        join_key = struct("doc_id").alias("same_id")
        digests = materialize(
            replica.select(join_key, _leaf_bytes(self.fields).alias("leaf"))
        )
        min_digest = F.min("leaf").alias("first")
        max_digest = F.max("leaf").alias("last")
        by_id = materialize(digests.groupBy("same_id").agg(min_digest, max_digest))
        conflicts = skew_join(
            digests, by_id.filter("first < last"), "same_id", "left_semi"
        )
        candidates = materialize(
            conflicts.selectExpr("leaf", "leaf AS unchanged").distinct()
        )
        matched = skew_join(self.leaves.select("*", join_key), candidates, "leaf")
        selected_digest = coalesce("unchanged", "first")
        received = skew_join(matched, by_id, "same_id").withColumn(
            "received", selected_digest
        )
        computed_root = compute_root_from_proof(_to_hex("received"), "proof").alias(
            "folded_root"
        )
        is_verified = col("folded_root").eqNullSafe(col("root"))
        return self._with_proofs(received, computed_root).withColumn(
            "verified", is_verified
        )

    def unlisted(self, replica: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of added or altered rows in ``replica``."""
        digests = materialize(
            replica.select("doc_id", _leaf_bytes(self.fields).alias("leaf"))
        )
        known_digests = self.leaves.select("leaf").distinct()
        unmatched = skew_join(digests, known_digests, "leaf", "left_anti")
        return unmatched.select("doc_id", _to_hex("leaf").alias("leaf"))

    @classmethod
    def _crowned(
        cls,
        fields: Sequence[str],
        arity: int,
        leaves: DataFrame,
        branches: DataFrame,
        subroots: DataFrame,
    ) -> Self:
        """Build the top-level tree over the per-source subroots and return the manifest."""
        with ExitStack() as stack:
            with kept_until(stack):
                source_roots = subroots.selectExpr(
                    "tree AS own", "source", "subroot AS digest"
                )
                tree_columns = {
                    "tree": lit(0).cast("long"),
                    "width": lit(source_roots.count()),
                }
                nodes = add_row_index(source_roots, ["source"], "index").withColumns(
                    tree_columns
                )
                top_tree = _MerkleForest(nodes, arity)
            sources = _extend_proofs(top_tree.levels[0], top_tree.paths()).selectExpr(
                "own AS tree", "source", "digest AS subroot", "proof AS to_root"
            )
            (root,) = top_tree.tops.agg(F.max(_to_hex("digest"))).first()
            return cls(root, fields, arity, leaves, branches, materialize(sources))

    def _with_proofs(self, leaves: DataFrame, *extra_columns: Column) -> DataFrame:
        root = lit(self.root).cast("string").alias("root")
        subroot_proofs = _extend_proofs(leaves, self.branches)
        proofs = skew_join(
            subroot_proofs, self.sources.drop("source"), "tree", costly=True
        )
        hex_proof = transform(
            concat("proof", "to_root"),
            lambda step: struct(
                *(_to_hex(step[side]).alias(side) for side in ("before", "after"))
            ),
        )
        hex_columns = {
            "leaf": _to_hex("leaf"),
            "subroot": _to_hex("subroot"),
            "proof": hex_proof,
        }
        proofs = proofs.withColumns(hex_columns)
        return proofs.select(
            "doc_id", "source", "leaf", "subroot", root, "proof", *extra_columns
        )


def build_verification_report(docs: DataFrame, replica: DataFrame) -> DataFrame:
    """Verify ``replica`` against the manifest of ``docs``, reporting each proof as its SHA-256."""
    siblings = transform("proof", lambda step: concat(step["before"], step["after"]))
    proof_digest = sha2(array_join(siblings, ""), 256).alias("proof_sha256")
    results = Manifest.build(docs).verify(replica)
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


class _MerkleForest:
    """Merkle trees built from nodes with ``tree``, ``index``, ``width`` and ``digest`` columns.

    ``levels`` holds each level's nodes with their ``parent`` and the proof ``step`` to it. Completed
    trees are excluded from later levels; ``tops`` holds each root and its last level (``height``).
    """

    def __init__(self, nodes: DataFrame, arity: int):
        self.levels, roots = [], []
        max_width = nodes.agg(F.max("width")).first()[0] or 1
        while not roots or max_width > arity ** len(roots):
            level = materialize(_join_siblings(nodes, arity))
            parents = level.filter(col("index") % arity == 0).select(
                "tree",
                col("parent").alias("index"),
                expr(f"(width + {arity - 1}) DIV {arity}").alias("width"),
                aggregate("step", col("digest"), _leaf_digest_bytes).alias("digest"),
            )
            height = lit(len(roots)).alias("height")
            roots.append(parents.filter("width = 1").select("tree", height, "digest"))
            self.levels.append(level)
            nodes = parents.filter("width > 1")
        self.tops = union_by_name(roots)

    def paths(self) -> DataFrame:
        """Return the ``proof`` from each leaf ``parent`` to its tree's root, built top-down."""
        roots = self.tops.selectExpr("height", "tree", "0L AS parent")
        roots = roots.withColumn("proof", _empty_proof())
        *lower_roots, paths = (
            roots.filter(col("height") == height).drop("height")
            for height in range(len(self.levels))
        )
        for level, level_roots in zip(self.levels[:0:-1], lower_roots[::-1]):
            extended = _extend_proofs(level, paths).withColumn("parent", col("index"))
            paths = extended.select(level_roots.columns).union(level_roots)
        return paths


def _build_source_trees(
    docs: DataFrame, fields: Sequence[str], arity: int, first_tree_id: int = 0
) -> list[DataFrame]:
    """Build one tree per source and return the materialized leaves, branches and subroots."""
    with ExitStack() as stack:
        with kept_until(stack):
            nodes = _build_leaves_by_source(docs, fields).withColumn(
                "tree", col("tree") + first_tree_id
            )
            forest = _MerkleForest(nodes, arity)
        leaves = forest.levels[0].withColumnRenamed("digest", "leaf")
        source_roots = leaves.filter("index = 0").join(forest.tops, "tree")
        subroots = source_roots.selectExpr("tree", "source", "digest AS subroot")
        tables = leaves.drop("index", "width"), forest.paths(), subroots
        return run_concurrently(
            docs.sparkSession, *(partial(materialize, df) for df in tables)
        )


def _null_safe_anti_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right``, treating null keys as equal."""
    join_key = struct(*keys).alias("key")
    return (
        left.select("*", join_key)
        .join(right.select(join_key), "key", "left_anti")
        .drop("key")
    )


def _build_leaves_by_source(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Index all leaves with one global sort. A source's first row index is its tree id."""
    hashed = docs.select("source", "doc_id", _leaf_bytes(fields).alias("digest"))
    # A unique tiebreaker lets the sort spread duplicate rows across partitions; their order is irrelevant.
    hashed = materialize(hashed.withColumn("serial", monotonically_increasing_id()))
    indexed = add_row_index(hashed, hashed.columns, "place").withColumn(
        "key", struct("source")
    )
    trees = indexed.groupBy("key").agg(
        F.min("place").alias("tree"), count("*").alias("width")
    )
    joined = skew_join(indexed, materialize(trees), "key")
    return joined.selectExpr(
        "doc_id", "source", "tree", "place - tree AS index", "width", "digest"
    )


def _join_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Join each node to its siblings, with one self-join per cyclic shift within the sibling group.

    Digests are re-keyed to the index of the node that needs them, so all joins share one shuffle of
    the nodes. Both sides scale with the data and have unique keys, so a sort-merge join is forced.
    """
    index = col("index")
    slot = col("index") % arity
    joined, before, after = nodes, [], []
    for shift in range(1, arity):
        sibling_index = (
            index.bitwiseXOR(1)
            if arity == 2
            else index - slot + pmod(slot - shift, arity)
        )
        sibling_col = f"sibling_{shift}"
        siblings = nodes.select(
            "tree", sibling_index.alias("index"), col("digest").alias(sibling_col)
        )
        joined = joined.join(siblings.hint("merge"), ["tree", "index"], "left")
        before.append(when(slot + shift >= arity, col(sibling_col)))
        after.append(when(slot + shift < arity, col(sibling_col)))
    step_fields = _concat_digests(before).alias("before"), _concat_digests(after).alias(
        "after"
    )
    step = when(col("width") > 1, array(struct(*step_fields))).otherwise(_empty_proof())
    return joined.select(
        *nodes.columns, expr(f"index DIV {arity} AS parent"), step.alias("step")
    )


def _extend_proofs(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Add each node's ``proof`` by prepending its own step to its parent's proof."""
    joined = nodes.join(paths.hint("merge"), ["tree", "parent"])
    return joined.withColumn("proof", concat("step", "proof"))


def _leaf_bytes(fields: Sequence[str]) -> Column:
    return unhex(leaf_digest(fields))


def _leaf_digest_bytes(node: Column, step: Column) -> Column:
    return unhex(sha2(_to_hex(concat(step["before"], node, step["after"])), 256))


def _concat_digests(digests: Sequence[Column]) -> Column:
    return concat(*(coalesce(digest, lit(b"")) for digest in digests))


def _to_hex(digests: ColumnOrName) -> Column:
    return lower(F.hex(digests))


def _empty_proof() -> Column:
    return array().cast(PROOF_SCHEMA)

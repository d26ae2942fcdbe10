"""Vector search over a catalog of any size, routing each query only to its candidate blocks."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    first,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from playweave.kernels.arrays import as_matrix
from playweave.kernels.routing import BlockRouter
from playweave.kernels.scoring import build_item_block, pack_ranked_matches
from playweave.operators.joins import skew_join, union_by_name
from playweave.operators.search.blocks import SMALLEST_IDS_BLOCK, Blocks, build_blocks
from playweave.operators.search.catalog import CatalogSize, VectorCatalog
from playweave.session import QUERIES_PER_TASK, compute_partitions, run_concurrently
from playweave.sources.scratch import materialize

# Cell size as a multiple of sqrt(item count), chosen to balance routing and scoring cost.
# Approximate search probes a fixed number of cells, so it benefits from smaller ones.
CELL_ITEMS_PER_ROOT = 4
APPROXIMATE_CELL_ITEMS_PER_ROOT = 2
# Block bounds prune poorly above this dimension, so exact search uses a few large cells instead.
MAX_NARROW_WIDTH = 12
WIDE_CELL_ITEMS = 50_000
# Large cells are expensive to replicate, so once all cores are busy, each replica gets more queries.
WIDE_LANE_GROWTH = 5
WAVE_GROWTH = 4
CALIBRATION_QUERIES = 1000


class PartitionedCatalog(VectorCatalog):
    """Branch-and-bound search implemented as a few equi-joins between queries and blocks.

    Each query first probes its most promising block. The k-th score found there is a lower bound
    for its final results, so it then probes only blocks whose bounds allow a better match.
    High-dimensional queries probe those blocks in rounds of increasing size, most promising first.
    The threshold rises after each round, so the many later probes are pruned or return few rows.
    This search is exact. With ``recall``, a single round probes as many blocks as are needed to
    reach that recall on a sample of the queries; a query with fewer than k results so far always
    falls back to exact search.

    Each result list is shuffled as one row. Its ``entries`` hold the negated score (``loss``), the
    ``item_id`` and the source ``block``, so lists can be merged by sorting the array.
    """

    def __init__(
        self,
        items: DataFrame,
        cosine: bool,
        size: CatalogSize,
        recall: float | None,
        blocks: Blocks | None = None,
    ):
        super().__init__(items, cosine, size)
        self.recall = recall
        whole_cells = recall is None and size.width > MAX_NARROW_WIDTH
        self.blocks = blocks or build_blocks(
            items, cosine, size, self._cell_items(), whole_cells
        )
        self._routes = self.spark.sparkContext.broadcast(
            (self.blocks.bands, self.blocks.outlines, cosine)
        )

    def _cell_items(self) -> int:
        sqrt_items = math.isqrt(self.size.items)
        if self.recall is not None:
            return APPROXIMATE_CELL_ITEMS_PER_ROOT * sqrt_items
        is_high_dim = self.size.width > MAX_NARROW_WIDTH
        return max(
            CELL_ITEMS_PER_ROOT * sqrt_items, WIDE_CELL_ITEMS if is_high_dim else 0
        )

    def _search(self, queries_df: DataFrame, exclude: DataFrame | None) -> DataFrame:
        queries_df, excluded = run_concurrently(
            self.spark,
            lambda: materialize(self._with_home_block(queries_df)),
            lambda: None if exclude is None else materialize(self._by_block(exclude)),
        )
        matches_df = materialize(self._visit(queries_df, excluded))
        limit = None
        if self.recall is not None:
            limit = self._visits_for_recall(queries_df, matches_df, excluded)
        elif self.size.width > MAX_NARROW_WIDTH:
            round_size = WAVE_GROWTH
            while round_size * WAVE_GROWTH <= self.blocks.outlines.num_rows:
                merged_df, queries_df = self._advance(
                    queries_df, matches_df, excluded, round_size
                )
                matches_df = materialize(merged_df)
                round_size = round_size * WAVE_GROWTH
        merged_df, _ = self._advance(queries_df, matches_df, excluded, limit)
        return merged_df.select("query_id", posexplode("entries")).selectExpr(
            "query_id", "pos + 1 AS rank", "col.item_id", "0D - col.loss AS score"
        )

    def _advance(
        self,
        queries_df: DataFrame,
        matches_df: DataFrame,
        excluded: DataFrame | None,
        limit: int | None,
    ) -> tuple[DataFrame, DataFrame]:
        """Run one round; return the merged results and the queries with their probed ``rivals``."""
        pending_df = materialize(self._with_rival_blocks(queries_df, matches_df, limit))
        # The smallest-ids block duplicates items from other blocks, so discard its matches for
        # queries that are still pending.
        is_zero_query = col("entries")[0]["block"] == SMALLEST_IDS_BLOCK
        completed_df = matches_df.filter(is_zero_query).join(
            pending_df, "query_id", "left_anti"
        )
        probes_df = pending_df.withColumn("block", explode("rivals")).drop("rivals")
        combined_df = union_by_name(
            [
                completed_df,
                matches_df.filter(~is_zero_query),
                self._visit(probes_df, excluded),
            ]
        )
        top_entries = F.slice(
            sort_array(flatten(collect_list("entries"))), 1, col("depth")
        )
        repartitioned_df = combined_df.repartition(
            compute_partitions(self.spark), "query_id"
        )
        return (
            repartitioned_df.groupBy("query_id", "depth").agg(
                top_entries.alias("entries")
            ),
            pending_df,
        )

    def _visits_for_recall(
        self, queries_df: DataFrame, matches_df: DataFrame, excluded: DataFrame | None
    ) -> int:
        """Estimate from a query sample how many extra blocks to probe for the target recall."""
        sample_df = materialize(
            queries_df.orderBy(xxhash64("query_id")).limit(CALIBRATION_QUERIES)
        )

        def filter_to_sample(df: DataFrame) -> DataFrame:
            join_key = df.columns[0]
            return df.join(broadcast(sample_df.select(join_key)), join_key, "left_semi")

        excluded = None if excluded is None else filter_to_sample(excluded)
        exact_df, routed_df = self._advance(
            sample_df, filter_to_sample(matches_df), excluded, limit=None
        )
        probes_df = routed_df.select(
            "query_id", posexplode("rivals").alias("turn", "block")
        )
        required_probes = percentile_approx(zeroifnull(col("turn") + 1), self.recall)
        entries_df = exact_df.select("query_id", inline("entries"))
        return (
            entries_df.join(probes_df, ["query_id", "block"], "left")
            .agg(required_probes)
            .first()[0]
            or 0
        )

    def _with_home_block(self, queries_df: DataFrame) -> DataFrame:
        broadcast_routes = self._routes

        @arrow_udf("bigint")
        def find_initial_block(vectors: pa.Array) -> pa.Array:
            return BlockRouter(*broadcast_routes.value).home_blocks(as_matrix(vectors))

        is_zero_query = (array_min("vector") == 0) & (array_max("vector") == 0)
        initial_block = when(is_zero_query, SMALLEST_IDS_BLOCK).otherwise(
            find_initial_block("vector")
        )
        repartitioned_df = queries_df.repartition(
            compute_partitions(self.spark), "query_id"
        )
        return repartitioned_df.withColumn("block", initial_block).withColumn(
            "visited", array("block")
        )

    def _with_rival_blocks(
        self, queries_df: DataFrame, matches_df: DataFrame, limit: int | None
    ) -> DataFrame:
        """Return pending queries with their candidate blocks (``rivals``) and updated ``floor``."""
        broadcast_routes = self._routes

        @arrow_udf("array<bigint>")
        def find_candidate_blocks(queries: pa.Array) -> pa.Array:
            return BlockRouter(*broadcast_routes.value).rival_blocks(
                pa.Table.from_struct_array(queries), limit
            )

        last_entry = element_at("entries", -1)
        last_entries_df = matches_df.filter("size(entries) = depth").select(
            "query_id",
            last_entry["item_id"].alias("last_id"),
            (-last_entry["loss"]).alias("last_score"),
            last_entry["block"].alias("last_block"),
        )
        is_complete = col("last_block").eqNullSafe(SMALLEST_IDS_BLOCK)
        candidate_blocks = find_candidate_blocks(
            struct("vector", "visited", "floor", "last_id")
        )
        return (
            queries_df.join(last_entries_df, "query_id", "left")
            .filter(~is_complete)
            .withColumn("floor", greatest("floor", "last_score"))
            .withColumn("rivals", candidate_blocks)
            .withColumn("visited", concat("visited", "rivals"))
            .drop("last_id", "last_score", "last_block")
        )

    def _by_block(self, exclude: DataFrame) -> DataFrame:
        """Group exclusions by query and block. Block size bounds each set, even for heavy users."""
        item_blocks_df = self.blocks.items.select("item_id", "block")
        return self._gathered(
            skew_join(exclude, item_blocks_df, "item_id", "inner"), "block"
        )

    def _lanes(self, probe_count: Column, share: Column | float = 1.0) -> Column:
        """Return a block's replica count, given its probe count and ``share`` of the round."""
        num_tasks = probe_count / QUERIES_PER_TASK.of(self.spark)
        if self._cell_items() < WIDE_CELL_ITEMS:
            return ceil(num_tasks)
        num_cores = lit(self.spark.sparkContext.defaultParallelism)
        parallel_tasks = least(num_tasks, floor(num_cores * share))
        return ceil(greatest(parallel_tasks, num_tasks / WIDE_LANE_GROWTH))

    def _lanes_per_block(self, probes_df: DataFrame) -> DataFrame:
        """Return each probed block's replica count (``lanes``) and offset (``first_lane``)."""
        probe_count = col("count")
        num_lanes = self._lanes(
            probe_count, probe_count / F.sum(probe_count).over(Window.partitionBy())
        ).alias("lanes")
        first_lane = F.sum("lanes").over(Window.orderBy("block")) - col("lanes")
        probe_counts_df = probes_df.groupBy("block").count()
        return probe_counts_df.select("block", num_lanes).withColumn(
            "first_lane", first_lane
        )

    def _visit(self, probes_df: DataFrame, excluded: DataFrame | None) -> DataFrame:
        """Return each query's top matches in its ``block``, omitting probes with no matches.

        Hot blocks are replicated across salt buckets (lanes) to keep each group bounded. Lanes are
        numbered across all blocks and assigned to partitions round-robin.
        """
        block_lanes_df = broadcast(self._lanes_per_block(probes_df))

        def salt_queries(df: DataFrame) -> DataFrame:
            return partition_by_lane(df, pmod(xxhash64("query_id"), "lanes"))

        def partition_by_lane(df: DataFrame, salt: Column) -> DataFrame:
            salted_df = df.join(block_lanes_df, "block").withColumn("copy", salt)
            with_lane_df = salted_df.select(
                *df.columns, expr("int(first_lane + copy) AS lane")
            )
            return with_lane_df.repartitionById(compute_partitions(self.spark), "lane")

        salted_queries_df = self._visitors(
            probes_df.drop("visited"), excluded, salt_queries
        )
        replicated_items_df = partition_by_lane(
            self.blocks.items, explode(sequence(lit(0), col("lanes") - 1))
        )
        cosine = self.cosine

        def score_lane(queries: pa.Table, items: pa.Table) -> pa.Table:
            matches = build_item_block(items, cosine).best_matches(
                queries, carry=("depth", "block")
            )
            return pack_ranked_matches(matches)

        key_type = probes_df.schema["query_id"].dataType.simpleString()
        entry_type = f"struct<loss double, item_id {self.id_type}, block bigint>"
        schema = f"query_id {key_type}, depth int, entries array<{entry_type}>"
        cogrouped = salted_queries_df.groupBy("lane").cogroup(
            replicated_items_df.groupBy("lane")
        )
        return cogrouped.applyInArrow(score_lane, schema)

    def _visitors(
        self,
        probes_df: DataFrame,
        excluded: DataFrame | None,
        salt_queries: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Partition the probes by lane and attach their exclusions.

        A join would shuffle every copy of a high-dimensional vector a second time, so those probes
        are unioned with their exclusions and matched up by a window within each lane.
        """
        if (
            excluded is None
            or "owner" in excluded.columns
            or self.size.width <= MAX_NARROW_WIDTH
        ):
            return salt_queries(self._with_exclusions(probes_df, excluded, "block"))
        probe_exclusions_df = probes_df.select("query_id", "block").join(
            excluded, ["query_id", "block"]
        )
        query_exclusions = first("excluded", ignorenulls=True).over(
            Window.partitionBy("lane", "query_id")
        )
        salted_df = salt_queries(union_by_name([probes_df, probe_exclusions_df]))
        return salted_df.withColumn("excluded", query_exclusions).filter(
            isnotnull("depth")
        )

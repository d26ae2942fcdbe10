"""Base class for searchable vector catalogs, independent of their physical layout."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat_ws,
    greatest,
    least,
    lit,
    octet_length,
    raise_error,
    struct,
    when,
)

from playweave.kernels.scoring import NO_FLOOR
from playweave.operators.joins import skew_join
from playweave.session import QUERIES_PER_TASK

BYTES_PER_ELEMENT = 8


@dataclass(frozen=True)
class CatalogSize:
    items: int
    width: int
    bytes: int

    @classmethod
    def measure(cls, items: DataFrame) -> "CatalogSize":
        width = F.size("vector")
        metadata = concat_ws("", *[name for name in items.columns if name != "vector"])
        row_bytes = BYTES_PER_ELEMENT * width + octet_length(metadata)
        count, min_width, max_width, total_bytes = items.agg(
            F.count("*"), F.min(width), F.max(width), F.sum(row_bytes)
        ).first()
        if min_width != max_width:
            raise ValueError(
                f"item vectors differ in width, from {min_width} to {max_width}"
            )
        return cls(count, max_width or 0, total_bytes or 0)


class VectorCatalog(ABC):
    """Searchable item vectors. Scores are rounded to nine decimals; ties go to the smaller id."""

    def __init__(self, items: DataFrame, cosine: bool, size: CatalogSize):
        self.items = items
        self.cosine = cosine
        self.size = size
        self.spark = items.sparkSession
        self.id_type = items.schema["item_id"].dataType.simpleString()

    def top_matches(
        self,
        queries_df: DataFrame,
        key: str,
        n: int,
        exclude: DataFrame | None = None,
        floor: float = NO_FLOOR,
    ) -> DataFrame:
        """Return the top ``n`` items for each row of ``queries_df`` (``key``, ``vector``).

        Pairs in ``exclude`` (``key``, ``item_id``) are removed before the limit is applied, so a
        query gets fewer results only if the catalog is exhausted or the remaining items score below
        ``floor``. Optional ``depth`` and ``floor`` columns tighten the limit and minimum score per
        query. The output columns are ``key``, ``rank``, ``item_id`` and ``score``.

        Queries with ``owner`` and ``as_of`` columns use point-in-time exclusions shared per owner.
        ``exclude`` then has one row per ``owner`` and ``item_id``, effective from its ``since``.
        """
        if n < 1:
            raise ValueError(f"a list needs at least one entry, not {n}")
        if self.size.items == 0:
            return self.spark.createDataFrame([], self._match_schema(queries_df, key))

        width_error = raise_error(
            f"query vectors must have the items' width, {self.size.width}"
        )
        vector = when(F.size("vector") == self.size.width, col("vector")).otherwise(
            width_error
        )
        depth = least("depth", lit(n)) if "depth" in queries_df.columns else lit(n)
        query_floor = col("floor") if "floor" in queries_df.columns else lit(None)
        as_of_cols = ["owner", "as_of"] if "as_of" in queries_df.columns else []
        queries_df = queries_df.select(
            col(key).alias("query_id"),
            vector.alias("vector"),
            depth.cast("int").alias("depth"),
            greatest(query_floor, lit(float(floor))).alias("floor"),
            *(["group"] if "group" in self.items.columns else []),
            *as_of_cols,
        )
        if exclude is not None:
            exclusion_cols = (
                ["owner", "since"] if as_of_cols else [col(key).alias("query_id")]
            )
            exclude = exclude.select(*exclusion_cols, "item_id")
        return self._search(queries_df, exclude).withColumnRenamed("query_id", key)

    def neighbours(
        self, n: int, floor: float = NO_FLOOR, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the ``n`` nearest neighbours of every item, or of the items listed in ``only``.

        An item is never its own neighbour. An optional ``depth`` column in ``only`` lowers the
        limit per item. The output columns are ``item_id``, ``rank``, ``similar_id`` and ``score``.
        """
        seeds_df = self.items
        if only is not None:
            depth = F.max("depth" if "depth" in only.columns else lit(n)).alias("depth")
            seeds_df = seeds_df.join(only.groupBy("item_id").agg(depth), "item_id")
        seeds_df = seeds_df.withColumn("seed_id", col("item_id"))
        matches_df = self.top_matches(
            seeds_df, "seed_id", n, exclude=seeds_df, floor=floor
        )
        return matches_df.toDF("item_id", "rank", "similar_id", "score")

    @abstractmethod
    def _search(self, queries_df: DataFrame, exclude: DataFrame | None) -> DataFrame:
        """Run the search for queries that already have the columns the scoring kernel expects."""

    def _match_schema(self, queries_df: DataFrame, key: str = "query_id") -> str:
        key_type = queries_df.schema[key].dataType.simpleString()
        return f"{key} {key_type}, rank int, item_id {self.id_type}, score double"

    def _gathered(self, exclude: DataFrame, *extra_keys: str) -> DataFrame:
        """Aggregate exclusions into one array per query or owner, whose id is the first column."""
        if "since" in exclude.columns:
            timestamped_items = collect_list(struct("item_id", "since"))
            return exclude.groupBy("owner", *extra_keys).agg(
                timestamped_items.alias("excluded")
            )
        return exclude.groupBy("query_id", *extra_keys).agg(
            collect_set("item_id").alias("excluded")
        )

    def _with_exclusions(
        self, queries_df: DataFrame, excluded: DataFrame | None, *extra_keys: str
    ) -> DataFrame:
        if excluded is None:
            return queries_df.withColumn(
                "excluded", lit(None).cast(f"array<{self.id_type}>")
            )
        if "owner" not in excluded.columns:
            return queries_df.join(excluded, ["query_id", *extra_keys], "left")
        join_keys = ["owner", *extra_keys]
        joined_df = skew_join(
            queries_df, excluded, join_keys, costly=True, lane_rows=QUERIES_PER_TASK
        )
        active_exclusions = F.filter(
            "excluded", lambda exclusion: exclusion["since"] <= col("as_of")
        )
        return joined_df.withColumn("excluded", active_exclusions["item_id"])

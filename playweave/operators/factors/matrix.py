"""The ALS training matrix: confidence values keyed by dense user and item indices."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
)

from playweave.operators.joins import skew_join
from playweave.operators.ranking import add_row_index
from playweave.session import run_concurrently
from playweave.sources.scratch import materialize


@dataclass(frozen=True)
class MatrixAxis:
    """The user or item axis. ``ids`` has each id's ``idx``, ``pairs`` and ``positive_pairs``."""

    ids: DataFrame
    size: int
    positive_pairs: int
    most_partners: int

    @classmethod
    def of(cls, pairs: DataFrame, id_col: str) -> Self:
        """Index the ids in sorted order, so that the indices are deterministic."""
        pair_counts = pairs.groupBy(id_col).agg(
            count("*").alias("pairs"),
            count_if(col("confidence") > 0).alias("positive_pairs"),
        )
        ids = add_row_index(pair_counts, [id_col], "idx")
        stats = ids.agg(
            count("*"), F.sum("positive_pairs"), F.max("positive_pairs")
        ).first()
        return cls(ids, *(value or 0 for value in stats))

    def with_vectors(self, factors: DataFrame, width: int) -> DataFrame:
        """Join the learned vectors. Ids without positive pairs get zeros, which is optimal."""
        zero_vector = array_repeat(lit(0.0).cast("float"), width)
        joined = self.ids.join(factors, "idx", "left")
        return joined.withColumn("vector", coalesce("vector", zero_vector))


@dataclass(frozen=True)
class RatingMatrix:
    """All ``pairs`` keyed by id, and the positive ones keyed by index in ``ratings``.

    ``ratings`` has ``user``, ``item`` and ``rating``, plus the positive pair counts ``user_pairs``
    and ``item_pairs``. ``fits_at_once`` is the number of concurrent fits sharing the cores.
    If ``seats`` is set, each ``idx`` encodes its assigned block as ``index * seats + block``.
    """

    pairs: DataFrame
    users: MatrixAxis
    items: MatrixAxis
    ratings: DataFrame
    fits_at_once: int = 1
    seats: int | None = None

    @classmethod
    def of(cls, interactions: DataFrame) -> Self:
        pairs = interactions.select("user_id", "item_id", "confidence")
        users, items = run_concurrently(
            pairs.sparkSession,
            lambda: MatrixAxis.of(pairs, "user_id"),
            lambda: MatrixAxis.of(pairs, "item_id"),
        )
        return cls.between(pairs, users, items)

    @classmethod
    def between(cls, pairs: DataFrame, users: MatrixAxis, items: MatrixAxis) -> Self:
        user_indices = users.ids.selectExpr(
            "user_id", "idx AS user", "positive_pairs AS user_pairs"
        )
        item_indices = items.ids.selectExpr(
            "item_id", "idx AS item", "positive_pairs AS item_pairs"
        )
        with_item_idx = skew_join(
            pairs.filter("confidence > 0"), item_indices, "item_id", "inner"
        )
        ratings = skew_join(
            with_item_idx, user_indices, "user_id", "inner", costly=True
        )
        rating = col("confidence").cast("float").alias("rating")
        ratings = ratings.select("user", "item", rating, "user_pairs", "item_pairs")
        return cls(pairs, users, items, ratings)

    def unseated(self, factors: DataFrame) -> DataFrame:
        """Strip any encoded block from ``idx``, restoring the original dense index."""
        return (
            factors.withColumn("idx", expr(f"idx DIV {self.seats}"))
            if self.seats
            else factors
        )

    def by_id(
        self, user_factors: DataFrame, item_factors: DataFrame, width: int
    ) -> list[DataFrame]:
        """Materialize the learned user and item vectors with their original ids."""
        return run_concurrently(
            self.ratings.sparkSession,
            lambda: materialize(self.users.with_vectors(user_factors, width)),
            lambda: materialize(self.items.with_vectors(item_factors, width)),
        )

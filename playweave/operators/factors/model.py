"""Training, persistence and recommendation for the ALS factor model."""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when, zeroifnull

from playweave.functions.vectors import dot
from playweave.operators.factors.grid import (
    FactorBlockGrid,
    compute_gram_matrix,
    estimate_peak_shuffle_bytes,
)
from playweave.operators.factors.matrix import RatingMatrix
from playweave.operators.factors.settings import TRACK_SETTINGS, FactorSettings
from playweave.operators.factors.tiles import score_pairs
from playweave.operators.factors.training import train_factors
from playweave.operators.joins import skew_join, union_by_name, with_totals
from playweave.operators.plays import of_users
from playweave.operators.search import (
    Blocks,
    PartitionedCatalog,
    VectorCatalog,
    open_catalog,
)
from playweave.session import CONCURRENT_FIT_BYTES, run_concurrently
from playweave.sources import files
from playweave.sources.scratch import kept_until, materialize
from playweave.sources.storable import Persistable, write_tables

DOT_INDEX, COSINE_INDEX = "index", "cosine_index"


@dataclass(frozen=True)
class FactorModel(Persistable):
    """Latent factors whose dot product predicts a user's preference for an item.

    ``users`` and ``items`` hold each id with its matrix index ``idx``, its ``pairs`` and
    ``positive_pairs`` counts, and its ``vector``. ``pairs`` holds the training confidences. Setting
    ``recall`` enables approximate search; see :func:`open_catalog`. The search ``indexes`` are then
    saved but ``recall`` is not, so a loaded model uses exact search until it is set again.
    """

    settings: FactorSettings
    users: DataFrame
    items: DataFrame
    pairs: DataFrame
    recall: float | None = None
    indexes: dict[str, Blocks] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, interactions: DataFrame, settings: FactorSettings = TRACK_SETTINGS
    ) -> Self:
        """Train on ``confidence``. Materialize ``interactions`` first, as it is read repeatedly."""
        return cls.fit_stages(interactions, settings, [settings.iterations])[0]

    def refit(self, interactions: DataFrame, iterations: int) -> Self:
        """Warm-start from the current factors and train further on updated interactions."""
        return self._learn(
            RatingMatrix.of(interactions), self.settings, [iterations], self.users
        )[0]

    @classmethod
    def fit_grid(
        cls,
        grid: FactorBlockGrid,
        settings: FactorSettings,
        initial_model: Self | None = None,
    ) -> Self:
        """Train on a prebuilt block grid, warm-starting from ``initial_model`` if given."""
        initial_users = initial_model.users if initial_model else None
        return cls._learn(
            grid.matrix, settings, [settings.iterations], initial_users, grid
        )[0]

    @classmethod
    def fit_stages(
        cls,
        interactions: DataFrame,
        settings: FactorSettings,
        iteration_counts: Sequence[int],
    ) -> list[Self]:
        """Train once and return a model snapshot at each of ``iteration_counts``."""
        return cls._learn(RatingMatrix.of(interactions), settings, iteration_counts)

    @classmethod
    def fit_each(
        cls,
        interactions: DataFrame,
        trials: Sequence[FactorSettings],
        concurrent_calls: int = 1,
    ) -> list[Self]:
        """Fit one model per trial, reusing a single rating matrix.

        Small fits run concurrently. Large fits saturate the cores on their own and run sequentially
        to limit disk usage. With ``concurrent_calls`` > 1, each uses fewer cores and shuffles less.
        """
        spark, matrix = interactions.sparkSession, RatingMatrix.of(interactions)
        matrix = replace(
            matrix, ratings=materialize(matrix.ratings), fits_at_once=concurrent_calls
        )
        fit_jobs = [
            partial(cls._learn, matrix, trial, [trial.iterations]) for trial in trials
        ]
        if sum(
            estimate_peak_shuffle_bytes(matrix, trial.factors) for trial in trials
        ) > CONCURRENT_FIT_BYTES.of(spark):
            return [model for fit_job in fit_jobs for model in fit_job()]
        return [model for (model,) in run_concurrently(spark, *fit_jobs)]

    @classmethod
    def _learn(
        cls,
        matrix: RatingMatrix,
        settings: FactorSettings,
        iteration_counts: Sequence[int],
        initial_users: DataFrame | None = None,
        grid: FactorBlockGrid | None = None,
    ) -> list[Self]:
        with ExitStack() as exit_stack:
            with kept_until(exit_stack):
                snapshots = train_factors(
                    matrix, settings, iteration_counts, initial_users, grid
                )
            factor_tables = [
                matrix.by_id(*factors, settings.factors) for factors in snapshots
            ]
        return [
            cls(replace(settings, iterations=iterations), users, items, matrix.pairs)
            for iterations, (users, items) in zip(iteration_counts, factor_tables)
        ]

    def solve_users(self, interactions: DataFrame) -> DataFrame:
        """Solve for the vector of each user in ``interactions``, holding item factors fixed.

        Runs one exact least-squares solve per user, new or existing, over all their interactions.
        Unknown items are ignored, and a user with no positive pairs gets a zero vector.
        """
        items = self.items.select("item_id", "vector")
        masked_confidence = when(isnotnull("idx"), col("confidence")).otherwise(0.0)
        with ExitStack() as exit_stack:
            with kept_until(exit_stack):
                with_item_idx = skew_join(
                    interactions, self.items.select("item_id", "idx"), "item_id"
                )
                matrix = RatingMatrix.of(
                    materialize(
                        with_item_idx.withColumn("confidence", masked_confidence)
                    )
                )
            item_factors = matrix.items.ids.filter("positive_pairs > 0").join(
                items, "item_id"
            )
            user_factors = FactorBlockGrid(
                matrix, self.settings, exit_stack
            ).solve_against(item_factors, "item", self._gram)
            return materialize(
                matrix.users.with_vectors(user_factors, self.settings.factors).drop(
                    "idx"
                )
            )

    @cached_property
    def _gram(self) -> np.ndarray:
        return compute_gram_matrix(self.items, self.settings.factors)

    def write(self, spark: SparkSession, path: str) -> None:
        write_tables(spark, path, users=self.users, items=self.items, pairs=self.pairs)
        files.write_json(spark, f"{path}/settings.json", asdict(self.settings))
        indexes = self.indexes
        if self.recall is not None:
            dot_catalog, cosine_catalog = run_concurrently(
                spark, lambda: self.catalog, lambda: self.directions
            )
            if isinstance(dot_catalog, PartitionedCatalog):
                indexes = {
                    DOT_INDEX: dot_catalog.blocks,
                    COSINE_INDEX: cosine_catalog.blocks,
                }
        for name, index in indexes.items():
            index.write(spark, f"{path}/{name}")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        settings = FactorSettings(**files.read_json(spark, f"{path}/settings.json"))
        tables = (
            spark.read.parquet(f"{path}/{name}") for name in ("users", "items", "pairs")
        )
        index_names = {DOT_INDEX, COSINE_INDEX}.intersection(
            files.list_names(spark, path)
        )
        indexes = {name: Blocks.read(spark, f"{path}/{name}") for name in index_names}
        return cls(settings, *tables, indexes=indexes)

    @cached_property
    def catalog(self) -> VectorCatalog:
        """The item catalog for dot product search, built on first access."""
        return self._open(DOT_INDEX, cosine=False)

    @cached_property
    def directions(self) -> VectorCatalog:
        """The item catalog for cosine similarity search, built on first access."""
        return self._open(COSINE_INDEX, cosine=True)

    def _open(self, index_name: str, cosine: bool) -> VectorCatalog:
        blocks = None if self.recall is None else self.indexes.get(index_name)
        return open_catalog(self.items, cosine, recall=self.recall, blocks=blocks)

    def recommend(
        self, n: int, users: DataFrame | None = None, heard: DataFrame | None = None
    ) -> DataFrame:
        """Return the top ``n`` unplayed items per trained user, limited to ``users`` if given.

        ``heard`` holds the user-item pairs to exclude and defaults to the training pairs.
        """
        queries = self.users.select("user_id", "vector")
        heard = self.pairs if heard is None else heard
        if users is not None:
            queries = queries.join(users, "user_id")
            heard = of_users(heard, users)
        return self.catalog.top_matches(queries, "user_id", n, exclude=heard)

    def favourites(self, n: int, users: DataFrame) -> DataFrame:
        """Like :meth:`recommend`, but keep played items and flag them in a ``heard`` column."""
        recommendations = self.catalog.top_matches(
            self.users.join(users, "user_id"), "user_id", n
        )
        with_confidence = recommendations.join(
            of_users(self.pairs, users), ["user_id", "item_id"], "left"
        )
        return with_confidence.select(
            *recommendations.columns, isnotnull("confidence").alias("heard")
        )

    def similar_items(self, n: int, only: DataFrame | None = None) -> DataFrame:
        """Return each item's ``n`` nearest neighbours by cosine similarity."""
        return self.directions.neighbours(n, only=only)

    def score(self, pairs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the predicted score to ``pairs``; it is null if the user or item is unknown.

        Materialize ``pairs`` first, as it is read repeatedly.
        """
        return score_pairs(
            pairs, self.users, self.items, self.settings.factors, output_col
        )

    def loss(self) -> DataFrame:
        """Return one row with ``fit_error``, ``objective`` and the all-zero factor baseline error.

        The error covers all user-item combinations without a cross join. With no interactions it
        would be the sum of all squared scores, which is computed from the two Gram matrices. A
        correction is then added for the positive pairs.
        """
        squared_score_sum = float(
            (compute_gram_matrix(self.users, self.settings.factors) * self._gram).sum()
        )
        weight = 1 + self.settings.alpha * col("confidence")
        score = col("score")
        correction = zeroifnull(F.sum(weight * (1 - score) ** 2 - score**2))
        errors = self.score(self.pairs.filter("confidence > 0")).agg(
            (squared_score_sum + correction).alias("fit_error"),
            zeroifnull(F.sum(weight)).alias("zero_error"),
        )
        weighted_squared_norms = zeroifnull(
            F.sum(col("positive_pairs") * dot("vector", "vector"))
        )
        penalty = union_by_name([self.users, self.items]).agg(
            (self.settings.regularization * weighted_squared_norms).alias("penalty")
        )
        objective = (col("fit_error") + col("penalty")).alias("objective")
        return with_totals(errors, penalty).select("fit_error", objective, "zero_error")


def recommend_from_factors(
    user_factors: DataFrame, item_factors: DataFrame, heard: DataFrame, n: int
) -> DataFrame:
    """Return each user's top ``n`` unplayed items from any two factor tables of equal dimension."""
    return open_catalog(item_factors, cosine=False).top_matches(
        user_factors, "user_id", n, exclude=heard
    )

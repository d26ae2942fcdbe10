"""Content-based recommendation using audio feature similarity to a user's listening history."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from playweave.functions.numbers import safe_divide
from playweave.functions.plays import normalize_play_count
from playweave.functions.times import MICROS_PER_DAY, epoch_micros
from playweave.operators.features import (
    FeatureScale,
    fit_min_max_scales,
    fit_standard_scales,
)
from playweave.operators.joins import skew_join
from playweave.operators.plays import of_users
from playweave.operators.search import VectorCatalog, open_catalog
from playweave.sources import files
from playweave.sources.schemas import AUDIO_FEATURES, SONG_FEATURES
from playweave.sources.storable import Persistable, write_tables

HALF_LIVES_PER_ERA = 100


@dataclass(frozen=True)
class ContentModel(Persistable):
    """Fitted feature scales and each item's ``item_id``, ``genre`` and scaled ``vector``."""

    scales: tuple[FeatureScale, ...]
    vectors: DataFrame

    @classmethod
    def standardized(
        cls, catalog: DataFrame, features: Sequence[str] = AUDIO_FEATURES
    ) -> Self:
        return cls._scaled(catalog, fit_standard_scales(catalog, features))

    @classmethod
    def normalized(
        cls, catalog: DataFrame, features: Sequence[str] = SONG_FEATURES
    ) -> Self:
        return cls._scaled(catalog, fit_min_max_scales(catalog, features))

    @classmethod
    def _scaled(cls, catalog: DataFrame, scales: tuple[FeatureScale, ...]) -> Self:
        vector = array(*[scale.scaled() for scale in scales])
        return cls(scales, catalog.select("item_id", "genre", vector.alias("vector")))

    def applied_to(self, catalog: DataFrame) -> Self:
        """Apply the fitted scales to another catalog without refitting them."""
        return self._scaled(catalog, self.scales)

    def write(self, spark: SparkSession, path: str) -> None:
        write_tables(spark, path, vectors=self.vectors)
        files.write_json(
            spark, f"{path}/scales.json", [asdict(scale) for scale in self.scales]
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        saved_scales = files.read_json(spark, f"{path}/scales.json")
        scales = tuple(FeatureScale(**scale) for scale in saved_scales)
        return cls(scales, spark.read.parquet(f"{path}/vectors"))

    @property
    def features(self) -> list[str]:
        return [scale.name for scale in self.scales]

    @cached_property
    def catalog(self) -> VectorCatalog:
        """The item catalog for cosine similarity search, built on first access."""
        return open_catalog(self.vectors, cosine=True)

    def prepared(self) -> Self:
        """Build the catalog eagerly, so a long-running job does it once, outside any batch."""
        _ = self.catalog
        return self

    def original_features(self) -> DataFrame:
        """Return each item's unscaled features. Missing values are restored as the scale offset."""
        unscaled_cols = [
            F.round(scale.restored(col("vector")[i]), 9).alias(scale.name)
            for i, scale in enumerate(self.scales)
        ]
        return self.vectors.select("item_id", *unscaled_cols)

    def profiles(
        self, interactions: DataFrame, key: str = "user_id", costly: bool = False
    ) -> DataFrame:
        """Build a profile per key: the mean item ``vector``, weighted by ``total_plays``.

        Items missing from the catalog are ignored, and a key with no weight gets a zero vector.
        The result also includes ``known_items`` and ``total_weight``. Set ``costly`` if
        ``interactions`` is not materialized.
        """
        weight = when(isnotnull("vector"), col("total_plays"))
        return (
            self._with_vectors(
                interactions.select(key, "item_id", "total_plays"), "left", costly
            )
            .groupBy(key)
            .agg(
                count("vector").alias("known_items"),
                zeroifnull(F.sum(weight)).alias("total_weight"),
                self._weighted_mean(weight).alias("vector"),
            )
        )

    def recent_profiles(self, history: DataFrame, half_life_days: float) -> DataFrame:
        """Build user profiles with exponential time decay relative to each user's latest play.

        Weights are first computed from the start of a fixed time bucket (era), then rescaled once
        the latest play is known. This aggregates the history in one pass without joining it to a
        per-user value. Eras are short enough that the weights cannot overflow.
        """
        half_life_micros = float(half_life_days) * MICROS_PER_DAY
        half_lives = col("half_lives")
        bucketed_plays = (
            history.filter(isnotnull("played_at") & (normalize_play_count() > 0))
            .withColumn("half_lives", epoch_micros("played_at") / half_life_micros)
            .withColumn(
                "era_start", floor(half_lives / HALF_LIVES_PER_ERA) * HALF_LIVES_PER_ERA
            )
        )
        per_item = bucketed_plays.groupBy("user_id", "era_start", "item_id").agg(
            count("*").alias("counted_rows"),
            F.max("played_at").alias("newest_play"),
            F.sum(
                normalize_play_count() * F.pow(2.0, half_lives - col("era_start"))
            ).alias("total_weight"),
        )
        agg_exprs = [
            F.sum("counted_rows").alias("counted_rows"),
            F.max("newest_play").alias("newest_play"),
            F.sum("total_weight").alias("total_weight"),
            self._weighted_mean(col("total_weight")).alias("vector"),
        ]
        with_vectors = self._with_vectors(per_item, "inner", costly=True)
        per_era = with_vectors.groupBy("user_id", "era_start").agg(*agg_exprs)
        latest_play = (
            epoch_micros(F.max("newest_play").over(Window.partitionBy("user_id")))
            / half_life_micros
        )
        decayed_weight = col("total_weight") * F.pow(
            2.0, col("era_start") - latest_play
        )
        return (
            per_era.withColumn("total_weight", decayed_weight)
            .groupBy("user_id")
            .agg(*agg_exprs)
        )

    def recommend(
        self, interactions: DataFrame, n: int, users: DataFrame | None = None
    ) -> DataFrame:
        """Return the ``n`` unplayed items nearest each profile, limited to ``users`` if given."""
        if users is None:
            return self.catalog.top_matches(
                self.profiles(interactions), "user_id", n, exclude=interactions
            )
        user_interactions = of_users(interactions, users)
        profiles = self.profiles(user_interactions).join(users, "user_id")
        return self.catalog.top_matches(
            profiles, "user_id", n, exclude=user_interactions
        )

    def recommend_from_liked(self, requests: DataFrame, n: int) -> DataFrame:
        """Return the ``n`` items nearest each request's ``liked_track_ids``, excluding those."""
        liked = build_liked_interactions(requests)
        profiles = self.profiles(liked, "request_id").join(requests, "request_id")
        return self.catalog.top_matches(profiles, "request_id", n, exclude=liked)

    def explain(
        self, recommendations: DataFrame, profiles: DataFrame, key: str = "user_id"
    ) -> DataFrame:
        """Return one row per recommendation and feature, comparing the profile with the item."""
        profile_vectors = profiles.select(key, col("vector").alias("taste"))
        item_vectors = self._with_vectors(
            recommendations.select(key, "item_id"), "inner", costly=True
        )
        comparisons = [
            struct(
                lit(name).alias("feature"),
                col("taste")[i].alias("user_preference"),
                col("vector")[i].alias("item_value"),
            )
            for i, name in enumerate(self.features)
        ]
        return (
            item_vectors.join(profile_vectors, key)
            .select(key, "item_id", inline(array(*comparisons)))
            .withColumn(
                "match_score", 1 - F.abs(col("user_preference") - col("item_value"))
            )
        )

    def _with_vectors(self, df: DataFrame, how: str, costly: bool) -> DataFrame:
        return skew_join(
            df, self.vectors.select("item_id", "vector"), "item_id", how, costly
        )

    def _weighted_mean(self, weight: Column) -> Column:
        weighted_sums = [
            F.sum(weight * col("vector")[i]) for i in range(len(self.scales))
        ]
        return array(*[safe_divide(total, F.sum(weight)) for total in weighted_sums])


def build_liked_interactions(requests: DataFrame) -> DataFrame:
    """Explode each request's distinct liked tracks into equally weighted interactions."""
    return requests.select(
        "request_id",
        explode(array_distinct("liked_track_ids")).alias("item_id"),
        lit(1).alias("total_plays"),
    )

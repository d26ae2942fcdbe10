"""Hybrid song recommender for the dashboard, blending ALS, content and popularity scores."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playweave.operators.blend import (
    DASHBOARD_BLEND,
    BlendSettings,
    blended_score,
    merge_candidates,
    normalize_scores,
)
from playweave.operators.content import ContentModel
from playweave.operators.factors import SONG_SETTINGS, FactorModel, FactorSettings
from playweave.operators.history import get_recent_rows
from playweave.operators.hybrid import filter_users_by_source
from playweave.operators.plays import USER_ITEM_KEYS, compute_user_activity
from playweave.operators.popularity import most_played, recommend_from_chart
from playweave.operators.search import open_catalog
from playweave.session import run_concurrently
from playweave.sources import files
from playweave.sources.scratch import materialize
from playweave.sources.storable import Persistable, write_tables

# Number of recent rows per user profile, number of songs in the popularity chart, and minimum
# cosine similarity for similar songs.
RECENT_HISTORY_ROWS = 10
CHART_LENGTH = 100
MIN_SIMILARITY = 0.7


@dataclass(frozen=True)
class DashboardModel(Persistable):
    """The artifacts produced by one dashboard training run."""

    factors: FactorModel
    content: ContentModel
    chart: DataFrame
    blend: BlendSettings = DASHBOARD_BLEND
    similarity_floor: float = MIN_SIMILARITY

    @classmethod
    def fit(
        cls,
        interactions: DataFrame,
        songs: DataFrame,
        train_df: DataFrame | None = None,
        settings: FactorSettings = SONG_SETTINGS,
    ) -> Self:
        """Fit all components. If ``train_df`` is given, the factor model trains only on it."""
        components = run_concurrently(
            interactions.sparkSession,
            lambda: FactorModel.fit(
                interactions if train_df is None else train_df, settings
            ),
            lambda: ContentModel.normalized(songs),
            lambda: materialize(most_played(interactions, CHART_LENGTH)),
        )
        return cls(*components)

    def write(self, spark: SparkSession, path: str) -> None:
        run_concurrently(
            spark,
            lambda: self.factors.write(spark, f"{path}/factors"),
            lambda: self.content.write(spark, f"{path}/content"),
            lambda: write_tables(spark, path, chart=self.chart),
        )
        self.blend.write(spark, f"{path}/blend")
        files.write_json(
            spark, f"{path}/similarity.json", {"floor": self.similarity_floor}
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            FactorModel.read(spark, f"{path}/factors"),
            ContentModel.read(spark, f"{path}/content"),
            spark.read.parquet(f"{path}/chart"),
            BlendSettings.read(spark, f"{path}/blend"),
            files.read_json(spark, f"{path}/similarity.json")["floor"],
        )

    def similar_songs(self, n: int, query_items: DataFrame | None = None) -> DataFrame:
        """Return each song's nearest same-genre neighbours that meet ``similarity_floor``."""
        return find_similar_within_genre(
            self.content, n, self.similarity_floor, query_items
        )

    def candidates(
        self,
        interactions: DataFrame,
        num_candidates: int,
        users: DataFrame | None = None,
    ) -> DataFrame:
        """Return each user's unplayed candidate songs from all sources, with a blended ``score``.

        The factor and content models each contribute ``num_candidates`` songs. The popularity
        source contributes the whole chart.
        """
        user_weights = self.blend.assign(
            materialize(compute_user_activity(interactions, users))
        )
        als_recs, content_recs = run_concurrently(
            interactions.sparkSession,
            lambda: self.factors.recommend(
                num_candidates,
                filter_users_by_source(user_weights, "als"),
                heard=interactions,
            ),
            lambda: recommend_from_recent_songs(
                self.content,
                interactions,
                num_candidates,
                filter_users_by_source(user_weights, "content"),
            ),
        )
        popularity_recs = recommend_from_chart(
            filter_users_by_source(user_weights, "popularity"), self.chart, interactions
        )
        candidates = merge_candidates(
            "user_id", als=als_recs, content=content_recs, popularity=popularity_recs
        )
        return (
            normalize_scores(candidates, "user_id")
            .join(user_weights, "user_id")
            .withColumn("score", blended_score(["als", "content", "popularity"]))
        )


def recommend_from_recent_songs(
    content: ContentModel,
    interactions: DataFrame,
    n: int,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return the ``n`` unplayed songs nearest the unweighted mean of each user's recent songs."""
    recent_pairs = (
        get_recent_rows(interactions, RECENT_HISTORY_ROWS)
        .select(USER_ITEM_KEYS)
        .distinct()
    )
    profiles = content.profiles(recent_pairs.withColumn("total_plays", lit(1)))
    if users is not None:
        profiles = profiles.join(users, "user_id")
    return content.catalog.top_matches(profiles, "user_id", n, exclude=interactions)


def find_similar_within_genre(
    content: ContentModel,
    n: int,
    min_similarity: float = MIN_SIMILARITY,
    query_items: DataFrame | None = None,
) -> DataFrame:
    """Return each song's ``n`` nearest same-genre neighbours with cosine >= ``min_similarity``."""
    return open_catalog(content.vectors, cosine=True, group="genre").neighbours(
        n, min_similarity, query_items
    )

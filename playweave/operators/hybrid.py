"""The service's hybrid recommender: blends ALS and content-based candidates by user activity."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playweave.operators.blend import (
    SERVICE_BLEND,
    BlendSettings,
    blended_score,
    merge_candidates,
    max_scale,
    min_max_scale,
    normalize_scores,
)
from playweave.operators.content import ContentModel
from playweave.operators.diversity import rerank_for_diversity
from playweave.operators.factors import TRACK_SETTINGS, FactorModel, FactorSettings
from playweave.operators.joins import union_by_name
from playweave.operators.plays import USER_ITEM_KEYS, of_users, compute_user_totals
from playweave.operators.popularity import sum_catalog_plays, recommend_from_chart
from playweave.operators.ranking import rank_order, top_overall, top_per_group
from playweave.session import run_concurrently
from playweave.sources.scratch import materialize
from playweave.sources.storable import Persistable

# Number of candidates each model generates per entry of the final list.
CANDIDATES_PER_ENTRY = 2

CandidatesBySource = dict[str, DataFrame]
"""Ranked candidates keyed by source: 'als' or 'content'."""


@dataclass(frozen=True)
class HybridModel(Persistable):
    """A factor model, a content model and the weights that blend them."""

    factors: FactorModel
    content: ContentModel
    blend: BlendSettings = SERVICE_BLEND

    @classmethod
    def fit(
        cls,
        cells: DataFrame,
        catalog: DataFrame,
        settings: FactorSettings = TRACK_SETTINGS,
    ) -> Self:
        factors, content = run_concurrently(
            cells.sparkSession,
            lambda: FactorModel.fit(cells, settings),
            lambda: ContentModel.standardized(catalog),
        )
        return cls(factors, content)

    def write(self, spark: SparkSession, path: str) -> None:
        run_concurrently(
            spark,
            lambda: self.factors.write(spark, f"{path}/factors"),
            lambda: self.content.write(spark, f"{path}/content"),
        )
        self.blend.write(spark, f"{path}/blend")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            FactorModel.read(spark, f"{path}/factors"),
            ContentModel.read(spark, f"{path}/content"),
            BlendSettings.read(spark, f"{path}/blend"),
        )

    def with_recall(self, recall: float | None) -> Self:
        """Return a copy whose factor search targets this recall, or is exact if None."""
        return replace(self, factors=replace(self.factors, recall=recall))

    def prepared(self) -> Self:
        """Load both catalogs eagerly, so a long-running job does so once and not inside a batch."""
        spark = self.content.vectors.sparkSession
        run_concurrently(
            spark, lambda: self.factors.catalog, lambda: self.content.catalog
        )
        return self

    def audience(
        self, cells: DataFrame, accounts: DataFrame | None = None
    ) -> DataFrame:
        """Return every user in ``cells`` or ``accounts`` with their activity, tier and weights."""
        return self.blend.assign(materialize(compute_user_totals(cells, accounts)))

    def proposals(
        self, cells: DataFrame, n: int, users: DataFrame
    ) -> CandidatesBySource:
        """Materialize enough candidates from both models to blend a top ``n`` for ``users``."""
        num_candidates = CANDIDATES_PER_ENTRY * n
        als_recs, content_recs = run_concurrently(
            cells.sparkSession,
            lambda: materialize(
                self.factors.recommend(num_candidates, users, heard=cells)
            ),
            lambda: materialize(self.content.recommend(cells, num_candidates, users)),
        )
        return {"als": als_recs, "content": content_recs}

    def candidates(
        self,
        cells: DataFrame,
        audience: DataFrame,
        n: int,
        precomputed: CandidatesBySource | None = None,
    ) -> DataFrame:
        """Merge both models' candidates for a top ``n`` and normalize their scores.

        A model is skipped for users who give it a weight of 0.
        """
        if precomputed is None:
            num_candidates = CANDIDATES_PER_ENTRY * n
            als_recs, content_recs = run_concurrently(
                cells.sparkSession,
                lambda: self.factors.recommend(
                    num_candidates, filter_users_by_source(audience, "als"), heard=cells
                ),
                lambda: self.content.recommend(
                    cells, num_candidates, filter_users_by_source(audience, "content")
                ),
            )
        else:
            als_recs = of_users(
                precomputed["als"], filter_users_by_source(audience, "als")
            )
            content_recs = of_users(
                precomputed["content"], filter_users_by_source(audience, "content")
            )
        merged = merge_candidates("user_id", als=als_recs, content=content_recs)
        return normalize_scores(merged, "user_id")

    def recommend(
        self,
        cells: DataFrame,
        n: int,
        audience: DataFrame | None = None,
        precomputed: CandidatesBySource | None = None,
    ) -> DataFrame:
        """Return each user's top ``n`` unplayed items with their scores, tier and weights.

        Pass the audience's :meth:`proposals` as ``precomputed`` to skip both candidate searches.
        """
        audience = self.audience(cells) if audience is None else audience
        scored = self._scored(cells, audience, n, precomputed)
        return top_per_group(scored, ["user_id"], rank_order("score"), n)

    def lists_by_model(
        self, cells: DataFrame, n: int, user_vectors: DataFrame | None = None
    ) -> DataFrame:
        """Return each user's ALS, content and ensemble top ``n``, labelled by ``model_type``.

        The ensemble reuses the results of the other two searches. If given, ``user_vectors``
        override the trained vectors of the users in ``cells``.
        """
        num_candidates = CANDIDATES_PER_ENTRY * n
        audience = self.audience(cells)
        queries = (
            of_users(self.factors.users, audience)
            if user_vectors is None
            else user_vectors
        )
        als_recs, content_recs = run_concurrently(
            cells.sparkSession,
            lambda: materialize(
                self.factors.catalog.top_matches(
                    queries, "user_id", num_candidates, cells
                )
            ),
            lambda: materialize(self.content.recommend(cells, num_candidates)),
        )
        recs_by_model = {"als": als_recs, "content": content_recs}
        eligible = {
            name: of_users(df, filter_users_by_source(audience, name))
            for name, df in recs_by_model.items()
        }
        candidates = normalize_scores(
            merge_candidates("user_id", **eligible), "user_id"
        )
        scored = candidates.join(audience, "user_id").withColumn(
            "score", hybrid_score()
        )
        recs_by_model["ensemble"] = top_per_group(
            scored, ["user_id"], rank_order("score"), n
        )
        return union_by_name(
            df.select(lit(name).alias("model_type"), *als_recs.columns)
            for name, df in recs_by_model.items()
        ).filter(col("rank") <= n)

    def recommend_varied(self, cells: DataFrame, n: int) -> DataFrame:
        """Like :meth:`recommend`, but re-rank candidates using the tier's diversity weight."""
        scored = self._scored(cells, self.audience(cells), n)
        scored = scored.select(*USER_ITEM_KEYS, "tier", "score", "diversity_weight")
        return rerank_for_diversity(
            scored, self.content, n, share=col("diversity_weight")
        )

    def recommend_or_fall_back(
        self, cells: DataFrame, audience: DataFrame, chart: DataFrame, n: int
    ) -> DataFrame:
        """Recommend from the ensemble, falling back to the content model and then to ``chart``.

        ``source`` records which was used. Each fallback scores only users still without results.
        """
        ensemble_recs = materialize(self.recommend(cells, n, audience))
        fallback_users = materialize(
            audience.join(ensemble_recs.filter("rank = 1"), "user_id", "left_anti")
        )
        content_recs = materialize(
            self.content.recommend(cells, n, fallback_users.select("user_id"))
        )
        remaining_users = fallback_users.join(
            content_recs.filter("rank = 1"), "user_id", "left_anti"
        )
        recs_by_source = {
            "ensemble": ensemble_recs,
            "content": content_recs.join(fallback_users, "user_id"),
            "popular": recommend_from_chart(remaining_users, chart),
        }
        return union_by_name(
            df.select("user_id", "rank", "tier", lit(source).alias("source"), "item_id")
            for source, df in recs_by_source.items()
        )

    def _scored(
        self,
        cells: DataFrame,
        audience: DataFrame,
        n: int,
        precomputed: CandidatesBySource | None = None,
    ) -> DataFrame:
        candidates = self.candidates(cells, audience, n, precomputed).join(
            audience, "user_id"
        )
        return candidates.withColumn("score", hybrid_score())


def filter_users_by_source(audience: DataFrame, source: str) -> DataFrame:
    """Return the ids of users with a positive weight for ``source``."""
    return audience.filter(col(f"{source}_weight") > 0).select("user_id")


def hybrid_score() -> Column:
    return blended_score(["als", "content"], agreeing=("als", "content"))


def recommend_for_new_users(
    content: ContentModel,
    cells: DataFrame,
    accounts: DataFrame,
    n: int,
    blend: BlendSettings = SERVICE_BLEND,
) -> DataFrame:
    """Recommend for cold-start (lowest-tier) users by blending content and popularity scores.

    These users have played fewer items than the next tier's threshold, so extending the chart by
    that threshold always leaves enough unplayed items.
    """
    num_candidates = CANDIDATES_PER_ENTRY * n
    threshold = blend.tiers[1].min_rows
    new_users = materialize(
        compute_user_totals(cells, accounts).filter(col("history_rows") < threshold)
    )
    played = materialize(of_users(cells, new_users))
    item_plays = sum_catalog_plays(content.vectors.select("item_id"), cells)
    chart = top_overall(
        item_plays, rank_order("total_plays"), num_candidates + threshold
    )
    chart = materialize(chart.withColumn("score", col("total_plays").cast("double")))
    candidates = merge_candidates(
        "user_id",
        content=content.recommend(played, num_candidates),
        popularity=recommend_from_chart(new_users, chart, played).filter(
            col("rank") <= num_candidates
        ),
    )
    scaled_scores = {
        "content_score": min_max_scale("content_score", "user_id"),
        "popularity_score": max_scale("popularity_score", "user_id"),
    }
    sources = ("content", "popularity")
    scored = (
        candidates.withColumns(scaled_scores)
        .join(blend.assign(new_users), "user_id")
        .withColumn("score", blended_score(sources, agreeing=sources))
    )
    return top_per_group(scored, ["user_id"], rank_order("score"), n)

"""Tests for blending: worked examples, and jobs compared with SQL over their saved factors."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from playweave.kernels.arrays import round_scores, l2_normalize
from playweave.operators.blend import (
    SERVICE_BLEND,
    BlendSettings,
    ActivityTier,
    merge_candidates,
    normalize_scores,
)
from playweave.operators.content import ContentModel
from playweave.operators.dashboard import DashboardModel
from playweave.operators.diversity import measure_diversity, rerank_for_diversity
from playweave.operators.hybrid import hybrid_score
from playweave.plans import common_sql, dashboard, dashboard_sql
from tests.support import assert_same_rows, collect_tuples

LIST_SCHEMA = "user_id bigint, item_id bigint, score double"


@pytest.fixture(scope="module")
def corners(spark) -> ContentModel:
    """Build a model of four tracks whose z-scored energy and tempo form the corners of a square."""
    rows = [(1, 0.2, 80.0), (2, 0.2, 160.0), (3, 0.8, 80.0), (4, 0.8, 160.0)]
    catalog_df = spark.createDataFrame(
        rows, "item_id bigint, energy double, tempo double"
    )
    constant_cols = {
        "genre": lit("pop"),
        "valence": lit(0.1),
        "liveness": lit(float("nan")),
    }
    features = ["energy", "tempo", "valence", "liveness"]
    return ContentModel.standardized(catalog_df.withColumns(constant_cols), features)


def compute_hybrid_scores(spark, als: dict, content: dict, tier: ActivityTier) -> dict:
    def to_df(scores):
        return spark.createDataFrame(
            [(1, *entry) for entry in scores.items()], LIST_SCHEMA
        )

    candidates_df = merge_candidates("user_id", als=to_df(als), content=to_df(content))
    weighted_df = BlendSettings((tier,)).assign(
        normalize_scores(candidates_df, "user_id")
    )
    return dict(collect_tuples(weighted_df.select("item_id", hybrid_score())))


def test_constant_and_missing_features_standardize_to_zero_and_round_trip(corners):
    assert corners.vectors.filter("item_id = 2").first().vector == pytest.approx(
        [-1, 1, 0, 0]
    )
    assert corners.original_features().filter("item_id = 2").first() == (
        2,
        0.2,
        160.0,
        0.1,
        None,
    )


def test_user_profile_is_weighted_by_play_count(spark, corners):
    schema = "user_id bigint, item_id bigint, total_plays bigint"
    interactions_df = spark.createDataFrame([(0, 2, 1), (0, 1, 3), (0, 99, 50)], schema)
    expected = [(0, 1, 3, -0.316227766), (0, 2, 4, -0.948683298)]
    assert_same_rows(collect_tuples(corners.recommend(interactions_df, 10)), expected)


def test_hybrid_score_applies_normalization_weights_and_agreement_bonus(spark):
    als = {10: 0.8, 11: 0.4, 12: 0.2}
    content = {11: 0.9, 13: 0.7, 14: 0.5}
    blended = compute_hybrid_scores(
        spark,
        als,
        content,
        ActivityTier("any", 0, als=0.7, content=0.2, popularity=0.2),
    )
    assert blended == {10: 0.7, 11: 0.65, 12: 0.175, 13: 0.1, 14: 0.0}


def test_constant_scores_normalize_to_one_and_non_positive_lists_are_unchanged(spark):
    tier = ActivityTier("any", 0, als=1.0, content=1.0)
    assert compute_hybrid_scores(spark, {1: -0.2}, {2: 0.4, 3: 0.4}, tier) == {
        1: -0.2,
        2: 1.0,
        3: 1.0,
    }
    assert compute_hybrid_scores(spark, {1: 0.0}, {2: -0.2, 3: -0.5}, tier) == {
        1: 0.0,
        2: -0.2,
        3: -0.5,
    }


def test_blend_settings_round_trip_and_require_increasing_thresholds(spark, output):
    assert SERVICE_BLEND.save(spark, output) == SERVICE_BLEND
    with pytest.raises(ValueError, match="must rise from 0"):
        BlendSettings(SERVICE_BLEND.tiers[::-1])


def test_mmr_prefers_dissimilar_track_over_slightly_higher_score(spark, corners):
    candidates_df = spark.createDataFrame(
        [(1, 1, 1.0), (1, 2, 0.9), (1, 4, 0.6)], LIST_SCHEMA
    )
    reranked_df = rerank_for_diversity(candidates_df, corners, 5).select(
        "rank", "item_id", "mmr_score"
    )
    assert_same_rows(
        collect_tuples(reranked_df), [(1, 1, 0.7), (2, 4, 0.72), (3, 2, 0.63)]
    )
    assert_same_rows(
        collect_tuples(measure_diversity(candidates_df, corners)), [(1, 3, 4 / 3)]
    )


def test_dashboard_recommendations_match_reference_from_saved_factors(
    spark, data, output
):
    blended_df = dashboard.three_way_blend(spark, data.folder, output)
    model_dir = f"{output}/dashboard_model"
    data.register_factors(DashboardModel.load(spark, model_dir).factors)
    data.assert_matches(blended_df, dashboard_sql.THREE_WAY_LISTS_FROM_FACTORS)
    similar_df = dashboard.als_similar_songs(spark, data.folder, model_dir=model_dir)
    data.assert_matches(similar_df, dashboard_sql.SIMILAR_SONGS_FROM_FACTORS)

    candidates_by_user = defaultdict(list)
    for user, *fields, vector in data.rows(
        f"""WITH {common_sql.SONG_VECTORS}, {common_sql.SONG_LABELS}
        SELECT user_id, song_id, score, coalesce(label, song_id), vector
        FROM ({dashboard_sql.BLEND_CANDIDATES_FROM_FACTORS})
        LEFT JOIN song_vectors USING (song_id) LEFT JOIN song_labels USING (song_id)
        WHERE history_rows > 0 ORDER BY song_id"""
    ):
        candidates_by_user[user].append(
            (*fields, l2_normalize(np.array(vector or [0.0] * 8)))
        )
    expected = [
        (user, rank, *item[:3])
        for user, candidates in candidates_by_user.items()
        for rank, item in enumerate(reference_greedy_selection(candidates, 10), 1)
    ]
    reranked_df = dashboard.dashboard_recommendations(
        spark, data.folder, model_dir=model_dir
    )
    assert_same_rows(collect_tuples(reranked_df), expected)


def reference_greedy_selection(
    candidates: list[tuple], n: int, diversity_weight: float = 0.3
) -> list[tuple]:
    """Select up to ``n`` candidates by maximal marginal relevance (MMR).

    Candidates must be sorted by ID, with the score second and the unit vector last in each tuple.
    """
    selected = []
    while candidates and len(selected) < n:
        scores = np.array([candidate[1] for candidate in candidates])
        similarities = [
            max((candidate[-1] @ item[-1] for item in selected), default=0)
            for candidate in candidates
        ]
        mmr_scores = round_scores(
            (1 - diversity_weight) * scores - diversity_weight * np.array(similarities)
        )
        selected.append(candidates.pop(mmr_scores.argmax()))
    return selected

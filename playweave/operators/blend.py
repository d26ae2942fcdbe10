"""Blend the results of several recommenders using weights based on each user's activity tier."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from playweave.functions.numbers import ColumnOrName, as_column, round_score
from playweave.operators.joins import union_by_name
from playweave.sources import files
from playweave.sources.storable import Persistable

WEIGHTED_SIGNALS = ("als", "content", "popularity", "diversity")
# Fraction of the popularity weight added as a bonus when two sources recommend the same item.
AGREEMENT_BONUS_WEIGHT = 0.5


@dataclass(frozen=True)
class ActivityTier:
    """Signal weights for users with at least ``min_rows`` rows of history."""

    name: str
    min_rows: int
    als: float = 0.0
    content: float = 0.0
    popularity: float = 0.0
    diversity: float = 0.0


@dataclass(frozen=True)
class BlendSettings(Persistable):
    """Activity tiers, ordered from least to most active."""

    tiers: tuple[ActivityTier, ...]

    def __post_init__(self):
        thresholds = [tier.min_rows for tier in self.tiers]
        if thresholds[:1] != [0] or thresholds != sorted(set(thresholds)):
            raise ValueError(f"tier thresholds must rise from 0, not {thresholds}")

    def write(self, spark: SparkSession, folder: str) -> None:
        files.write_json(
            spark, f"{folder}/tiers.json", [asdict(tier) for tier in self.tiers]
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        return cls(
            tuple(
                ActivityTier(**tier)
                for tier in files.read_json(spark, f"{folder}/tiers.json")
            )
        )

    def assign(
        self, df: DataFrame, history_count: ColumnOrName = "history_rows"
    ) -> DataFrame:
        """Add each row's activity ``tier`` and a ``<signal>_weight`` column per signal."""

        def get_tier_value(field: str) -> Column:
            value = lit(getattr(self.tiers[0], field))
            for tier in self.tiers[1:]:
                meets_threshold = as_column(history_count) >= tier.min_rows
                value = when(meets_threshold, getattr(tier, field)).otherwise(value)
            return value

        weights = {
            f"{name}_weight": get_tier_value(name).cast("double")
            for name in WEIGHTED_SIGNALS
        }
        return df.withColumns({"tier": get_tier_value("name"), **weights})


# Tiers and weights used by the service.
SERVICE_BLEND = BlendSettings(
    (
        ActivityTier("new", 0, content=0.8, popularity=0.2),
        ActivityTier("regular", 5, als=0.7, content=0.2, diversity=0.1),
        ActivityTier("active", 50, als=0.9, diversity=0.1),
    )
)
# Tiers and weights used by the dashboard.
DASHBOARD_BLEND = BlendSettings(
    (
        ActivityTier("new", 0, content=0.7, popularity=0.3),
        ActivityTier("cold", 1, content=0.5, popularity=0.5),
        ActivityTier("active", 5, als=0.6, content=0.3, popularity=0.1),
    )
)


def merge_candidates(key: str, **sources: DataFrame) -> DataFrame:
    """Merge candidates into one row per key and item, with a ``<source>_score`` column per source.

    A score is null if that source did not recommend the item. Source lists are already truncated,
    so each key has few rows. Repartitioning by ``key`` here lets the later scaling, weighting and
    ranking run without another shuffle.
    """
    score_cols = [f"{source}_score" for source in sources]
    candidates = union_by_name(
        source_df.select(key, "item_id", col("score").alias(name))
        for name, source_df in zip(score_cols, sources.values())
    )
    scores = [F.max(name).alias(name) for name in score_cols]
    return candidates.repartition(key).groupBy(key, "item_id").agg(*scores)


def max_scale(score_col: str, key: str) -> Column:
    """Divide each score by the maximum for its ``key``, if that maximum is positive."""
    max_score = F.max(score_col).over(Window.partitionBy(key))
    return when(max_score > 0, try_divide(score_col, max_score)).otherwise(
        col(score_col)
    )


def min_max_scale(score_col: str, key: str) -> Column:
    """Min-max scale scores to [0, 1] per ``key``, if the maximum is positive.

    If all scores for such a key are equal, they scale to 1.
    """
    window = Window.partitionBy(key)
    max_score = F.max(score_col).over(window)
    min_score = F.min(score_col).over(window)
    scaled = coalesce(
        try_divide(col(score_col) - min_score, max_score - min_score), lit(1.0)
    )
    return when((max_score > 0) & isnotnull(score_col), scaled).otherwise(
        col(score_col)
    )


def normalize_scores(candidates: DataFrame, key: str) -> DataFrame:
    """Normalize ALS dot products and content cosine similarities to a common scale per ``key``."""
    return candidates.withColumns(
        {
            "als_score": max_scale("als_score", key),
            "content_score": min_max_scale("content_score", key),
        }
    )


def blended_score(
    sources: Sequence[str], agreeing: tuple[str, str] | None = None
) -> Column:
    """Return the weighted sum of source scores, plus a bonus if both ``agreeing`` sources have one."""
    score = sum(col(f"{name}_weight") * zeroifnull(f"{name}_score") for name in sources)
    if agreeing:
        in_first, in_second = (isnotnull(f"{name}_score") for name in agreeing)
        score += when(
            in_first & in_second, AGREEMENT_BONUS_WEIGHT * col("popularity_weight")
        ).otherwise(0.0)
    return round_score(score)


def compute_model_contributions(recommendations: DataFrame) -> DataFrame:
    """Compute each model's recommendation count and mean contribution to the score, per tier."""
    from_als = isnotnull("als_score")
    from_content = isnotnull("content_score")
    return recommendations.groupBy("tier").agg(
        count_if(col("rank") == 1).alias("user_count"),
        count("*").alias("entries"),
        count_if(from_als & ~from_content).alias("als_only"),
        count_if(~from_als & from_content).alias("content_only"),
        count_if(from_als & from_content).alias("both_models"),
        avg(col("als_weight") * zeroifnull("als_score")).alias("mean_als_share"),
        avg(col("content_weight") * zeroifnull("content_score")).alias(
            "mean_content_share"
        ),
    )

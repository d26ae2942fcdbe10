"""Audio feature scaling, so that no single feature dominates similarity scores."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    count_if,
    inline,
    lit,
    stddev_pop,
    struct,
)

from playweave.functions.numbers import finite_or_null
from playweave.sources.schemas import FEATURE_RANGES


@dataclass(frozen=True)
class FeatureScale:
    """Scales a feature as ``(value - offset) / spread``. ``offset`` is None if it has no values."""

    name: str
    offset: float | None
    spread: float

    def scaled(self) -> Column:
        """Return the scaled feature. Missing values and constant features map to 0."""
        if not self.spread:
            return lit(0.0)
        return coalesce(
            (finite_or_null(self.name) - self.offset) / self.spread, lit(0.0)
        )

    def restored(self, scaled: Column) -> Column:
        return scaled * self.spread + lit(self.offset).cast("double")


def describe_features(catalog: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute one row of counts and statistics per feature, in one pass over its finite values."""

    def build_stats(name: str) -> Column:
        value = finite_or_null(name)
        low, high = FEATURE_RANGES.get(name, (float("-inf"), float("inf")))
        return struct(
            lit(name).alias("feature"),
            count(value).alias("present_count"),
            (count("*") - count(value)).alias("missing_count"),
            count_if(~value.between(low, high)).alias("out_of_range_count"),
            avg(value).alias("mean_value"),
            stddev_pop(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    stats = catalog.agg(array(*map(build_stats, features)).alias("features"))
    return stats.select(inline("features"))


def fit_standard_scales(
    catalog: DataFrame, features: Sequence[str]
) -> tuple[FeatureScale, ...]:
    """Fit scales that standardize each feature to mean 0 and population standard deviation 1."""
    return tuple(
        FeatureScale(
            row.feature,
            row.mean_value,
            0.0 if row.min_value == row.max_value else row.std_value,
        )
        for row in describe_features(catalog, features).collect()
    )


def fit_min_max_scales(
    catalog: DataFrame, features: Sequence[str]
) -> tuple[FeatureScale, ...]:
    """Fit scales that map each feature's minimum to 0 and its maximum to 1."""
    return tuple(
        FeatureScale(
            row.feature,
            row.min_value,
            row.max_value - row.min_value if row.present_count else 0.0,
        )
        for row in describe_features(catalog, features).collect()
    )

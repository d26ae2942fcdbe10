"""A common schema for the users, catalog and plays of the service and trainer stores."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from playweave.functions.plays import DEFAULT_PLAY_COUNT
from playweave.operators.joins import skew_join, union_by_name


@dataclass(frozen=True)
class UnifiedStore:
    """Tables keyed by ``source`` and a string ``user_key`` or ``item_key`` to avoid collisions."""

    users: DataFrame
    catalog: DataFrame
    plays: DataFrame

    @classmethod
    def of_service(
        cls, app_users_df: DataFrame, tracks_df: DataFrame, history_df: DataFrame
    ) -> Self:
        plays_df = history_df.select(
            "user_id",
            "item_id",
            coalesce("play_count", lit(DEFAULT_PLAY_COUNT)).alias("play_count"),
            col("total_listen_time").alias("listen_seconds"),
            "played_at",
        )
        return cls(
            *(
                _with_source_keys(df, "service")
                for df in (app_users_df, tracks_df, plays_df)
            )
        )

    @classmethod
    def of_trainer(
        cls, listeners_df: DataFrame, songs_df: DataFrame, interactions_df: DataFrame
    ) -> Self:
        plays_df = interactions_df.withColumnRenamed("last_played", "played_at")
        return cls(
            *(
                _with_source_keys(df, "trainer")
                for df in (listeners_df, songs_df, plays_df)
            )
        )

    def union(self, other: Self) -> Self:
        """Union two stores by column name, filling missing columns with nulls."""
        return type(self)(
            union_by_name([self.users, other.users]),
            union_by_name([self.catalog, other.catalog]),
            union_by_name([self.plays, other.plays]),
        )

    def detailed_plays(self) -> DataFrame:
        """Return one row per play, enriched with a ``known_user`` flag and catalog metadata."""
        users_df = self.users.select(
            "source", "user_key", lit(True).alias("known_user")
        )
        items_df = self.catalog.select("source", "item_key", "title", "artist", "genre")
        with_users_df = skew_join(self.plays, users_df, ["source", "user_key"]).fillna(
            False, "known_user"
        )
        enriched_df = skew_join(
            with_users_df, items_df, ["source", "item_key"], costly=True
        )
        return enriched_df.select(
            *self.plays.columns, "known_user", "title", "artist", "genre"
        )


def _with_source_keys(df: DataFrame, source: str) -> DataFrame:
    key_mapping = {"user_id": "user_key", "item_id": "item_key"}

    def to_unified_column(name: str) -> Column:
        return (
            col(name).cast("string").alias(key_mapping[name])
            if name in key_mapping
            else col(name)
        )

    return df.select(lit(source).alias("source"), *map(to_unified_column, df.columns))

"""Clustered play tables that support time-range lookups by user or by item."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, stack, when

from playweave.functions.plays import normalize_play_count
from playweave.functions.times import moment
from playweave.operators.asof import totals_as_of
from playweave.operators.joins import skew_join, union_by_name
from playweave.session import run_concurrently
from playweave.sources.clustered import ClusteredTable
from playweave.sources.scratch import materialize

ID_COLUMNS = {"user": "user_id", "track": "track_id"}
ENTITY_KEYS = ["side", "entity_id"]
RANGE_KEYS = [*ENTITY_KEYS, "since", "until"]
TOTAL_AGGREGATES = {"history_rows": F.sum, "total_plays": F.sum, "last_played": F.max}


class HistoryStore:
    """A single copy of the listening history, clustered by user, track and time."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = ClusteredTable(spark, path)

    def replace(self, history_df: DataFrame) -> None:
        id_cols = [*ID_COLUMNS.values()]
        self.table.replace(history_df, by=[*id_cols, "played_at"], probed=id_cols)

    def rows_around(self, lookups_df: DataFrame, side: str) -> DataFrame:
        """Return the stored rows that must be scanned for the lookups of the given ``side``."""
        side_lookups_df = lookups_df.filter(col("side") == side)
        bounds = {ID_COLUMNS[side]: "entity_id", "played_at": ("since", "until")}
        return self.table.read_around(side_lookups_df, **bounds)

    def activity(self, lookups_df: DataFrame) -> DataFrame:
        """Add ``history_rows``, ``total_plays`` and ``last_played`` to each lookup.

        A lookup has a ``side`` ('user' or 'track') and an ``entity_id``, and matches rows played
        from ``since`` (inclusive) to ``until`` (exclusive). Lookups with a null field or an unknown
        side match nothing, and rows without a timestamp are ignored. Counts are computed as the
        difference of two running totals, so a popular track is read once and its plays are never
        joined to each of its lookups.
        """
        valid_df = lookups_df.filter(
            col("side").isin(*ID_COLUMNS) & (col("since") < col("until"))
        )
        ranges_df = materialize(valid_df.select(RANGE_KEYS).dropna().distinct())

        def read_plays(side: str) -> DataFrame:
            history_df = self.rows_around(ranges_df, side).filter(
                isnotnull("played_at")
            )
            plays_df = history_df.select(
                lit(side).alias("side"),
                col(ID_COLUMNS[side]).alias("entity_id"),
                col("played_at").alias("time"),
                normalize_play_count().alias("total_plays"),
            )
            return materialize(
                skew_join(
                    plays_df,
                    ranges_df.select(ENTITY_KEYS).distinct(),
                    ENTITY_KEYS,
                    "left_semi",
                )
            )

        readers = (partial(read_plays, side) for side in ID_COLUMNS)
        plays_df = union_by_name(run_concurrently(self.table.spark, *readers))
        plays_df = plays_df.withColumns(
            {"history_rows": lit(1), "last_played": col("time")}
        )
        endpoints = stack(lit(2), "since", lit(-1), "until", lit(1)).alias(
            "time", "sign"
        )
        totals_df = totals_as_of(
            ranges_df.select("*", endpoints),
            plays_df,
            ENTITY_KEYS,
            TOTAL_AGGREGATES,
            strict=True,
        )
        count_cols = ["history_rows", "total_plays"]
        range_aggs = {name: F.sum(col("sign") * col(name)) for name in count_cols}
        range_aggs["last_played"] = when(
            range_aggs["history_rows"] > 0, F.max("last_played")
        )
        activity_df = totals_df.groupBy(RANGE_KEYS).agg(
            *(agg.alias(name) for name, agg in range_aggs.items())
        )
        return (
            skew_join(lookups_df, activity_df, RANGE_KEYS)
            .fillna(0, count_cols)
            .select(*lookups_df.columns, *TOTAL_AGGREGATES)
        )


class InteractionStore:
    """A single copy of the trainer's interactions, clustered by listener, song and time."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = ClusteredTable(spark, path)

    def replace(self, interactions_df: DataFrame) -> DataFrame:
        """Overwrite the table with the given rows, unchanged, and return the stored result."""
        id_cols = ["user_id", "song_id"]
        self.table.replace(
            interactions_df, by=[*id_cols, "last_played"], probed=id_cols
        )
        return self.table.read()

    def rows_around(
        self, keys_df: DataFrame, period: tuple[datetime, datetime] | None = None
    ) -> DataFrame:
        """Return the stored rows that :meth:`rows_of` must scan."""
        bounds = {name: name for name in keys_df.columns}
        if period is None:
            return self.table.read_around(keys_df, **bounds)
        since, until = map(moment, period)
        candidates_df = self.table.read_around(
            keys_df, **bounds, last_played=(since, until)
        )
        return candidates_df.filter(
            (col("last_played") >= since) & (col("last_played") < until)
        )

    def rows_of(
        self, keys_df: DataFrame, period: tuple[datetime, datetime] | None = None
    ) -> DataFrame:
        """Return the interactions matching ``keys_df``, which has ``user_id``, ``song_id`` or both.

        ``period`` filters on ``last_played`` (start inclusive, end exclusive). Duplicate keys do
        not duplicate output rows, and null or unknown ids match nothing.
        """
        distinct_keys_df = materialize(keys_df.dropna().distinct())
        candidates_df = self.rows_around(distinct_keys_df, period)
        return skew_join(
            candidates_df, distinct_keys_df, distinct_keys_df.columns, "left_semi"
        ).select(candidates_df.columns)

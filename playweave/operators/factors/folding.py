"""ALS fold-in: update user factors from new plays with item factors fixed, without retraining."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from playweave.operators.factors.model import FactorModel
from playweave.operators.joins import skew_join, union_by_name
from playweave.operators.plays import USER_ITEM_KEYS, build_listening_cells, of_users
from playweave.operators.ranking import add_row_index
from playweave.sources import files
from playweave.sources.scratch import materialize
from playweave.sources.storable import Persistable, write_tables


@dataclass(frozen=True)
class FoldedModel(Persistable):
    """A factor model and the ids of the ``events`` folded in since it was trained.

    Both are saved in one commit. A saved ``FoldedModel`` can be loaded as a :class:`FactorModel`
    and vice versa. Each user's ``factor_state`` is 'unchanged', 'updated' or 'added'.
    """

    factors: FactorModel
    events: DataFrame

    def write(self, spark: SparkSession, path: str) -> None:
        self.factors.write(spark, path)
        write_tables(spark, path, folded_events=self.events)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        factors = FactorModel.read(spark, path)
        events_path = f"{path}/folded_events"
        if files.exists(spark, events_path):
            return cls(factors, spark.read.parquet(events_path))
        users = factors.users.withColumn("factor_state", lit("unchanged"))
        return cls(replace(factors, users=users), spark.range(0).toDF("event_id"))

    def with_plays(self, plays: DataFrame) -> Self:
        """Recompute factors for the users in ``plays``, skipping events already folded in.

        ``plays`` must be deduplicated by event. Plays are added to the model's stored pairs, so
        the history is not reread. Plays of unknown items are ignored, but their users are still
        added. New users are indexed after the existing ones.
        """
        model = self.factors
        new_plays = materialize(plays.join(self.events, "event_id", "left_anti"))
        affected_users = materialize(new_plays.select("user_id").distinct())
        affected_pairs = union_by_name(
            [of_users(model.pairs, affected_users), build_listening_cells(new_plays)]
        )
        interactions = materialize(
            affected_pairs.groupBy(USER_ITEM_KEYS).agg(
                F.sum("confidence").alias("confidence")
            )
        )

        factor_state = when(col("factor_state") == "added", "added").otherwise(
            "updated"
        )
        existing_users = model.users.join(affected_users, "user_id").select(
            "user_id", "idx", factor_state
        )
        max_idx = model.users.agg(coalesce(F.max("idx"), lit(-1))).scalar()
        new_users = add_row_index(
            affected_users.join(model.users, "user_id", "left_anti"), ["user_id"], "idx"
        )
        new_users = new_users.select("user_id", col("idx") + max_idx + 1, lit("added"))
        user_indices = existing_users.union(new_users).toDF(
            "user_id", "idx", "factor_state"
        )
        user_dfs = [
            model.users.join(affected_users, "user_id", "left_anti"),
            model.solve_users(interactions).join(user_indices, "user_id"),
        ]
        pair_dfs = [
            skew_join(model.pairs, affected_users, "user_id", "left_anti"),
            skew_join(
                interactions, model.items.select("item_id"), "item_id", "left_semi"
            ),
        ]
        updated_model = replace(
            model, users=union_by_name(user_dfs), pairs=union_by_name(pair_dfs)
        )
        return type(self)(
            updated_model, self.events.union(new_plays.select("event_id"))
        )

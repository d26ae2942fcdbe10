"""Incrementally add new catalog tracks to a saved content model and its neighbour lists."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from playweave.operators.content import ContentModel
from playweave.operators.joins import union_by_name
from playweave.operators.ranking import rank_order, top_per_group
from playweave.operators.search import open_catalog
from playweave.sources.scratch import materialize, scratch_scope
from playweave.sources.tables import KeyedTable

NEIGHBOUR_COLUMNS = ["track_id", "rank", "similar_track_id", "score"]


def get_neighbour_table(spark: SparkSession, list_dir: str) -> KeyedTable:
    return KeyedTable(spark, list_dir, ["track_id"], bucket_by="track_id")


def initialize_neighbour_lists(
    tracks: DataFrame, model_dir: str, list_dir: str, n: int
) -> None:
    """Fit and save the content model, and store each track's ``n`` nearest neighbours."""
    spark = tracks.sparkSession
    model = ContentModel.standardized(tracks).save(spark, model_dir)
    get_neighbour_table(spark, list_dir).replace(
        _with_list_state(model.catalog.neighbours(n), "unchanged")
    )


def add_new_tracks(tracks: DataFrame, model_dir: str, list_dir: str, n: int) -> None:
    """Add new tracks using the saved model's feature scaling and upsert the affected neighbour lists.

    Existing tracks are compared only with new tracks, and a candidate must score at least as high
    as the current ``n``-th neighbour. The model is saved last, so an interrupted update can be
    retried. Tracks already in the model are ignored.
    """
    spark = tracks.sparkSession
    model = ContentModel.load(spark, model_dir)
    neighbour_table = get_neighbour_table(spark, list_dir)
    with scratch_scope():
        new_vectors = materialize(
            model.applied_to(tracks).vectors.join(model.vectors, "item_id", "anti")
        )
        if new_vectors.isEmpty():
            return
        updated_model = replace(model, vectors=model.vectors.unionByName(new_vectors))
        existing_lists = neighbour_table.read().select(NEIGHBOUR_COLUMNS)
        min_scores = existing_lists.filter(col("rank") == n).select(
            "track_id", col("score").alias("floor")
        )
        existing_vectors = model.vectors.withColumnRenamed("item_id", "track_id")
        existing_vectors = existing_vectors.join(min_scores, "track_id", "left")
        new_matches = (
            open_catalog(new_vectors, cosine=True)
            .top_matches(existing_vectors, "track_id", n)
            .toDF(*NEIGHBOUR_COLUMNS)
        )
        new_matches = materialize(new_matches.withColumn("is_new", lit(True)))

        candidates = union_by_name(
            [existing_lists.join(new_matches, "track_id", "semi"), new_matches]
        )
        candidates = candidates.groupBy("track_id", "similar_track_id").agg(
            F.max("score").alias("score"), bool_or("is_new").alias("is_new")
        )
        merged = materialize(
            top_per_group(
                candidates, ["track_id"], rank_order("score", NEIGHBOUR_COLUMNS[2]), n
            )
        )
        updated_lists = merged.join(merged.filter("is_new"), "track_id", "semi").select(
            NEIGHBOUR_COLUMNS
        )
        added_lists = updated_model.catalog.neighbours(n, only=new_vectors)
        neighbour_table.upsert(
            _with_list_state(updated_lists, "updated").union(
                _with_list_state(added_lists, "added")
            )
        )
        updated_model.save(spark, model_dir)


def _with_list_state(neighbours: DataFrame, state: str) -> DataFrame:
    return neighbours.toDF(*NEIGHBOUR_COLUMNS).withColumn("list_state", lit(state))

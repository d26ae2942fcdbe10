"""Recent listening history per user and the profile page aggregates built from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_sort,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    desc_nulls_last,
    get,
    isnotnull,
    map_from_arrays,
    mode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from playweave.functions.text import display_label
from playweave.operators.joins import skew_join
from playweave.operators.ranking import top_per_group

# Number of history rows the profile page covers, and number of top songs it shows.
PROFILE_ROWS = 50
PROFILE_TOP_SONGS = 10


def get_recent_rows(interactions: DataFrame, n: int) -> DataFrame:
    """Return each user's ``n`` latest rows, ranked from 1 in ``recency``, keeping duplicates."""
    order = [
        desc_nulls_last("last_played"),
        asc("item_id"),
        desc_nulls_last("play_count"),
    ]
    return top_per_group(interactions, ["user_id"], order, n, rank="recency")


def with_labels(
    df: DataFrame, catalog: DataFrame, item_col: str = "item_id"
) -> DataFrame:
    """Add each item's ``genre`` and display ``label``. Uncatalogued items are labelled by id."""
    labels = catalog.select(
        col("item_id").alias(item_col), "genre", display_label().alias("label")
    )
    labelled = skew_join(df, labels, item_col, costly=True)
    return labelled.withColumn("label", coalesce("label", col(item_col).cast("string")))


def with_titles(
    recs: DataFrame, catalog: DataFrame, item_col: str = "item_id"
) -> DataFrame:
    """Add ``title`` and ``artist``, dropping uncatalogued items without re-ranking the rest."""
    titles = catalog.select(col("item_id").alias(item_col), "title", "artist")
    joined = skew_join(recs, titles, item_col, "inner", costly=True)
    return joined.select(*recs.columns, "title", "artist")


def genre_counts(recent: DataFrame) -> DataFrame:
    """Count labelled recent rows by user and genre, regardless of play count."""
    with_genre = recent.dropna(subset="genre")
    return with_genre.groupBy("user_id", "genre").agg(count("*").alias("history_rows"))


def get_most_played_rows(recent: DataFrame, n: int) -> DataFrame:
    """Return each user's top ``n`` recent rows by play count, breaking ties by recency."""
    with_play_count = recent.dropna(subset="play_count")
    return top_per_group(
        with_play_count, ["user_id"], [desc("play_count"), "recency"], n
    )


def build_profile_pages(recent: DataFrame) -> DataFrame:
    """Aggregate labelled recent rows into one row of profile page fields per user."""
    song = struct(col("item_id").alias("song_id"), "play_count", "label").alias("song")
    sortable = struct("play_count", -col("recency"), song)
    ranked = sort_array(
        collect_list(when(isnotnull("play_count"), sortable)), asc=False
    )
    pages = recent.groupBy("user_id").agg(
        count("*").alias("history_rows"),
        size(collect_set("item_id")).cast("bigint").alias("unique_songs"),
        zeroifnull(F.sum("play_count")).alias("total_plays"),
        avg("play_count").alias("mean_plays"),
        mode("genre", deterministic=True).alias("top_genre"),
        collect_list("genre").alias("genres"),
        F.slice(ranked["song"], 1, PROFILE_TOP_SONGS).alias("most_played"),
    )
    derived_cols = {
        "top_song_id": get("most_played", 0)["song_id"],
        "genre_counts": _count_values(col("genres")),
    }
    return pages.withColumns(derived_cols).drop("genres")


def _count_values(values: Column) -> Column:
    distinct = array_sort(array_distinct(values))
    counts = transform(distinct, lambda x: size(values) - size(array_remove(values, x)))
    return map_from_arrays(distinct, counts)

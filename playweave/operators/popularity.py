"""Popularity charts, recommendations for users without history, and the popularity baseline.

A chart is a fixed-length, non-personalized ranking with ``rank``, ``item_id`` and ``score``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    first,
    inline,
    isnull,
    lead,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from playweave.functions.plays import normalize_play_count
from playweave.operators.joins import with_totals
from playweave.operators.plays import of_users
from playweave.operators.ranking import (
    rank_order,
    collect_in_rank_order,
    top_overall,
    top_per_group,
)
from playweave.operators.search import open_catalog
from playweave.sources.scratch import materialize

CHART_KEYS = ["scope", "genre"]
ALL_GENRES_SCOPE = "all"
MAX_ENTRIES_PER_ARTIST = 2


def sum_item_plays(cells: DataFrame) -> DataFrame:
    """Sum ``total_plays`` for each played item."""
    return cells.groupBy("item_id").agg(F.sum("total_plays").alias("total_plays"))


def sum_catalog_plays(catalog: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``total_plays`` to each catalog item, with 0 for unplayed items."""
    return catalog.join(sum_item_plays(cells), "item_id", "left").fillna(
        0, "total_plays"
    )


def most_played(cells: DataFrame, n: int) -> DataFrame:
    """Return a chart of the ``n`` most played items, scored relative to the top item's plays."""
    chart = top_overall(sum_item_plays(cells), rank_order("total_plays"), n)
    max_plays = first("total_plays").over(Window.orderBy("rank"))
    score = when(max_plays > 0, try_divide("total_plays", max_plays)).otherwise(0.0)
    return chart.select("rank", "item_id", "total_plays", score.alias("score"))


def chart_key(genre: Column) -> Column:
    """Build the (``scope``, ``genre``) key of a genre's chart, or of the overall chart for null."""
    scope = when(genre.isNull(), ALL_GENRES_SCOPE).otherwise("genre")
    return struct(scope.alias("scope"), coalesce(genre, lit("")).alias("genre"))


def select_chart_candidates(
    items: DataFrame, max_per_artist: int = MAX_ENTRIES_PER_ARTIST
) -> DataFrame:
    """Select each artist's most played items for the overall chart and for each genre chart."""
    chart_keys = array_distinct(array(chart_key(lit(None)), chart_key(col("genre"))))
    candidates = items.select(inline(chart_keys), "item_id", "artist", "total_plays")
    top_items = top_per_group(
        candidates, [*CHART_KEYS, "artist"], rank_order("total_plays"), max_per_artist
    )
    return top_items.drop("rank")


def build_diverse_charts(
    items: DataFrame, n: int, max_per_artist: int = MAX_ENTRIES_PER_ARTIST
) -> DataFrame:
    """Build an overall chart and one per genre, capping the number of entries per artist."""
    return top_per_group(
        select_chart_candidates(items, max_per_artist),
        CHART_KEYS,
        rank_order("total_plays"),
        n,
    )


def recommend_from_chart(
    users: DataFrame, chart: DataFrame, played: DataFrame | None = None
) -> DataFrame:
    """Recommend the chart to each user, excluding their ``played`` items and re-ranking the rest.

    The chart is attached to each user as a single array, and its fixed length bounds the number
    of played items collected per user.
    """
    target_users, entries = users, col("chart")
    if played is not None:
        exclusions = played.join(
            broadcast(chart.select("item_id")), "item_id", "left_semi"
        )
        exclusions = exclusions.groupBy("user_id").agg(
            collect_set("item_id").alias("heard")
        )
        target_users = users.join(exclusions, "user_id", "left")
        played_ids = coalesce("heard", array())
        entries = F.filter(
            entries, lambda entry: ~array_contains(played_ids, entry["item_id"])
        )
    collected_chart = chart.agg(
        collect_in_rank_order(struct("item_id", "score")).alias("chart")
    )
    return (
        with_totals(target_users, collected_chart)
        .select(*users.columns, posexplode(entries).alias("place", "entry"))
        .select(*users.columns, (col("place") + 1).alias("rank"), "entry.*")
    )


def recommend_popular_unheard(cells: DataFrame, users: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most popular items each user has not played, however many are excluded.

    This runs as a dot-product search in which each item's vector is ``[total_plays]`` and every
    query vector is ``[1.0]``.
    """
    items = sum_item_plays(cells).withColumn(
        "vector", array(col("total_plays").cast("double"))
    )
    queries = users.select("user_id", array(lit(1.0)).alias("vector"))
    catalog = open_catalog(materialize(items), cosine=False)
    return catalog.top_matches(queries, "user_id", n, exclude=of_users(cells, users))


def build_cumulative_charts(history: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` items by cumulative plays as of each date that has plays.

    Running totals never decrease, so an item can be in a later chart only if it ranked in the top
    ``n`` of the items played on its latest play date. Only those candidates are forward-filled
    over their dates without plays, rather than the whole catalog.
    """
    daily_plays = (
        history.dropna(subset="played_at")
        .groupBy("item_id", col("played_at").cast("date").alias("own_date"))
        .agg(F.sum(normalize_play_count()).alias("own_plays"))
    )
    item_window = Window.partitionBy("item_id").orderBy("own_date")
    running_totals = daily_plays.withColumns(
        {
            "total_plays": F.sum("own_plays").over(item_window),
            "next_date": lead("own_date").over(item_window),
        }
    )
    candidates = materialize(
        top_per_group(running_totals, ["own_date"], rank_order("total_plays"), n)
    )
    calendar = candidates.agg(collect_set("own_date").alias("calendar"))

    def is_in_fill_range(date):
        return (date >= col("own_date")) & (
            isnull("next_date") | (date < col("next_date"))
        )

    forward_filled = with_totals(candidates, calendar).withColumn(
        "play_date", explode(F.filter("calendar", is_in_fill_range))
    )
    day_plays = when(col("play_date") == col("own_date"), col("own_plays")).otherwise(0)
    return top_per_group(
        forward_filled, ["play_date"], rank_order("total_plays"), n
    ).select(
        "play_date", "rank", "item_id", "total_plays", day_plays.alias("day_plays")
    )

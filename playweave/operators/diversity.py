"""Intra-list diversity measurement and diversity-aware reranking."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
)

from playweave.functions.numbers import safe_divide, round_score
from playweave.functions.vectors import dot
from playweave.kernels.arrays import as_numpy
from playweave.kernels.diversity import select_mmr
from playweave.operators.content import ContentModel
from playweave.operators.joins import skew_join
from playweave.session import compute_partitions

# Weight of diversity in the MMR score; relevance gets the remainder.
DIVERSITY_WEIGHT = 0.3


def rerank_for_diversity(
    candidates: DataFrame,
    content: ContentModel,
    n: int,
    key: str = "user_id",
    share: float | Column = DIVERSITY_WEIGHT,
) -> DataFrame:
    """Select ``n`` items per list by maximal marginal relevance (Carbonell and Goldstein, 1998).

    Each step trades off a candidate's ``score`` against its maximum cosine similarity to the items
    already selected. ``share`` is the diversity weight and may vary by list. Lists must already be
    truncated to a bounded length. Returns the selected rows with a new ``rank`` and ``mmr_score``.
    """
    payload_cols = [
        name for name in candidates.columns if name not in (key, "rank", "item_id")
    ]
    zero_vector = array_repeat(lit(0.0), len(content.features))
    entry = struct(
        "item_id", *payload_cols, coalesce("vector", zero_vector).alias("vector")
    )
    candidate_lists = (
        skew_join(
            candidates,
            content.vectors.select("item_id", "vector"),
            "item_id",
            costly=True,
        )
        .repartition(compute_partitions(candidates.sparkSession), key)
        .groupBy(key)
        .agg(
            sort_array(collect_list(entry)).alias("entries"),
            F.max(lit(share)).alias("share"),
        )
    )

    @arrow_udf("array<struct<place: int, mmr_score: double>>")
    def select_mmr_udf(
        relevances: pa.Array, vectors: pa.Array, diversity_weights: pa.Array
    ) -> pa.Array:
        return select_mmr(relevances, vectors, as_numpy(diversity_weights), n)

    def lookup_entry(selection):
        selected_entry = col("entries")[selection["place"]].dropFields("vector")
        return selected_entry.withField("mmr_score", selection["mmr_score"])

    return (
        candidate_lists.withColumn(
            "picks", select_mmr_udf("entries.score", "entries.vector", "share")
        )
        .select(
            key, posexplode(transform("picks", lookup_entry)).alias("turn", "entry")
        )
        .select(key, (col("turn") + 1).alias("rank"), "entry.*")
    )


def measure_diversity(
    recommendations: DataFrame, content: ContentModel, key: str = "user_id"
) -> DataFrame:
    """Compute each list's ``list_length`` and ``diversity`` (mean pairwise cosine distance).

    No self-join is needed: the sum of cosines over all ordered pairs equals the squared norm of
    the summed unit vectors, minus the number of unit vectors.
    """
    norm = sqrt(dot("vector", "vector"))
    items = content.vectors.select("item_id", "vector", norm.alias("length"))
    entries = skew_join(
        recommendations.select(key, "item_id"), items, "item_id", costly=True
    )
    feature_indices = range(len(content.features))
    component_sums = [
        F.sum(safe_divide(col("vector")[i], "length")) for i in feature_indices
    ]
    cosine_sum = sum(total * total for total in component_sums) - count_if(
        col("length") > 0
    )
    num_ordered_pairs = count("*") * (count("*") - 1)
    diversity = round_score(
        safe_divide(num_ordered_pairs - cosine_sum, num_ordered_pairs)
    )
    return entries.groupBy(key).agg(
        count("*").alias("list_length"), diversity.alias("diversity")
    )

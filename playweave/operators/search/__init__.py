"""Top-k vector search by dot product or cosine similarity.

Used by every recommender and nearest-neighbour list. Query-item pairs are never materialized as
rows: tasks score them in small matrices and emit only each query's top matches.
"""

from pyspark.sql import DataFrame

from playweave.operators.search.blocks import Blocks
from playweave.operators.search.broadcast import BroadcastCatalog
from playweave.operators.search.catalog import CatalogSize, VectorCatalog
from playweave.operators.search.partitioned import PartitionedCatalog
from playweave.session import BROADCAST_BYTES, BROADCAST_ITEMS

__all__ = ["Blocks", "PartitionedCatalog", "VectorCatalog", "open_catalog"]


def open_catalog(
    items_df: DataFrame,
    cosine: bool,
    group: str | None = None,
    recall: float | None = None,
    blocks: Blocks | None = None,
) -> VectorCatalog:
    """Build a reusable search catalog from items (``item_id``, ``vector``).

    The catalog is broadcast if its measured size is within the broadcast limits, and partitioned by
    vector direction otherwise. Both strategies return the same exact results. With ``recall``, the
    catalog is always partitioned and each query probes only enough blocks to reach that target
    recall. With ``group``, queries match only items with the same value in that column. Pass the
    ``blocks`` of an earlier catalog with the same items and metric to skip the partitioning step.
    """
    if recall is not None and not 0 < recall <= 1:
        raise ValueError(f"recall must be above 0 and at most 1, not {recall}")
    if group is None:
        items_df = items_df.select("item_id", "vector")
    else:
        items_df = items_df.select("item_id", "vector", items_df[group].alias("group"))
        items_df = items_df.dropna(subset="group")

    spark = items_df.sparkSession
    size = CatalogSize.measure(items_df)
    can_broadcast = size.items <= BROADCAST_ITEMS.of(
        spark
    ) and size.bytes <= BROADCAST_BYTES.of(spark)
    if size.items == 0 or (can_broadcast and recall is None):
        return BroadcastCatalog(items_df, cosine, size)
    return PartitionedCatalog(items_df, cosine, size, recall, blocks)

"""Vector search over a catalog small enough to broadcast to every executor."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from playweave.kernels.scoring import build_item_block
from playweave.operators.search.catalog import CatalogSize, VectorCatalog
from playweave.session import compute_partitions


class BroadcastCatalog(VectorCatalog):
    """Scores query batches against a broadcast copy of the items, in time linear in the queries.

    The catalog size limit also bounds each query's exclusion set, because ids that are not in the
    catalog are filtered out before the sets are aggregated.
    """

    def __init__(self, items: DataFrame, cosine: bool, size: CatalogSize):
        super().__init__(items, cosine, size)
        self._shared = self.spark.sparkContext.broadcast({"items": items.toArrow()})

    def _search(self, queries_df: DataFrame, exclude: DataFrame | None) -> DataFrame:
        if exclude is not None:
            item_ids_df = broadcast(self.items.select("item_id"))
            exclude = self._gathered(exclude.join(item_ids_df, "item_id", "left_semi"))
        broadcast_items = self._shared
        cosine = self.cosine

        def score_batches(batches):
            for batch in batches:
                # Workers reuse the broadcast value across tasks, so each builds the block once.
                if "block" not in (cache := broadcast_items.value):
                    cache["block"] = build_item_block(cache["items"], cosine)
                yield from cache["block"].best_matches(pa.table(batch)).to_batches()

        repartitioned_df = queries_df.repartition(
            compute_partitions(self.spark), "query_id"
        )
        with_exclusions_df = self._with_exclusions(repartitioned_df, exclude)
        return with_exclusions_df.mapInArrow(
            score_batches, self._match_schema(queries_df)
        )

"""Corpus table schemas and a helper for joining small results back to large text tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from playweave.session import Threshold
from playweave.sources.schemas import TableSpec
from playweave.sources.scratch import materialize

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = TableSpec("labels", {"doc_id": "bigint", "toxic": "int"})
BENCHMARK = TableSpec("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = TableSpec("pages", {"page_id": "bigint", "url": "string"})
EMBEDDINGS = TableSpec(
    "embeddings", {"vec_id": "bigint", "embedding": "array<float>", "label": "bigint"}
)
CONVERSATIONS = TableSpec(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)

BROADCAST_IDS = Threshold("spark.playweave.corpus.broadcastIds", 1_000_000)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Materialize a narrow numeric DataFrame for joining to a much larger table.

    If rows times columns is at most ``BROADCAST_IDS``, add a broadcast hint to avoid shuffling the
    larger table. Otherwise the join shuffles both sides.
    """
    materialized = materialize(ids)
    num_values = materialized.count() * len(materialized.columns)
    return (
        broadcast(materialized)
        if num_values <= BROADCAST_IDS.of(ids.sparkSession)
        else materialized
    )

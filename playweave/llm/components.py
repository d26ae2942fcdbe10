"""Connected components by alternating star operations (Kiveris et al., 2014)."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from playweave.llm.kernels.forests import find_component_roots
from playweave.operators.joins import skew_join
from playweave.sources.scratch import ScratchTable

EDGES_PER_BATCH = 1_000_000


def connected_components(
    input_edges: DataFrame, edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    ``input_edges`` has two non-null integer columns. Each iteration partitions the edges by their
    larger endpoint, so that the hub of a giant component does not cause skew, and contracts them to
    stars in bounded batches. Joins then point each edge at its root's root. Both steps preserve
    the components, and the number of iterations is logarithmic in the component size.
    """
    edges = input_edges.toDF("node", "root")
    previous_table = None
    while True:
        oriented = edges.selectExpr(
            "greatest(node, root) AS node", "least(node, root) AS root"
        )
        table = ScratchTable(
            _contract_edges(oriented.hint("rebalance", "node"), edges_per_batch)
        )
        if previous_table:
            previous_table.drop()
        if _is_star_forest(table.rows):
            return table.rows
        edges = _compress_paths(table.rows)
        previous_table = table


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Link each node and its other roots to its smallest root, then apply pointer jumping once."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    other_roots = skew_join(edges, min_roots, "node", "inner").filter(
        "root != smallest"
    )
    merged = min_roots.union(other_roots.select("root", "smallest")).toDF(
        "node", "root"
    )
    with_grandparents = skew_join(
        merged, min_roots.toDF("root", "above"), "root", costly=True
    )
    return with_grandparents.select(
        "node", coalesce("above", "root").alias("root")
    ).distinct()


def _contract_edges(edges: DataFrame, edges_per_batch: int) -> DataFrame:
    def contract_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.Table.from_batches(buffer).columns
        return pa.record_batch(
            [*find_component_roots(*(column.to_numpy() for column in endpoints))],
            ["node", "root"],
        )

    def contract(batches):
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_batch:
                yield contract_buffer(buffer)
                buffer = []
        if buffer:
            yield contract_buffer(buffer)

    return edges.mapInArrow(contract, "node bigint, root bigint")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has exactly one root and that no root has a root of its own."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_node", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_node").alias("is_node"), count("*").alias("links")
    )
    return degrees.filter("is_node = 1 AND links > 1").count() == 0

"""Connected components over integer node IDs, using local union-find and pointer jumping.

Each edge points from a ``node`` to a ``parent`` with a smaller ID. An iteration redirects each edge
to its smallest grandparent, repartitions by node, and collapses each task's edges into star graphs.
Merging whole batches converges in fewer iterations than updating individual edges, and each
iteration materializes only one table. Edges are never grouped by parent, so the root of a large
component does not become a hot key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.llm.workers import ship_package
from parcelpace.storage.scratch import materialize

EDGE_SCHEMA = "node bigint, parent bigint"


def build_star_edges(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Build an edge from each non-root node to its root, the first node in its component.

    ``left`` and ``right`` hold the input edge endpoints as indices into ``nodes``.
    """
    parents = np.arange(len(nodes))
    while (unmerged := parents[left] != parents[right]).any():
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    is_child = nodes != nodes[parents]
    return pa.record_batch(
        {"node": nodes[is_child], "parent": nodes[parents[is_child]]}
    )


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse each batch of edges into star graphs. Input must be sorted by node."""
    carryover = build_star_edges(*[np.empty(0, np.int64)] * 3)
    for batch in filter(len, batches):
        endpoints = np.concatenate(
            pa.concat_batches([carryover, batch.cast(carryover.schema)]).columns
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        merged = build_star_edges(nodes, *indices.reshape(2, -1))
        # The node with the largest ID may have more edges in the next batch.
        carryover = merged[-1:]
        yield merged[:-1]
    yield carryover


def _merge_edges(edges: DataFrame) -> DataFrame:
    sorted_edges = edges.repartition("node").sortWithinPartitions("node", "parent")
    return materialize(sorted_edges.mapInArrow(_merge_locally, EDGE_SCHEMA))


def _jump_pointers(edges: DataFrame) -> DataFrame:
    # Join on an aggregate instead of the grouping key so Spark can split skewed partitions.
    lookup = edges.groupBy("node").agg(
        F.min("node").alias("parent"), F.min("parent").alias("next")
    )
    joined = edges.join(lookup.drop("node"), "parent", "left")
    return joined.select("node", F.coalesce("next", "parent").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has a single parent, treating each parent as its own parent."""
    assignments = edges.select(
        F.explode(F.array("node", "parent")).alias("node"), "parent"
    )
    flagged = assignments.groupBy("node").agg(
        (F.min("parent") < F.max("parent")).alias("disputed")
    )
    return flagged.filter("disputed").count() == 0


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node ID in its connected component (``parent``).

    The input is an edge list with two integer columns. Root nodes have no output row of their own.
    """
    ship_package(pairs.sparkSession)
    endpoints = F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias(
        "parent"
    )
    edges = _merge_edges(pairs.select(*endpoints).filter("node != parent"))
    while not _is_star_forest(edges):
        edges = _merge_edges(_jump_pointers(edges))
    return edges.distinct()

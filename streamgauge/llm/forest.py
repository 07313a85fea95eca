"""Connected components over integer node ids, computed mostly within partitions."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streamgauge.llm.tasks import Batches, map_partitions
from streamgauge.operators.graphs import components

LINKS_PER_TASK = 2_000_000


def connected_components(edges: DataFrame, max_edges: int) -> DataFrame:
    """Map each `node` to the lowest id in its `component`, omitting that root node itself.

    Each task first reduces its partition of the edges to star graphs with the same connectivity.
    If there are multiple partitions, distributed star contraction then merges the results.
    """
    n_partitions = max(1, ceil(max_edges / LINKS_PER_TASK))
    stars = map_partitions(
        edges.repartition(n_partitions),
        _build_star_edges,
        "node bigint, component bigint",
    )
    return stars if n_partitions == 1 else components(stars.toDF("source", "target"))


def _build_star_edges(batches: Batches) -> Batches:
    edges = [np.column_stack(batch.columns) for batch in batches]
    nodes, edges = np.unique(
        np.vstack([np.empty((0, 2), np.int64), *edges]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
    is_leaf = roots != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_leaf], "component": nodes[roots[is_leaf]]})

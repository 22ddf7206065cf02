"""Connected components by iterative graph contraction. The driver collects only an edge count per iteration."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    nvl,
    size,
    sort_array,
    struct,
)

from sluicebox.llm.arrays import mix64
from sluicebox.llm.batches import Batches
from sluicebox.llm.scratch import Materializer

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, materialize: Materializer, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` and its `component`, which is labelled with the id of one of its nodes.

    `edges` must be a materialized table with two long columns. Each task contracts its edges into star graphs.
    When a node is assigned several roots, they are linked by edges in the next iteration, where only roots remain.
    Roots are chosen by pseudo-random priority, so even a long chain converges in few iterations, and a high-degree
    node produces only one row per task.
    """
    levels, edge_count = [], edges.count()
    while edge_count or not levels:
        coalesced_edges = edges.coalesce(max(1, math.ceil(edge_count / edges_per_task)))
        stars = coalesced_edges.mapInArrow(
            partial(_contract_edges, edges_per_task),
            "node long, priority long, root long",
        )
        roots = sort_array(collect_set(struct("priority", "root")))["root"]
        level = materialize(stars.groupBy("node").agg(roots.alias("roots")))
        levels.append(level.select("node", col("roots")[0].alias("component")))
        edges = level.select(
            col("roots")[0], explode(F.slice("roots", 2, size("roots")))
        ).distinct()
        edge_count = edges.count()

    labels = levels.pop()
    for level in reversed(levels):
        parent_labels = labels.toDF("component", "merged")
        labels = level.join(parent_labels, "component", "left").select(
            "node", nvl("merged", "component").alias("component")
        )
    return labels


def _contract_edges(edges_at_once: int, batches: Batches) -> Batches:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= edges_at_once:
            yield _contract_to_stars(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _contract_to_stars(pa.concat_batches(buffer))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    hashes = mix64(endpoints.view(np.uint64)).view(np.int64)
    priorities, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    root = np.arange(len(first_indices))
    left, right = node_indices.reshape(2, -1)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return pa.record_batch(
        {"node": nodes, "priority": priorities[root], "root": nodes[root]}
    )

"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.lookup import adaptive_skew_join
from touchline.scratch import materialize, materialize_with_metrics
from touchline.settings import TASK_ROWS


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the edges `(a, b)` with its `component`, the smallest node id reachable from it.

    Each iteration merges every node into its lowest-ranked neighbour. Nodes are ranked by id in the first iteration
    and in a new random order in each later one, so the iteration count is logarithmic in the node count even on a path
    graph. Edges of high-degree nodes are only aggregated or joined, never collected. Iteration stops once the
    contracted graph's edges fit in a single task.
    """
    merge_maps: list[DataFrame] = []
    while True:
        merge_maps.append(
            materialize(_select_merge_targets(edges, step=len(merge_maps)))
        )
        edges, metrics = materialize_with_metrics(
            _contract_edges(edges, merge_maps[-1]), edges=F.count("*")
        )
        if metrics["edges"] <= TASK_ROWS.of(edges.sparkSession):
            break

    label_maps = list(merge_maps)
    if metrics["edges"]:
        label_maps.append(
            edges.coalesce(1).mapInArrow(
                _resolve_components_locally, "node long, component long"
            )
        )
    labels = label_maps.pop()
    for merge_map in reversed(label_maps):
        labels = _relabel_components(
            merge_map, labels.selectExpr("node AS component", "component AS label")
        )
    if len(merge_maps) == 1:
        return labels
    labels = materialize(labels)
    return _relabel_components(
        labels, labels.groupBy("component").agg(F.min("node").alias("label"))
    )


def local_connected_components(
    num_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node id for each node 0 to `num_nodes` - 1 of an in-memory graph."""
    parents = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        a, b = parents[a], parents[b]
        a, b = a[a != b], b[a != b]
    return parents


def _select_merge_targets(edges: DataFrame, step: int) -> DataFrame:
    rank_sql = f"xxhash64({step}, {{}})" if step else "{}"
    candidates_df = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if({rank_sql.format('a')} < {rank_sql.format('b')}, a, b) AS c",
    )
    return candidates_df.groupBy("node").agg(
        F.expr(f"min_by(c, {rank_sql.format('c')}) AS component")
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = adaptive_skew_join(
            edges, merge_map.toDF(endpoint, f"new_{endpoint}"), endpoint
        )
    return (
        edges.selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .filter("a < b")
        .distinct()
    )


def _relabel_components(labels: DataFrame, label_map: DataFrame) -> DataFrame:
    joined_df = adaptive_skew_join(labels, label_map, "component", "left")
    return joined_df.selectExpr("node", "coalesce(label, component) AS component")


def _resolve_components_locally(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    yield pa.record_batch(
        {
            "node": nodes,
            "component": nodes[
                local_connected_components(len(nodes), *np.split(endpoints, 2))
            ],
        }
    )

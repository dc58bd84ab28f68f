"""Connected components for graphs of any size and diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse import settings, storage
from weirhouse.operators.joins import join_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with ``component``, the id of a node in its component.

    Edges are pairs of 64-bit ids ``a``, ``b``. The graph is contracted until it fits in one task, by mapping each node
    to the node with the smallest hash among itself and its neighbours. Each iteration removes a roughly constant
    fraction of the nodes, even on a long chain where label propagation would need one iteration per edge.
    """
    max_task_edges = settings.MAX_TASK_EDGES.get(edges.sparkSession)
    edges = storage.materialize(_normalize_edges(edges))
    contractions = []
    while edges.count() > max_task_edges:
        incident_edges = edges.selectExpr("explode(array(a, b)) AS node", "a", "b")
        rank_a, rank_b = (
            F.struct(
                F.xxhash64(endpoint, F.lit(len(contractions))),
                F.col(endpoint).alias("id"),
            )
            for endpoint in "ab"
        )
        node_mapping = incident_edges.groupBy("node").agg(
            F.min(F.least(rank_a, rank_b))["id"].alias("into")
        )
        contractions.append(storage.materialize(node_mapping))
        for endpoint in "ab":
            remapped_edges = join_lookup(
                edges, contractions[-1].withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = remapped_edges.drop(endpoint).withColumnRenamed("into", endpoint)
        edges = storage.materialize(_normalize_edges(edges))

    labels = edges.coalesce(1).mapInArrow(
        _label_in_memory, "node bigint, component bigint"
    )
    for node_mapping in reversed(contractions):
        labelled_nodes = join_lookup(
            node_mapping, labels.withColumnRenamed("node", "into"), ["into"], "left"
        )
        labels = labelled_nodes.select(
            "node", F.coalesce("component", "into").alias("component")
        )
    return storage.materialize(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _label_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    edges = edges.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})

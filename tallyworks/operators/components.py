"""Connected components by iterative graph contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.keyed import join_summary
from tallyworks.session import materialize

# Number of edges a task buffers in memory. Larger partitions are processed in multiple batches.
LINK_BATCH_SIZE = 2_000_000


def connected_components(
    edges: DataFrame, links_at_a_time: int = LINK_BATCH_SIZE
) -> DataFrame:
    """Find the connected components of the undirected graph ``edges`` (columns ``a`` and ``b``).

    Returns ``node``, ``cluster_id`` (the component's lowest node) and ``cluster_size``. A node with
    only a self-loop forms a component of size one.

    In each iteration, every task finds the local components of its own partition. When two tasks
    assign a node different roots, those roots are connected in the next, smaller graph. Roots are
    chosen by hash, so the graph shrinks by a constant factor regardless of topology, and the number
    of iterations is logarithmic. No task needs an entire component or all edges of one node. Once
    at most ``links_at_a_time`` edges remain, a single task processes the rest of the graph.
    """
    levels = []
    edges = edges.select("a", "b").distinct()
    for seed in count():
        # Range partitioning co-locates a node's edges but can still split a high-degree node.
        symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        partitioned_edges = symmetric_edges.repartitionByRange(
            "a", "b"
        ).sortWithinPartitions("a", "b")
        local_roots = materialize(
            _find_local_roots(partitioned_edges, seed, links_at_a_time)
        )
        roots = local_roots.groupBy("node").agg(F.min("proposed").alias("leader"))
        levels.append(roots)
        edges = materialize(
            join_summary(local_roots, roots, ["node"], "inner")
            .filter("proposed != leader")
            .selectExpr("proposed AS a", "leader AS b")
            .distinct()
        )
        if edges.count() <= links_at_a_time:
            break

    assignments = _find_local_roots(edges.repartition(1), seed, links_at_a_time).toDF(
        "node", "leader"
    )
    for level in reversed(levels):
        final_roots = assignments.selectExpr("node AS leader", "leader AS final")
        assignments = materialize(
            join_summary(level, final_roots, ["leader"]).selectExpr(
                "node", "coalesce(final, leader) AS leader"
            )
        )
    clusters = assignments.groupBy("leader").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return join_summary(assignments, clusters, ["leader"], "inner").drop("leader")


def _find_local_roots(edges: DataFrame, seed: int, links_at_a_time: int) -> DataFrame:
    """Run union-find on each task's edge batches, returning each node's local root per batch."""

    # Self-contained, so executors don't need this package installed.
    def contract_partition(batches):
        import numpy as np
        import pyarrow as pa

        def find_roots(edge_batches):
            table = pa.Table.from_batches(edge_batches)
            endpoints = pa.concat_arrays(
                table["a"].chunks + table["b"].chunks
            ).dictionary_encode()
            codes = endpoints.indices.to_numpy()
            node_hashes = np.empty(len(endpoints.dictionary), np.int64)
            node_hashes[codes] = np.concatenate([table["a_draw"], table["b_draw"]])
            hash_order = np.argsort(node_hashes)
            a, b = np.split(np.argsort(hash_order)[codes], 2)

            parent = np.arange(len(hash_order))
            while (is_unmerged := a != b).any():
                a, b = a[is_unmerged], b[is_unmerged]
                np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
                while not np.array_equal(grandparent := parent[parent], parent):
                    parent = grandparent
                a, b = parent[a], parent[b]
            nodes = endpoints.dictionary.take(hash_order)
            return pa.record_batch({"node": nodes, "proposed": nodes.take(parent)})

        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= links_at_a_time:
                yield find_roots(buffer)
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield find_roots(buffer)

    node_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.selectExpr(
        "*", *(f"xxhash64({seed}, {endpoint}) AS {endpoint}_draw" for endpoint in "ab")
    )
    return hashed_edges.mapInArrow(
        contract_partition, f"node {node_type}, proposed {node_type}"
    )

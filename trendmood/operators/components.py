"""Connected components of a graph given as an edge list.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014, which in practice converges in a logarithmic number of iterations even for long chains. Each task also
contracts its own partition's edges, like a map-side combiner, which resolves most components immediately.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmood import settings
from trendmood.operators.lookup import Lookup
from trendmood.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two string or two bigint columns. Root nodes get no row of their own.
    """
    parent_edges = materialize(_contract_local_components(edges))
    while True:
        node_stats = _summarize_nodes(parent_edges)
        if node_stats.table.filter("n_parents > 0 AND degree > 1").isEmpty():
            return parent_edges.withColumnRenamed("parent", "root")
        parent_edges = materialize(_large_star(parent_edges, node_stats))
        parent_edges = materialize(
            _contract_local_components(
                _small_star(parent_edges, _summarize_nodes(parent_edges))
            )
        )


def _summarize_nodes(edges: DataFrame) -> Lookup:
    """Compute each node's smallest neighbour (``least``, including itself), degree and parent count.

    A parent is always smaller than its child.
    """
    endpoints = edges.selectExpr(
        "stack(2, node, parent, parent, parent) AS (node, neighbour)"
    )
    node_stats = endpoints.groupBy("node").agg(
        F.min("neighbour").alias("least"),
        F.count("*").alias("degree"),
        F.expr("count_if(neighbour < node) AS n_parents"),
    )
    return Lookup.measure(materialize(node_stats), ["node"], "degree")


def _large_star(edges: DataFrame, node_stats: Lookup) -> DataFrame:
    """Reparent each node's children to its smallest neighbour."""
    return (
        node_stats.renamed({"node": "parent"})
        .attach(edges)
        .selectExpr("node", "least AS parent")
        .distinct()
    )


def _small_star(edges: DataFrame, node_stats: Lookup) -> DataFrame:
    """Reparent each node and its other parents to its smallest parent."""
    return (
        node_stats.attach(edges)
        .selectExpr("if(parent = least, node, parent) AS node", "least AS parent")
        .distinct()
    )


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Run union-find within each partition, linking every node to the smallest node in its local component."""
    max_nodes = settings.group_rows(edges.sparkSession)
    node_type = edges.dtypes[0][1]

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        def flush() -> pa.RecordBatch:
            edge_batch = pa.record_batch(
                {"node": list(parents), "parent": [find_root(node) for node in parents]}
            )
            parents.clear()
            return edge_batch

        for batch in batches:
            for src, dst in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                min_root, max_root = sorted((find_root(src), find_root(dst)))
                if min_root != max_root:
                    parents[max_root] = min_root
                    if len(parents) >= max_nodes:
                        yield flush()
        if parents:
            yield flush()

    return edges.mapInArrow(contract_partition, f"node {node_type}, parent {node_type}")

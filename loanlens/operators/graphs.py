"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Every iteration is checkpointed, and every join uses the skew-aware :func:`lookup`, so even a hub connected to a
third of all nodes doesn't overload a task.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.lookup import lookup
from loanlens.sources.scratch import checkpoint, checkpoint_to_table

_ROW_OVERHEAD_BYTES = 64


def find_roots(parents: DataFrame) -> DataFrame:
    """Follow ``parent`` from every ``node`` (unique, not null) and return ``node``, ``root`` and ``has_loop``.

    A path ends at a node whose parent is null or unknown. If it reaches a cycle instead, its root is the
    smallest node in that cycle.
    """
    table_bytes = _estimate_max_bytes(parents, ids_per_row=3)
    known_nodes = parents.select(
        F.col("node").alias("parent"), F.lit(True).alias("is_known")
    )
    joined = checkpoint(
        lookup(parents, known_nodes, ["parent"], table_bytes=table_bytes)
    )
    roots = joined.filter("is_known IS NULL").selectExpr(
        "node", "node AS root", "false AS has_loop"
    )

    resolved = []
    unresolved = joined.filter("is_known").selectExpr(
        "node",
        "parent AS ancestor",
        "parent AS smallest",
        "false AS has_loop",
        "false AS is_settled",
    )
    while not unresolved.isEmpty():
        extended = checkpoint(
            _double_paths(
                unresolved, reduce(DataFrame.union, resolved, unresolved), table_bytes
            )
        )
        resolved.append(extended.filter("is_settled"))
        unresolved = extended.filter("NOT is_settled")
    return reduce(
        DataFrame.union,
        (paths.select("node", "ancestor", "has_loop") for paths in resolved),
        roots,
    )


def _double_paths(
    unresolved: DataFrame, paths: DataFrame, table_bytes: int
) -> DataFrame:
    """Extend each path by the path of its last node, ``ancestor`` (pointer jumping). A node without a path is a root.

    If both halves have the same smallest node, the path has visited that node twice. It has therefore
    traversed a full cycle, and that node is the cycle's minimum.
    """
    ancestor_paths = paths.selectExpr(
        "node AS ancestor", "struct(ancestor, smallest, has_loop, is_settled) AS onward"
    )
    closes_cycle = "(NOT onward.is_settled AND onward.smallest = smallest)"
    return lookup(
        unresolved, ancestor_paths, ["ancestor"], table_bytes=table_bytes
    ).selectExpr(
        "node",
        f"IF({closes_cycle}, smallest, coalesce(onward.ancestor, ancestor)) AS ancestor",
        "least(smallest, onward.smallest) AS smallest",
        f"coalesce(onward.has_loop OR {closes_cycle}, false) AS has_loop",
        f"coalesce(onward.is_settled OR {closes_cycle}, true) AS is_settled",
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component``, given undirected edges between ``node`` and ``other``.

    A component's id is its smallest node. This is the alternating large-star/small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never increases the edge count.
    """
    # Each edge set is read several times. Table scans get tasks by data size; checkpoints get one per shuffle partition.
    edges = checkpoint_to_table(
        _to_distinct_edges(
            links.selectExpr(
                "greatest(node, other) AS high", "least(node, other) AS low"
            )
        ),
        "edges",
    )
    table_bytes = 2 * _estimate_max_bytes(edges, ids_per_row=2)
    while not _is_star_forest(edges):
        edges = checkpoint_to_table(_large_star(edges, table_bytes), "edges")
        edges = checkpoint_to_table(_small_star(edges, table_bytes), "edges")
    roots = edges.select("low").distinct()
    return edges.union(roots.select("low", "low")).toDF("node", "component")


def _large_star(edges: DataFrame, table_bytes: int) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour, if that is smaller than the node."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    joined = lookup(edges, min_neighbours, ["low"], table_bytes=table_bytes)
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame, table_bytes: int) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = lookup(edges, min_neighbours, ["high"], table_bytes=table_bytes)
    return _to_distinct_edges(
        joined.selectExpr("IF(low = smallest, high, low) AS high", "smallest AS low")
    )


def _to_distinct_edges(pairs: DataFrame) -> DataFrame:
    return pairs.filter("high != low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_high) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def _estimate_max_bytes(ids: DataFrame, ids_per_row: int) -> int:
    """Return an upper bound on the size of a table with as many rows as ``ids`` and ``ids_per_row`` of its ids in each."""
    max_id_length = F.max(
        F.greatest(
            *(F.octet_length(F.col(name).cast("string")) for name in ids.columns)
        )
    )
    row_count, id_bytes = ids.agg(F.count("*"), max_id_length).first()
    return row_count * (ids_per_row * (id_bytes or 0) + _ROW_OVERHEAD_BYTES)

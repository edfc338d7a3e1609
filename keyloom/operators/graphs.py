"""Connected components and shortest paths for large, high-diameter undirected graphs.

Both operators iterate with joins and aggregations, materializing the remaining work after each
iteration until none is left. The same algorithm is used regardless of graph size.

Edges are given as columns ``a`` and ``b`` of the same type. Node degree is unbounded: no step
collects a node's neighbours, and joins on nodes use a size-checked broadcast or a salted shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.plans.lineage import materialize
from keyloom.plans.skew import LookupTable, lookup_join

_LEAF_PRUNING_ROUNDS = 3
_LEVELS_PER_PRUNING = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-isolated node, where ``root`` identifies its component.

    Each iteration merges every node into its lowest-hash neighbour. Reseeding the hash each time
    shrinks the graph by a constant factor, regardless of its diameter (randomised contraction).
    """
    edges = materialize(edges.select("a", "b").filter("a <> b"))
    contractions: list[LookupTable] = []
    while not contractions or not edges.isEmpty():
        contractions.append(
            LookupTable.stored(_min_hash_neighbours(edges, seed=len(contractions)))
        )
        edges = _relabel(_relabel(edges, "a", contractions[-1]), "b", contractions[-1])
        canonical_edges = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize(canonical_edges.filter("a <> b").distinct())

    roots = contractions[0].rows
    for contraction in contractions[1:]:
        roots = _relabel(roots, "root", contraction)
    return materialize(roots)


def shortest_path_lengths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``node, hops`` for every node reachable from the ``node`` column of ``sources``.

    A degree-one node is one hop beyond its neighbour and lies on no other shortest path. These
    leaves make up most of a hierarchy, so they are pruned before the search and reattached after.
    """
    sources = LookupTable.stored(
        sources.select("node", F.lit(0).alias("hops")).distinct()
    )
    directed_edges = materialize(_symmetrize_edges(edges).distinct())
    leaf_layers = []
    for _ in range(_LEAF_PRUNING_ROUNDS):
        degrees = directed_edges.groupBy("a").agg(
            F.count("*").alias("links"), F.min("b").alias("b")
        )
        leaves = sources.selecting("node AS a").join(
            degrees.filter("links = 1"), ["a"], "left_anti"
        )
        leaf_layers.append(materialize(leaves.select("a", "b")))
        directed_edges = materialize(
            directed_edges.join(
                _symmetrize_edges(leaf_layers[-1]), ["a", "b"], "left_anti"
            )
        )

    distances = [
        materialize(_breadth_first_search(directed_edges, sources).hint("rebalance"))
    ]
    for leaves in reversed(leaf_layers):
        attached = lookup_join(
            leaves, _union(distances).withColumnRenamed("node", "b"), ["b"]
        )
        distances.append(
            materialize(attached.selectExpr("a AS node", "hops + 1 AS hops"))
        )
    return _union(distances)


def _breadth_first_search(edges: DataFrame, sources: LookupTable) -> DataFrame:
    """Run a level-synchronous BFS until the frontier is empty.

    A node's neighbours are in the same, previous or next level, so only two levels are checked
    for visited nodes. Outgoing edges of earlier levels are pruned as the search proceeds.
    """
    frontier, levels = sources, [sources.rows]
    while frontier.size:
        neighbours = frontier.selecting("node AS a").join(edges, ["a"], "left_semi")
        neighbours = neighbours.select(
            F.col("b").alias("node"), F.lit(len(levels)).alias("hops")
        )
        min_hops = (
            _union([neighbours, *levels[-2:]])
            .groupBy("node")
            .agg(F.min("hops").alias("hops"))
        )
        frontier = LookupTable.stored(min_hops.filter(F.col("hops") == len(levels)))
        levels.append(frontier.rows)
        if len(levels) % _LEVELS_PER_PRUNING == 0:
            visited = _union(levels[-_LEVELS_PER_PRUNING - 1 : -1]).selectExpr(
                "node AS a"
            )
            edges = materialize(lookup_join(edges, visited, ["a"], "left_anti"))
    return _union(levels)


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    src, dst = (
        F.struct(F.xxhash64(F.lit(seed), col), F.col(col).alias("id")) for col in "ab"
    )
    min_hash_node = F.min(F.least(src, dst))["id"]
    return (
        _symmetrize_edges(edges)
        .groupBy(F.col("a").alias("node"))
        .agg(min_hash_node.alias("root"))
    )


def _relabel(df: DataFrame, column: str, roots: LookupTable) -> DataFrame:
    """Replace nodes with their roots. A shuffle join is materialized since the next join samples it."""
    joined = roots.selecting(f"node AS {column}", "root AS _root").join(
        df, [column], "left"
    )
    relabelled = joined.withColumn(column, F.coalesce("_root", column)).select(
        df.columns
    )
    return relabelled if roots.is_small else materialize(relabelled)

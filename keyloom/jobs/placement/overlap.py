"""Similarity and connected components of pkcs, based on shared orgs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.graphs import connected_components
from keyloom.operators.records import drop_incomplete_records
from keyloom.operators.sets import find_similar_sets
from keyloom.plans.lineage import materialize
from keyloom.plans.skew import lookup_join
from keyloom.sources.tables import read_records


def similar_pkcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pkc pairs whose org sets have Jaccard similarity >= 0.5, e.g. a cluster and its successor."""
    pairs = find_similar_sets(
        _read_distinct_placements(spark, data_dir), "pkc", "org", threshold=0.5
    )
    return pairs.toDF("pkc_a", "pkc_b", "shared_orgs", "similarity")


def find_placement_components(placements: DataFrame) -> DataFrame:
    """Find the connected components of the org-pkc graph, each labeled with its minimum pkc.

    Each org adds edges from one of its pkcs, the *anchor*, to the rest. Components are computed
    on this much smaller pkc-only graph, and each org is then assigned its anchor's component.
    """
    placements = materialize(placements)
    anchors = materialize(placements.groupBy("org").agg(F.min("pkc").alias("anchor")))
    edges = lookup_join(placements, anchors, ["org"]).selectExpr(
        "anchor AS a", "pkc AS b"
    )
    roots = connected_components(edges.distinct()).withColumnRenamed("node", "anchor")

    pkcs = placements.selectExpr(
        "'pkc' AS node_kind", "pkc AS node_id", "pkc AS anchor"
    ).distinct()
    orgs = anchors.selectExpr("'org' AS node_kind", "org AS node_id", "anchor")
    nodes = materialize(
        lookup_join(pkcs.unionByName(orgs), roots, ["anchor"], "left").select(
            "node_kind", "node_id", F.coalesce("root", "anchor").alias("root")
        )
    )
    components = nodes.groupBy("root").agg(
        F.min(F.when(F.col("node_kind") == "pkc", F.col("node_id"))).alias("component"),
        F.count("*").alias("component_size"),
    )
    return lookup_join(nodes, materialize(components), ["root"]).drop("root")


def placement_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the org-pkc components of ``orgs``, which can be migrated or replayed independently."""
    return find_placement_components(_read_distinct_placements(spark, data_dir))


def _read_distinct_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    records = drop_incomplete_records(
        read_records(spark, data_dir, "orgs"), "org", "pkc"
    )
    return records.select("org", "pkc").distinct()

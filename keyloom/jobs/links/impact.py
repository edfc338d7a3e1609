"""Impact analysis for pkc outages, based on the full link history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.jobs.links.inputs import read_lkcs, read_owners
from keyloom.operators.graphs import shortest_path_lengths
from keyloom.operators.records import drop_incomplete_records
from keyloom.plans.lineage import materialize
from keyloom.plans.skew import lookup_join
from keyloom.sources.tables import read_records

# Counts that a unit contributes to a pkc: envs, individual lkcs, and all lkcs in a part.
_COUNT_COLUMNS = ("envs", "lkcs", "whole_part")

# An env is a hub if both its owner count and its lkc count exceed this threshold.
HUB_DEGREE_THRESHOLD = 16


def compute_blast_radius(
    placements: DataFrame, owners: DataFrame, lkcs: DataFrame
) -> DataFrame:
    """Count the distinct orgs on each pkc, the envs of those orgs and the lkcs in those envs.

    A three-way join would duplicate a large org's lkcs for every pkc it is placed on. Instead,
    counts are pre-aggregated into *units*: named groups that are either fully reachable or not at
    all. Nodes exclusive to one env or org cannot be double-counted, so they merge into one unit.
    Each pkc starts from the totals of its main org (the one with the most units), so only the
    units of its other orgs need to be expanded and deduplicated.
    """
    units = find_reachable_units(
        materialize(owners.select("org", "env").distinct()),
        materialize(lkcs.select("env", "lkc").distinct()),
    )
    placements = materialize(placements.select("pkc", "org").distinct())
    totals = materialize(
        units.groupBy("org", "part").agg(F.count("*").alias("units"), *_sum_counts())
    )
    unit_counts = materialize(totals.groupBy("org").agg(F.sum("units").alias("units")))
    main_orgs = materialize(
        lookup_join(placements, unit_counts, ["org"], "left")
        .groupBy("pkc")
        .agg(
            F.count("*").alias("orgs"),
            F.max(F.struct("units", "org"))["org"].alias("main_org"),
        )
    )
    with_main_org = lookup_join(
        placements, main_orgs.select("pkc", "main_org"), ["pkc"]
    )
    additional_units = (
        lookup_join(
            materialize(with_main_org.filter("org <> main_org")), units, ["org"]
        )
        .selectExpr("pkc", "main_org AS org", "unit", "part", *_COUNT_COLUMNS)
        .distinct()
        .join(units, ["org", "unit", "part"], "left_anti")
    )
    return (
        lookup_join(
            main_orgs.withColumnRenamed("main_org", "org"), totals, ["org"], "left"
        )
        .unionByName(additional_units, allowMissingColumns=True)
        .groupBy("pkc", "part")
        .agg(F.max("orgs").alias("orgs"), *_sum_counts())
        .groupBy("pkc")
        .agg(
            F.max("orgs").alias("org_count"),
            F.sum("envs").alias("env_count"),
            F.sum(F.greatest("lkcs", "whole_part")).alias("lkc_count"),
        )
    )


def find_reachable_units(owners: DataFrame, lkcs: DataFrame) -> DataFrame:
    """Return the units reachable from each org, given materialized, deduplicated link tables.

    To avoid fanning out a hub's lkcs to every owner, lkcs that belong to the same set of hubs are
    grouped into a *part*, and each hub gets one unit per part. Non-hub envs contribute individual
    lkcs of a part, which are counted only when the whole part is not reachable.
    """
    hubs = (
        owners.unionByName(lkcs, allowMissingColumns=True)
        .groupBy("env")
        .agg(
            (F.least(F.count("org"), F.count("lkc")) > HUB_DEGREE_THRESHOLD).alias(
                "is_hub"
            )
        )
        .filter("is_hub")
    )
    lkcs = materialize(lookup_join(lkcs, materialize(hubs), ["env"], "left"))
    hub_set_hash = (
        F.sum(F.xxhash64("env").cast("decimal(20)")).cast("string").alias("part")
    )
    lkc_parts = materialize(lkcs.filter("is_hub").groupBy("lkc").agg(hub_set_hash))
    lkcs = materialize(
        lookup_join(lkcs, lkc_parts, ["lkc"], "left").fillna("", ["part"])
    )

    lkc_units = lkcs.filter("is_hub IS NULL").select(
        "env", "part", *_unit_columns("lkc", lkcs=1)
    )
    part_sizes = lkcs.filter("is_hub").groupBy("env", "part").count()
    part_units = part_sizes.select(
        "env", "part", *_unit_columns("part", whole_part=F.col("count"))
    )
    inherited = lookup_join(
        owners, _merge_exclusive_units(lkc_units.union(part_units), "env"), ["env"]
    ).drop("env")
    env_units = owners.select(
        "org", F.lit("").alias("part"), *_unit_columns("env", envs=1)
    )
    return _merge_exclusive_units(
        materialize(env_units.unionByName(inherited).distinct()), "org"
    )


def pkc_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orgs, envs and lkcs that an outage of each pkc could affect."""
    return compute_blast_radius(*_read_all_links(spark, data_dir))


def impact_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum hop count from the busiest pkc to each reachable pkc, org, env and lkc."""
    placements, owners, lkcs = _read_all_links(spark, data_dir)
    busiest_pkc = (
        placements.groupBy("pkc").count().orderBy(F.desc("count"), "pkc").limit(1)
    )
    edges = [
        records.select(_node_id(src_type).alias("a"), _node_id(dst_type).alias("b"))
        for records, src_type, dst_type in [
            (placements, "org", "pkc"),
            (owners, "org", "env"),
            (lkcs, "env", "lkc"),
        ]
    ]
    distances = shortest_path_lengths(
        reduce(DataFrame.union, edges),
        busiest_pkc.select(_node_id("pkc").alias("node")),
    )
    id_parts = F.split("node", ":", 2)
    return distances.select(
        id_parts[0].alias("node_kind"), id_parts[1].alias("node_id"), "hops"
    )


def _read_all_links(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    placements = drop_incomplete_records(
        read_records(spark, data_dir, "orgs"), "org", "pkc"
    )
    return placements, read_owners(spark, data_dir), read_lkcs(spark, data_dir)


def _node_id(node_type: str) -> Column:
    """Prefix an ID with its node type to avoid collisions between types."""
    return F.concat(F.lit(f"{node_type}:"), node_type)


def _unit_columns(node_type: str, **counts: Column | int) -> list[Column]:
    count_cols = [
        F.lit(counts.get(name, 0)).cast("bigint").alias(name) for name in _COUNT_COLUMNS
    ]
    return [_node_id(node_type).alias("unit"), *count_cols]


def _sum_counts() -> list[Column]:
    return [F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS]


def _merge_exclusive_units(units: DataFrame, parent_col: str) -> DataFrame:
    """Merge each parent's unshared units into one unit per part. Input rows must be distinct."""
    shared = (
        units.groupBy("unit", "part")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    merged_unit_id = F.when(
        F.isnull("holders"), F.concat(F.lit("only "), _node_id(parent_col))
    )
    return materialize(
        lookup_join(units, materialize(shared), ["unit", "part"], "left")
        .groupBy(
            parent_col, "part", merged_unit_id.otherwise(F.col("unit")).alias("unit")
        )
        .agg(*_sum_counts())
    )

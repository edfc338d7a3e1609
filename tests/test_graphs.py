"""Check components, shortest paths, reachability and set similarity against brute force."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from keyloom import settings
from keyloom.jobs.links.impact import compute_blast_radius, find_reachable_units
from keyloom.operators.graphs import connected_components, shortest_path_lengths
from keyloom.operators.sets import find_similar_sets
from tests.support import to_multiset


def make_test_graph():
    """Build a ring with a long tail, a star, random components, a self-loop and a duplicate edge."""
    rng = random.Random(1)
    edges = [(f"ring{i}", f"ring{(i + 1) % 14}") for i in range(14)] + [
        ("ring7", "tail0")
    ]
    edges += [(f"tail{i}", f"tail{i + 1}") for i in range(48)]
    edges += [("", f"ray{i}") for i in range(40)] + [
        ("", "ring3"),
        ("", "ring3"),
        ("ray0", "ray0"),
    ]
    return edges + [
        (f"x{rng.randrange(90)}", f"y{rng.randrange(90)}") for _ in range(100)
    ]


def reference_hop_distances(edges, source):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


@pytest.mark.parametrize("broadcast_rows", [60, 10**6])
def test_connected_components_match_bfs(spark, broadcast_rows):
    edges = make_test_graph()
    with settings.overridden(spark, {settings.BROADCAST_ROWS: broadcast_rows}):
        node_roots = connected_components(
            spark.createDataFrame(edges, "a string, b string")
        ).collect()
    nodes_by_root = defaultdict(list)
    for node, root in node_roots:
        nodes_by_root[root].append(node)
    expected = {tuple(sorted(reference_hop_distances(edges, a))) for a, _ in edges}
    assert {tuple(sorted(nodes)) for nodes in nodes_by_root.values()} == expected


def test_shortest_paths_longer_than_fifty_hops(spark):
    edges = make_test_graph()
    sources_df = spark.createDataFrame([("tail48",), ("alone",)], "node string")
    with settings.overridden(
        spark, {settings.BROADCAST_ROWS: 20, settings.BLOCK_ROWS: 8}
    ):
        distances_df = shortest_path_lengths(
            spark.createDataFrame(edges, "a string, b string"), sources_df
        )
    expected = reference_hop_distances(edges, "tail48")
    assert max(expected.values()) > 50
    assert to_multiset(distances_df) == to_multiset([*expected.items(), ("alone", 0)])


def test_empty_graph_has_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


@pytest.mark.parametrize("threshold", [0.2, 0.5, 2 / 3, 1.0])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(2)
    sets = {
        f"s{i:03d}": {"everywhere", *rng.sample("abcdefghijkl", i % 9)}
        for i in range(120)
    }
    members_df = spark.createDataFrame(
        [(key, member) for key, members in sets.items() for member in members],
        "k string, m string",
    )
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    assert to_multiset(
        find_similar_sets(members_df, "k", "m", threshold)
    ) == to_multiset(row for row in expected if row[3] >= threshold)


def test_blast_radius_with_hub_org_and_hub_env(spark):
    size = 50_000

    def make_edges(columns, *expr_pairs):
        structs = ", ".join(
            f"struct({a} AS {columns[0]}, {b} AS {columns[1]})" for a, b in expr_pairs
        )
        ids_df = spark.range(size).selectExpr("string(id) AS own")
        return ids_df.selectExpr(f"inline(array({structs}))")

    # A naive join of these tables would produce trillions of rows.
    blast_radius_df = compute_blast_radius(
        make_edges(["pkc", "org"], ("own", "own"), ("own", "'big'")),
        make_edges(["org", "env"], ("own", "own"), ("own", "'hub'"), ("'big'", "own")),
        make_edges(
            ["env", "lkc"], ("own", "own"), ("'hub'", "own"), ("'hub'", "own || '+'")
        ),
    )
    assert to_multiset(blast_radius_df) == to_multiset(
        (str(pkc), 2, size + 1, 2 * size) for pkc in range(size)
    )


def test_blast_radius_with_three_hubs_sharing_lkcs(spark):
    size = 600
    hubs = {"hub-a": range(400), "hub-b": range(200, 600), "hub-c": range(0, 600, 2)}
    org_to_env = {(f"o{n}", f"e{n}") for n in range(size)}
    org_to_env |= {
        (f"o{n}", hub)
        for bit, hub in enumerate(hubs)
        for n in range(size)
        if n >> bit & 1
    }
    env_to_lkc = {(f"e{n}", f"l{n}") for n in range(size)}
    env_to_lkc |= {(hub, f"l{n}") for hub, lkc_ids in hubs.items() for n in lkc_ids}
    pkc_to_org = {
        (f"p{n}", f"o{org}") for n in range(size) for org in (n, n * 8 % size)
    }
    table_specs = [
        (pkc_to_org, ["pkc", "org"]),
        (org_to_env, ["org", "env"]),
        (env_to_lkc, ["env", "lkc"]),
    ]
    edge_dfs = [
        spark.createDataFrame(list(edges), columns) for edges, columns in table_specs
    ]

    def count_reachable(pkc):
        nodes = {pkc}
        for edges in pkc_to_org, org_to_env, env_to_lkc:
            nodes = {dst for src, dst in edges if src in nodes}
            yield len(nodes)

    assert to_multiset(compute_blast_radius(*edge_dfs)) == to_multiset(
        (f"p{n}", *count_reachable(f"p{n}")) for n in range(size)
    )
    assert find_reachable_units(*edge_dfs[1:]).count() < 10 * size

"""Tests for graph operators against in-memory reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from spokehouse.operators.communities import detect_communities
from spokehouse.operators.pagerank import pagerank
from spokehouse.operators.reachability import (
    connected_components,
    prune_acyclic_edges,
    reachable_from,
    shortest_paths,
)
from spokehouse.plans import stations
from tests.support import to_multiset, create_df, count_rides_per_route

EDGE_SCHEMA = "src bigint, dst bigint"
WEIGHTED_EDGE_SCHEMA = f"{EDGE_SCHEMA}, weight bigint"


def generate_random_edges(nodes, num_edges):
    rng = random.Random(3)
    return [(rng.choice(nodes), rng.choice(nodes)) for _ in range(num_edges)]


def compute_hop_distances(start, edges):
    hops, queue = {start: 0}, [start]
    for node in queue:
        for src, dst in edges:
            if src == node and dst not in hops:
                hops[dst] = hops[node] + 1
                queue.append(dst)
    return hops


def load_route_edges(data_dir):
    return [
        (*route, ride_count)
        for route, ride_count in count_rides_per_route(data_dir).items()
    ]


def exact_pagerank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        transition_matrix[nodes.index(src), nodes.index(dst)] += weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    teleport_probs = np.full(len(nodes), 0.15) / len(nodes)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transition_matrix.T, teleport_probs
            ),
        )
    )


def test_shortest_paths_with_cycles_duplicate_edges_and_long_chain(spark):
    edges = generate_random_edges(range(25), 45) + list(pairwise(range(24, 90)))
    expected = Counter(
        (start, end, hops)
        for start in range(90)
        for end, hops in compute_hop_distances(start, edges).items()
        if hops
    )
    assert to_multiset(shortest_paths(create_df(spark, EDGE_SCHEMA, edges))) == expected


def test_reachable_from_tracks_each_source_separately(spark):
    edges = [(1, 2), (2, 3), (3, 2), (4, 3), (9, 1)]
    sources = [("a", 1), ("b", 4), ("c", 7)]
    expected = Counter(
        (owner, end)
        for owner, start in sources
        for end in compute_hop_distances(start, edges)
    )
    sources_df = create_df(spark, "owner string, node bigint", sources)
    assert (
        to_multiset(reachable_from(sources_df, create_df(spark, EDGE_SCHEMA, edges)))
        == expected
    )


def test_connected_components_with_long_chain_hub_and_isolated_nodes(spark):
    chain_edges = list(pairwise(range(100, 300)))
    hub_edges = [(300, n) for n in range(301, 350)]
    edges = generate_random_edges(range(-20, 60), 45) + chain_edges + hub_edges
    undirected_edges = edges + [edge[::-1] for edge in edges]
    expected = {}
    for node in range(-20, 360):
        if node not in expected:
            component = compute_hop_distances(node, undirected_edges)
            expected |= dict.fromkeys(component, (node, len(component)))
    components_df = connected_components(
        spark.range(-20, 360).toDF("node"), create_df(spark, EDGE_SCHEMA, edges)
    )
    assert to_multiset(components_df) == Counter(
        (node, *id_and_size) for node, id_and_size in expected.items()
    )


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 1, 5)],
        [(1, 2, 1), (2, 1, 1), (3, 1, 4), (3, 4, 1)],
        [(n, (n + 1) % 40, 1) for n in range(40)] + [(n, 0, 1) for n in range(50, 80)],
    ],
    ids=["one node", "a two-cycle and a dead end", "a slowly mixing ring"],
)
def test_pagerank_matches_exact_solution(spark, edges):
    scores = dict(pagerank(create_df(spark, WEIGHTED_EDGE_SCHEMA, edges)).collect())
    assert scores == pytest.approx(exact_pagerank(edges), abs=2e-9)


def test_station_rank_matches_exact_solution(spark, data_dir):
    scores = dict(stations.station_rank(spark, data_dir).collect())
    assert scores == pytest.approx(exact_pagerank(load_route_edges(data_dir)), abs=2e-9)


def test_detects_planted_communities_despite_hub_node(spark):
    planted_communities = [set(range(start, start + 8)) for start in (0, 10, 20, 30)]
    internal_edges = [
        (*pair, 5) for group in planted_communities for pair in combinations(group, 2)
    ]
    hub_edges = [(99, node, 8) for group in planted_communities for node in group]
    detected_communities = defaultdict(set)
    edges_df = create_df(
        spark, WEIGHTED_EDGE_SCHEMA, [*internal_edges, *hub_edges, (50, 50, 1)]
    )
    for node, community in detect_communities(edges_df).collect():
        detected_communities[community] |= {node} - {99}
    assert sorted(map(sorted, filter(None, detected_communities.values()))) == [
        *map(sorted, planted_communities),
        [50],
    ]


def test_path_graph_with_increasing_weights_splits_into_communities(spark):
    path_edges = list(pairwise(range(600)))
    edges_df = create_df(
        spark, WEIGHTED_EDGE_SCHEMA, [(src, dst, 1000 + src) for src, dst in path_edges]
    )
    community_by_node = dict(detect_communities(edges_df).collect())
    assert (
        10
        <= sum(
            community_by_node[src] != community_by_node[dst] for src, dst in path_edges
        )
        <= 60
    )


def test_most_rides_stay_within_their_zone(spark, medium_dir):
    routes = load_route_edges(medium_dir)
    rows = stations.station_communities(spark, medium_dir).collect()
    zone_by_station = {row.station_id: row.zone_id for row in rows}
    assert len(zone_by_station) == len(rows) and zone_by_station.keys() == {
        station_id for route in routes for station_id in route[:2]
    }

    departures = Counter()
    intra_zone_rides = Counter()
    volume = Counter()
    for start, end, ride_count in routes:
        departures[zone_by_station[start]] += ride_count
        intra_zone_rides[zone_by_station[start]] += ride_count * (
            zone_by_station[start] == zone_by_station[end]
        )
        volume.update({zone_by_station[start]: ride_count})
        volume.update({zone_by_station[end]: ride_count})
    intra_zone_share = intra_zone_rides.total() / departures.total()
    random_baseline = sum(
        (ride_count / volume.total()) ** 2 for ride_count in volume.values()
    )
    assert intra_zone_share > 0.6 and intra_zone_share - random_baseline > 0.4
    for row in rows:
        assert row.zone_rides == departures[row.zone_id]
        assert row.stay_share == pytest.approx(
            intra_zone_rides[row.zone_id] / departures[row.zone_id]
        )


def test_empty_input_produces_no_zones(spark, empty_dir):
    assert stations.station_communities(spark, empty_dir).isEmpty()


def test_prunes_long_chains_attached_to_cycle(spark):
    cycle_edges = [(0, 1000), (1000, 1001), (1001, 0)]
    edges_df = create_df(spark, EDGE_SCHEMA, [*pairwise(range(-40, 40)), *cycle_edges])
    assert sorted(to_multiset(prune_acyclic_edges(edges_df))) == cycle_edges

"""Test the graph algorithms against simple single-machine reference implementations."""

from collections import Counter, defaultdict, deque
from itertools import pairwise
from random import Random

import pytest

from tests.builders import make_df, rows_of
from tests.comparison import sql_rows
from threadtally.operators.graph.communities import find_communities
from threadtally.operators.graph.components import connected_components
from threadtally.operators.graph.hops import compute_hops_from_hub
from threadtally.operators.graph.pagerank import pagerank
from threadtally.plans import conversations
from threadtally.plans.catalog import load_sql


@pytest.fixture(params=["sample_dir", "unruly_dir"])
def data_dir(request):
    if request.param == "unruly_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def weights(data_dir):
    return {
        (src, dst): n for src, dst, n, *_ in sql_rows(data_dir, load_sql("reply_edges"))
    }


@pytest.fixture
def partners(weights):
    return neighbours(pair for pair in weights if pair[::-1] in weights)


def neighbours(edges):
    graph = defaultdict(set)
    for src, dst in edges:
        graph[src].add(dst)
        graph[dst].add(src)
    return graph


def make_edges_df(spark, graph):
    edges = [(src, dst) for src in graph for dst in graph[src]]
    return make_df(spark, edges, "src bigint, dst bigint")


def shortest_distances(graph, start):
    distances, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour in graph[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def reference_pagerank(weights, iterations=20):
    nodes = neighbours(weights).keys()
    out_weight = Counter()
    for (src, _), weight in weights.items():
        out_weight[src] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_share = sum(
            scores[node] for node in nodes if not out_weight[node]
        ) / len(nodes)
        contributions = dict.fromkeys(nodes, dangling_share)
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / out_weight[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def reference_components(graph):
    rows = {}
    for start in sorted(graph):
        if start not in rows:
            members = shortest_distances(graph, start)
            rows.update({node: (node, start, len(members)) for node in members})
    return sorted(rows.values())


def reference_hops(graph):
    distances = shortest_distances(
        graph, min(graph, key=lambda node: (-len(graph[node]), node))
    )
    return sorted((node, len(graph[node]), distances.get(node)) for node in graph)


def validate_and_compute_modularity(graph, rows):
    """Assert each community is connected and labelled by its minimum node ID; return modularity."""
    assert sorted(row[:2] for row in rows) == sorted(
        (node, len(graph[node])) for node in graph
    )
    community = {node: community_id for node, _, community_id in rows}
    intra_graph = {
        a: {b for b in graph[a] if community[a] == community[b]} for a in graph
    }
    assert {
        node: min_id for node, min_id, _ in reference_components(intra_graph)
    } == community

    degree_sum = sum(map(len, graph.values()))
    volumes = Counter()
    for node in graph:
        volumes[community[node]] += len(graph[node])
    return sum(map(len, intra_graph.values())) / degree_sum - sum(
        (v / degree_sum) ** 2 for v in volumes.values()
    )


def test_influence_rank(spark, data_dir, weights):
    scores = dict(
        rows_of(conversations.reply_influence_rank(spark, data_dir), "user_id", "score")
    )
    assert scores == pytest.approx(reference_pagerank(weights), rel=1e-10)


def test_pagerank_runs_exact_number_of_iterations(spark):
    weights = {(1, 2): 3, (1, 3): 1, (2, 3): 1, (3, 4): 5}
    rows = [(*pair, weight) for pair, weight in weights.items()]
    edges_df = make_df(spark, rows, "src bigint, dst bigint, weight int")
    scores = dict(rows_of(pagerank(edges_df, iterations=2)))
    assert scores == pytest.approx(reference_pagerank(weights, iterations=2), rel=1e-12)


def test_components(spark, data_dir, weights):
    result_df = conversations.reply_components(spark, data_dir)
    assert result_df.columns == ["user_id", "component_id", "component_size"]
    assert sorted(rows_of(result_df)) == reference_components(neighbours(weights))


def test_components_span_a_long_chain(spark):
    graph = neighbours([*pairwise(range(5_000)), (-1, -2), (-7, -7)])
    components_df = connected_components(make_edges_df(spark, graph))
    assert sorted(rows_of(components_df)) == reference_components(graph)


def test_hops(spark, data_dir, partners):
    result_df = conversations.mutual_reply_hops(spark, data_dir)
    assert sorted(
        rows_of(result_df, "user_id", "n_partners", "hops")
    ) == reference_hops(partners)


@pytest.mark.parametrize("ring", [20, 33])
def test_hops_traverse_cycle_in_both_directions(spark, ring):
    graph = neighbours([*pairwise([*range(ring), 0]), (100, 101)])
    assert sorted(
        rows_of(compute_hops_from_hub(make_edges_df(spark, graph)))
    ) == reference_hops(graph)


def test_communities_are_connected_and_dense(spark, sample_dir):
    edges = sql_rows(sample_dir, load_sql("reply_edges"))
    graph = neighbours(
        (src, dst) for src, dst, _, _, n_reverse, _ in edges if n_reverse
    )
    result_df = conversations.reply_communities(spark, sample_dir)
    assert result_df.columns == ["user_id", "n_partners", "community_id"]
    assert validate_and_compute_modularity(graph, rows_of(result_df)) > 0.65


@pytest.mark.parametrize(("size", "n_edges"), [(100, 8_000), (2_000, 120_000)])
def test_detects_noisy_planted_communities(spark, size, n_edges):
    # Ten planted communities with over a third of the edges between them: modularity about 0.55.
    rng = Random(5)
    edges = []
    for src in rng.choices(range(10 * size), k=n_edges):
        community = rng.randrange(10) if rng.random() < 0.38 else src // size
        edges.append((src, community * size + rng.randrange(size)))
    graph = neighbours((a, b) for a, b in edges if a != b)
    assert (
        validate_and_compute_modularity(
            graph, rows_of(find_communities(make_edges_df(spark, graph)))
        )
        > 0.45
    )


def test_hub_connected_to_all_nodes_does_not_collapse_communities(spark):
    clique_edges = [(a, b) for a in range(200) for b in range(a // 5 * 5, a)]
    graph = neighbours([*clique_edges, *((-1, node) for node in range(200))])
    assert (
        validate_and_compute_modularity(
            graph, rows_of(find_communities(make_edges_df(spark, graph)))
        )
        > 0.6
    )


def test_communities_do_not_depend_on_partitioning_or_salting(spark, request):
    graph = neighbours(
        [*pairwise(range(30)), *((-(2**63), node) for node in range(0, 60, 2))]
    )
    edges_df = make_edges_df(spark, graph)
    rows = sorted(rows_of(find_communities(edges_df)))
    assert validate_and_compute_modularity(graph, rows) > 0.3
    request.getfixturevalue("as_if_large")
    assert sorted(rows_of(find_communities(edges_df.repartition(5)))) == rows

"""Test shortest paths and connected components against a breadth-first search reference."""

import random
from collections import defaultdict, deque
from itertools import pairwise

import pytest

from tests.comparing import to_row_multiset
from varve.operators.graph import (
    cluster_by_tokens,
    connected_components,
    shortest_paths,
)
from varve.operators.rollup import roll_up_descendants

EDGE_SCHEMA = "source int, target int"
_rng = random.Random(0)
GRAPHS = {
    "empty": [],
    "long chain": list(pairwise(_rng.sample(range(70), 70))),
    "cycle with loops and repeats": [(n, (n + 1) % 9) for n in range(9)] * 2
    + [(3, 3), (20, 20)],
    "hub": [(50, n) for n in range(100)] + [(200, 50), (7, 300)],
    "sparse": [(_rng.randrange(80), _rng.randrange(80)) for _ in range(70)],
}


def compute_distances(edges: list[tuple[int, int]]) -> set[tuple[int, int, int]]:
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    paths = set()
    for origin in list(adjacency):
        distances, queue = {origin: 0}, deque([origin])
        while queue:
            node = queue.popleft()
            for target in set(adjacency[node]) - distances.keys():
                distances[target] = distances[node] + 1
                queue.append(target)
        paths |= {
            (origin, node, distance) for node, distance in distances.items() if distance
        }
    return paths


@pytest.mark.parametrize("name", GRAPHS)
def test_shortest_paths(frame, name):
    paths = shortest_paths(frame(EDGE_SCHEMA, *GRAPHS[name]))
    assert to_row_multiset(paths) == dict.fromkeys(compute_distances(GRAPHS[name]), 1)


@pytest.mark.parametrize(
    "names", [list(GRAPHS), ["empty"]], ids=["all graphs", "empty"]
)
def test_rollup_counts_each_descendant_once(frame, names):
    cycle_with_entry = [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 4),
        (1, 5),
        (0, 6),
        (6, 7),
        (4, 7),
        (7, 8),
    ]
    cycle_with_tail = [(0, 1), (1, 0), *pairwise(range(1, 9))]
    graphs = [GRAPHS[name] for name in names] + [cycle_with_entry, cycle_with_tail] * (
        len(names) > 1
    )
    edges = [
        (1_000 * n + a, 1_000 * n + b)
        for n, graph in enumerate(graphs)
        for a, b in graph
    ]
    amounts = {node: node + 1 for edge in edges for node in edge if node % 5}
    descendant_amounts = {source: [] for source, _ in edges}
    for source, target, _ in compute_distances(edges):
        descendant_amounts[source].append(amounts.get(target, 0))
    amounts_df = frame("node int, amount bigint", *amounts.items())
    assert to_row_multiset(
        roll_up_descendants(frame(EDGE_SCHEMA, *edges), amounts_df)
    ) == {
        (node, len(values), amounts.get(node, 0), amounts.get(node, 0) + sum(values)): 1
        for node, values in descendant_amounts.items()
    }


@pytest.mark.parametrize("name", GRAPHS)
def test_shortest_paths_from_selected_origins(frame, name):
    origins = [3, 3, 11, 49]
    paths = shortest_paths(
        frame(EDGE_SCHEMA, *GRAPHS[name]), frame("source int", *zip(origins))
    )
    assert to_row_multiset(paths) == {
        path: 1 for path in compute_distances(GRAPHS[name]) if path[0] in origins
    }


@pytest.mark.parametrize("name", GRAPHS)
def test_connected_components(frame, name):
    edges = GRAPHS[name]
    component_ids = {}
    for node, target, _ in compute_distances(edges + [edge[::-1] for edge in edges]):
        component_ids[node] = min(component_ids.get(node, node), target)
    expected = dict.fromkeys(component_ids.items(), 1)
    assert (
        to_row_multiset(
            connected_components(frame(EDGE_SCHEMA, *edges)), "node", "lead"
        )
        == expected
    )


def test_records_sharing_skewed_token_form_one_cluster(frame, as_if_large):
    records = [(n, ["common", f"own{n}"]) for n in range(10, 200)]
    records += [(1, ["own150", None]), (2, [None, None]), (3, [None, "lone"])]
    clusters = cluster_by_tokens(frame("node int, tokens array<string>", *records))
    assert to_row_multiset(clusters) == {(node, 1): 1 for node in (1, *range(10, 200))}

"""Brute-force Python reference implementations of algorithms that cannot be expressed in SQL."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable

import numpy as np

from tests.rows import Position

Neighbours = dict[Hashable, set]


def great_circle_km(a: Position, b: Position) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * math.atan2(math.sqrt(haversine), math.sqrt(abs(1 - haversine)))


def find_nearest_site(position: Position, sites: dict[int, Position]) -> int:
    return min(
        sites,
        key=lambda site_id: (
            round(great_circle_km(position, sites[site_id]), 7),
            site_id,
        ),
    )


def commonest(votes: Iterable[int]) -> int:
    counts = Counter(votes)
    return min(counts, key=lambda vote: (-counts[vote], vote))


def build_adjacency(edges: Iterable[tuple]) -> Neighbours:
    """Map every vertex to its set of neighbours, treating edges as undirected and excluding self-loops."""
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source] |= {target} - {source}
        neighbours[target] |= {source} - {target}
    return dict(neighbours)


def spread(
    neighbours: Neighbours, seeds: dict, aggregate: Callable
) -> dict[Hashable, tuple]:
    """Propagate seed values breadth-first and return the value and hop count of every reachable vertex."""
    visited, hops = {vertex: (value, 0) for vertex, value in seeds.items()}, 0
    while True:
        hops += 1
        incoming = {
            vertex: [
                visited[neighbour][0]
                for neighbour in visited.keys() & neighbours[vertex]
            ]
            for vertex in neighbours
        }
        frontier = {
            vertex: (aggregate(votes), hops)
            for vertex, votes in incoming.items()
            if votes and vertex not in visited
        }
        if not frontier:
            return visited
        visited |= frontier


def find_connected_components(neighbours: Neighbours) -> dict:
    """Map each vertex to the smallest vertex in its connected component."""
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            vertex = stack.pop()
            if vertex not in component_ids:
                component_ids[vertex] = start
                stack += neighbours[vertex]
    return component_ids


def propagate_labels(neighbours: Neighbours, iterations: int) -> dict:
    labels = {vertex: vertex for vertex in neighbours if neighbours[vertex]}
    for _ in range(iterations):
        labels = {
            vertex: commonest(
                labels[neighbour] for neighbour in neighbours[vertex] | {vertex}
            )
            for vertex in labels
        }
    return labels


def page_rank(edges: set[tuple], iterations: int) -> dict:
    vertices = {vertex for edge in edges for vertex in edge}
    out_degrees = Counter(source for source, _ in edges)
    scores = dict.fromkeys(vertices, 1 / len(vertices))
    for _ in range(iterations):
        dangling_mass = sum(scores[vertex] for vertex in vertices - out_degrees.keys())
        contributions = dict.fromkeys(vertices, dangling_mass / len(vertices))
        for source, target in edges:
            contributions[target] += scores[source] / out_degrees[source]
        scores = {
            vertex: 0.15 / len(vertices) + 0.85 * contributions[vertex]
            for vertex in vertices
        }
    return scores


def spherical_centroid(positions: list[Position]) -> Position:
    lat, lon = np.radians(positions).T
    x = (np.cos(lat) * np.cos(lon)).sum()
    y = (np.cos(lat) * np.sin(lon)).sum()
    z = np.sin(lat).sum()
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))

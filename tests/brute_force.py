"""Brute-force reference implementations of the graph metrics, for graphs that fit in memory."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from itertools import combinations


def simple_edges(edges) -> set[tuple[int, int]]:
    return {
        (min(edge), max(edge))
        for edge in edges
        if None not in edge and edge[0] != edge[1]
    }


def neighbor_sets(edges) -> dict[int, set[int]]:
    neighbors = defaultdict(set)
    for edge in simple_edges(edges):
        for vertex, neighbor in (edge, edge[::-1]):
            neighbors[vertex].add(neighbor)
    return dict(neighbors)


def triangles(edges) -> set[tuple[int, int, int]]:
    neighbors = neighbor_sets(edges)
    return {
        tuple(sorted((u, v, w)))
        for u, v in simple_edges(edges)
        for w in neighbors[u] & neighbors[v]
    }


def support(edges) -> dict[tuple[int, int], int]:
    neighbors = neighbor_sets(edges)
    return {(u, v): len(neighbors[u] & neighbors[v]) for u, v in simple_edges(edges)}


def k_truss(edges, k: int) -> dict[tuple[int, int], int]:
    edge_support = support(edges)
    while any(count < k - 2 for count in edge_support.values()):
        edge_support = support(
            [edge for edge, count in edge_support.items() if count >= k - 2]
        )
    return edge_support


def trussness(edges) -> dict[tuple[int, int], int]:
    edge_trussness, k = {}, 2
    while edges := k_truss(edges, k):
        edge_trussness.update(dict.fromkeys(edges, k))
        k += 1
    return edge_trussness


def two_core(edges) -> set[tuple[int, int]]:
    edges = simple_edges(edges)
    while leaves := {
        vertex
        for vertex, neighbors in neighbor_sets(edges).items()
        if len(neighbors) == 1
    }:
        edges = {edge for edge in edges if leaves.isdisjoint(edge)}
    return edges


def components(edges) -> set[frozenset[int]]:
    neighbors = neighbor_sets(edges)
    component_sets = set()
    unvisited = set(neighbors)
    while unvisited:
        members, frontier = set(), {unvisited.pop()}
        while frontier:
            members |= frontier
            frontier = {
                neighbor for vertex in frontier for neighbor in neighbors[vertex]
            } - members
        unvisited -= members
        component_sets.add(frozenset(members))
    return component_sets


def closure_candidates(
    edges, min_common: int, min_jaccard: float
) -> list[tuple[int, int, int, int]]:
    neighbors = neighbor_sets(edges)
    non_edges = [
        (u, v) for u, v in combinations(sorted(neighbors), 2) if v not in neighbors[u]
    ]
    overlaps = [
        (u, v, len(neighbors[u] & neighbors[v]), len(neighbors[u] | neighbors[v]))
        for u, v in non_edges
    ]
    return [
        row
        for row in overlaps
        if row[2] >= max(min_common, Fraction(str(min_jaccard)) * row[3])
    ]

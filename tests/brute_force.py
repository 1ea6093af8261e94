"""Brute-force reference implementations used to verify the distributed algorithms."""

from __future__ import annotations

import numpy as np


def pagerank(edges: list[tuple], damping: float = 0.85) -> dict:
    """Compute PageRank for (source, target, weight) edges by solving the linear system."""
    nodes, weights = _build_adjacency_matrix(edges, absent=0.0)
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


def shortest_paths(edges: list[tuple]) -> list[tuple]:
    """Return (source, target, length, hops, direct length) tuples using Floyd-Warshall.

    Each hop adds 1/1024 to the cost, so the fractional part encodes the hop count.
    """
    direct_lengths = {(source, target): length for source, target, length in edges}
    nodes, costs = _build_adjacency_matrix(edges, absent=np.inf)
    costs += 1 / 1024
    for via in range(len(nodes)):
        costs = np.minimum(costs, costs[:, [via]] + costs[[via], :])
    return [
        (
            source,
            target,
            int(cost),
            int(cost % 1 * 1024),
            direct_lengths.get((source, target)),
        )
        for source, row in zip(nodes, costs)
        for target, cost in zip(nodes, row)
        if source != target and cost < np.inf
    ]


def least_squares(predictors: np.ndarray, outcome: np.ndarray) -> list[float]:
    """Fit ordinary least squares and return the intercept, slopes and RMSE."""
    design_matrix = np.column_stack([np.ones(len(outcome)), predictors])
    coefficients = np.linalg.lstsq(design_matrix, outcome)[0]
    return [
        *coefficients,
        np.sqrt(np.mean((design_matrix @ coefficients - outcome) ** 2)),
    ]


def _build_adjacency_matrix(
    edges: list[tuple], absent: float
) -> tuple[list, np.ndarray]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    index = {node: position for position, node in enumerate(nodes)}
    matrix = np.full((len(nodes), len(nodes)), absent)
    for source, target, value in edges:
        matrix[index[source], index[target]] = value
    return nodes, matrix

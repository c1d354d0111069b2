"""Balanced k-NN graph partitioning and a classifier that routes new points to partitions.

Both run on the bounded sample used to fit an index. See Dong, Indyk, Razenshteyn and
Wagner, "Learning Space Partitions for Nearest Neighbor Search", 2020.
"""

import math
from typing import NamedTuple

import numpy as np

# Maximum ratio of a partition's size to the average size.
MAX_IMBALANCE = 1.1

_SMOOTHING_STEPS = 3
_SWEEPS = 24
_HIDDEN_UNITS = 128
_TRAINING_STEPS = 1000
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01


def partition_graph(
    points: np.ndarray, neighbours: np.ndarray, num_parts: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node to a partition, keeping the edge cut small and partition sizes balanced.

    ``neighbours`` lists each node's nearest neighbours. Points are smoothed by neighbour averaging,
    then recursively bisected into equal initial partitions. Nodes then move to the partition with
    most of their neighbours, in descending order of gain, provided the source and destination
    partitions stay within their size limits.
    """
    num_nodes = len(points)
    for _ in range(_SMOOTHING_STEPS):
        points = sum((points[x] for x in neighbours.T), points) / (
            neighbours.shape[1] + 1
        )
    labels = np.empty(num_nodes, np.int64)
    _bisect_recursively(points, np.arange(num_nodes), 0, num_parts, labels)
    src = np.repeat(np.arange(num_nodes), neighbours.shape[1])
    src, dst = np.append(src, neighbours), np.append(neighbours, src)
    max_size = math.ceil(MAX_IMBALANCE * num_nodes / num_parts)
    min_size = int(num_nodes / num_parts / MAX_IMBALANCE)

    for _ in range(_SWEEPS):
        edge_counts = np.bincount(
            src * num_parts + labels[dst], minlength=num_nodes * num_parts
        ).reshape(-1, num_parts)
        best_labels = edge_counts.argmax(axis=1)
        gain = (
            edge_counts[np.arange(num_nodes), best_labels]
            - edge_counts[np.arange(num_nodes), labels]
        )
        # Move only a random half per sweep, or neighbours would swap partitions indefinitely.
        candidates = np.flatnonzero((gain > 0) & (rng.random(num_nodes) < 0.5))
        sizes = np.bincount(labels, minlength=num_parts)
        for node in candidates[np.argsort(-gain[candidates], kind="stable")]:
            if sizes[best_labels[node]] < max_size and sizes[labels[node]] > min_size:
                sizes[labels[node]] -= 1
                sizes[best_labels[node]] += 1
                labels[node] = best_labels[node]
    return labels


def _bisect_recursively(
    points: np.ndarray,
    nodes: np.ndarray,
    first_label: int,
    num_parts: int,
    labels: np.ndarray,
) -> None:
    """Bisect ``nodes`` along their principal axis, filling ``labels`` from ``first_label`` up."""
    if num_parts == 1:
        labels[nodes] = first_label
        return
    centred = points[nodes] - points[nodes].mean(axis=0)
    direction = centred[0]
    for _ in range(8):
        direction = centred.T @ (centred @ direction)
        direction /= np.linalg.norm(direction) + 1e-30
    sorted_nodes = nodes[np.argsort(centred @ direction, kind="stable")]
    left_parts = num_parts // 2
    split = len(nodes) * left_parts // num_parts
    _bisect_recursively(points, sorted_nodes[:split], first_label, left_parts, labels)
    _bisect_recursively(
        points,
        sorted_nodes[split:],
        first_label + left_parts,
        num_parts - left_parts,
        labels,
    )


class Router(NamedTuple):
    """A one-hidden-layer network that predicts which partitions contain a point's neighbours."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @property
    def dimensions(self) -> int:
        return len(self.hidden_weights)

    @property
    def parts(self) -> int:
        return len(self.output_bias)

    def hidden(self, points: np.ndarray) -> np.ndarray:
        return np.tanh(points @ self.hidden_weights + self.hidden_bias)

    def logits(self, points: np.ndarray) -> np.ndarray:
        """Return unnormalized partition log-probabilities for each unit-length point."""
        return self.hidden(points) @ self.output_weights + self.output_bias

    def ranking(self, points: np.ndarray) -> np.ndarray:
        """Rank partitions by descending probability for each unit-length point."""
        return np.argsort(-self.logits(points), axis=1, kind="stable")


def fit_router(
    points: np.ndarray,
    neighbour_labels: np.ndarray,
    num_parts: int,
    rng: np.random.Generator,
) -> Router:
    """Train a router with Adam, using the partitions of each point's neighbours as soft labels."""
    router = Router(
        rng.standard_normal((points.shape[1], _HIDDEN_UNITS), np.float32) / 2,
        np.zeros(_HIDDEN_UNITS, np.float32),
        np.zeros((_HIDDEN_UNITS, num_parts), np.float32),
        np.zeros(num_parts, np.float32),
    )
    first_moments = [np.zeros_like(x) for x in router]
    second_moments = [np.zeros_like(x) for x in router]
    for step in range(1, _TRAINING_STEPS + 1 if num_parts > 1 else 0):
        batch_indices = rng.integers(len(points), size=_BATCH_SIZE)
        gradients = _compute_gradients(
            router, points[batch_indices], neighbour_labels[batch_indices]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            router, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return router


def _compute_gradients(
    router: Router, points: np.ndarray, neighbour_labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the cross-entropy loss gradients, in the order of the router's fields."""
    hidden = router.hidden(points)
    logits = hidden @ router.output_weights + router.output_bias
    output_error = np.exp(logits - logits.max(axis=1, keepdims=True))
    output_error /= output_error.sum(axis=1, keepdims=True)
    for labels in neighbour_labels.T:
        output_error[np.arange(len(points)), labels] -= 1 / neighbour_labels.shape[1]
    hidden_error = (output_error @ router.output_weights.T) * (1 - hidden**2)
    return (
        points.T @ hidden_error,
        hidden_error.sum(axis=0),
        hidden.T @ output_error,
        output_error.sum(axis=0),
    )

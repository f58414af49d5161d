"""Learned routing of vectors to the partitions that contain their nearest neighbours.

Based on Dong, Indyk, Razenshteyn and Wagner, "Learning Space Partitions for Nearest Neighbor
Search" (2020): split the k-NN graph of a sample into balanced partitions, then train a classifier
that extends them to the whole vector space. When one sample is too small for the number of
partitions required, the process is repeated within each partition.
"""

import math
from dataclasses import dataclass

import numpy as np

from holdfast.llm.vectors import cumcount

GRAPH_NEIGHBOURS = 10
# Maximum relative deviation of a partition's size from the mean.
IMBALANCE = 0.05

_GRAPH_BLOCK_ROWS = 128
_PROPAGATION_ROUNDS = 30
_TRAINING_STEPS = 400
_TRAINING_BATCH_ROWS = 512
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class Router:
    """A softmax classifier that predicts a partition from the direction of a vector."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_partitions: int, seed: int) -> "Router":
        """Fit a router with up to ``num_partitions`` partitions to the distinct rows of ``sample``.

        Duplicate vectors always route together, so spreading them out would waste partitions.
        """
        sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
        num_partitions = min(num_partitions, len(sample))
        if num_partitions <= 1:
            return cls(np.zeros((sample.shape[1], 1)), np.zeros(1))
        rng = np.random.default_rng(seed)
        points = _l2_normalise(sample).astype(np.float32)
        graph = build_knn_graph(points, min(GRAPH_NEIGHBOURS, len(points) - 1))
        labels = refine_balanced_partitions(
            graph, _partition_by_median(points, num_partitions), rng
        )
        votes = np.column_stack([labels, labels[graph]])
        return cls(*_fit_softmax_regression(points, votes, num_partitions, rng))

    @property
    def width(self) -> int:
        return len(self.weights)

    @property
    def partitions(self) -> int:
        return len(self.bias)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return self._logits(vectors).argmax(axis=1)

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(-self._logits(vectors), axis=1, kind="stable")

    def log_probabilities(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the log probability of every partition for each unit vector."""
        logits = unit_vectors @ self.weights + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def _logits(self, vectors: np.ndarray) -> np.ndarray:
        return _l2_normalise(vectors) @ self.weights + self.bias


@dataclass(frozen=True)
class NestedRouter:
    """A two-level router: ``regions`` selects a region, and ``within`` has one router per region.

    Partition ids are numbered consecutively across regions.
    """

    regions: Router
    within: list[Router]

    @property
    def width(self) -> int:
        return self.regions.width

    @property
    def partitions(self) -> int:
        return sum(router.partitions for router in self.within)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition within each vector's most probable region."""
        regions = self.regions.home(vectors)
        partition_ids = np.cumsum([0, *(router.partitions for router in self.within)])[
            regions
        ]
        for region in np.unique(regions):
            partition_ids[regions == region] += self.within[region].home(
                vectors[regions == region]
            )
        return partition_ids

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending P(region) * P(partition | region)."""
        unit_vectors = _l2_normalise(vectors)
        region_logp = self.regions.log_probabilities(unit_vectors).T[:, :, None]
        within_logp = (router.log_probabilities(unit_vectors) for router in self.within)
        return np.argsort(
            -np.hstack([*map(np.add, region_logp, within_logp)]), axis=1, kind="stable"
        )


def build_knn_graph(points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's top ``k`` neighbours by inner product, excluding itself."""
    graph = np.empty((len(points), k), np.int64)
    for start in range(0, len(points), _GRAPH_BLOCK_ROWS):
        block = slice(start, start + _GRAPH_BLOCK_ROWS)
        scores = points[block] @ points.T
        np.fill_diagonal(scores[:, block], -np.inf)
        graph[block] = np.argpartition(scores, -k, axis=1)[:, -k:]
    return graph


def refine_balanced_partitions(
    graph: np.ndarray, initial_labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Reduce the edge cut of a balanced partitioning by size-constrained label propagation.

    In each round, a random half of the nodes may move to the partition with most of their
    neighbours. Moves are applied by descending gain until a partition reaches a size limit.
    """
    labels = initial_labels.copy()
    num_partitions = initial_labels.max() + 1
    nodes = np.arange(len(initial_labels))
    src = np.concatenate([nodes.repeat(graph.shape[1]), graph.ravel()])
    dst = np.concatenate([graph.ravel(), nodes.repeat(graph.shape[1])])
    max_size = math.ceil(len(nodes) / num_partitions * (1 + IMBALANCE))
    min_size = math.floor(len(nodes) / num_partitions * (1 - IMBALANCE))
    for _ in range(_PROPAGATION_ROUNDS):
        edge_counts = np.bincount(
            src * num_partitions + labels[dst], minlength=len(nodes) * num_partitions
        )
        edge_counts = edge_counts.reshape(len(nodes), num_partitions)
        targets = edge_counts.argmax(axis=1)
        gain = edge_counts[nodes, targets] - edge_counts[nodes, labels]
        candidates = np.flatnonzero((gain > 0) & (rng.random(len(nodes)) < 0.5))
        candidates = candidates[np.argsort(-gain[candidates], kind="stable")]
        sizes = np.bincount(labels, minlength=num_partitions)
        can_enter = (
            cumcount(targets[candidates]) < max_size - sizes[targets[candidates]]
        )
        can_leave = cumcount(labels[candidates]) < sizes[labels[candidates]] - min_size
        candidates = candidates[can_enter & can_leave]
        labels[candidates] = targets[candidates]
    return labels


def _partition_by_median(points: np.ndarray, num_partitions: int) -> np.ndarray:
    """Build balanced initial partitions by recursive bisection along the principal axis."""
    labels = np.zeros(len(points), np.int64)
    if num_partitions > 1:
        centred = points - points.mean(axis=0)
        principal_axis = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
        order = np.argsort(centred @ principal_axis, kind="stable")
        num_left = num_partitions // 2
        left, right = np.split(order, [len(points) * num_left // num_partitions])
        labels[left] = _partition_by_median(points[left], num_left)
        labels[right] = num_left + _partition_by_median(
            points[right], num_partitions - num_left
        )
    return labels


def _fit_softmax_regression(
    points: np.ndarray, votes: np.ndarray, num_classes: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and bias to the soft labels given by ``votes``, using RMSProp with momentum."""
    centre = points.mean(axis=0)
    scale = max(float(np.linalg.norm(points - centre, axis=1).mean()), 1e-6)
    inputs = np.column_stack([(points - centre) / scale, np.full(len(points), 0.1)])
    weights, momentum, second_moment = np.zeros((3, inputs.shape[1], num_classes))
    row_offsets = np.arange(_TRAINING_BATCH_ROWS)[:, None] * num_classes
    for step in range(_TRAINING_STEPS):
        batch = rng.integers(len(inputs), size=_TRAINING_BATCH_ROWS)
        logits = inputs[batch] @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        vote_counts = np.bincount(
            (row_offsets + votes[batch]).ravel(), minlength=exp_logits.size
        )
        error = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True)
            - vote_counts.reshape(exp_logits.shape) / votes.shape[1]
        )
        gradient = inputs[batch].T @ error
        momentum += 0.1 * (gradient - momentum)
        second_moment += max(0.01, 1 / (step + 1)) * (gradient**2 - second_moment)
        weights -= (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * momentum
            / (np.sqrt(second_moment) + 1e-9)
        )
    coefficients = weights[:-1] / scale
    return coefficients, weights[-1] * inputs[0, -1] - centre @ coefficients


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)

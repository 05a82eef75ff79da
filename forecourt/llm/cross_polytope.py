"""Multiprobe cross-polytope LSH (Andoni et al., NeurIPS 2015) for one shard of vectors."""

from __future__ import annotations

import numpy as np

from forecourt.llm.batches import counts_to_offsets, concat_ranges

# A hash is the nearest signed axis in this many dimensions, and a bucket is a pair of hashes.
ROTATION_DIM = 64
NUM_VERTICES = 2 * ROTATION_DIM
NUM_BUCKETS = NUM_VERTICES**2

# Three passes of random sign flips and a Hadamard transform approximate a random rotation.
ROTATION_PASSES = 3

# Sized so that one batch of rotated components fits in the CPU cache.
COMPONENTS_PER_BATCH = 2**16

COSINE_GRID = np.linspace(-1, 1, 81)
NUM_TRIALS = 2048


class PolytopeIndex:
    """An LSH index with ``tables`` hash tables over the directions of non-zero ``vectors``.

    A search keeps probing until a vector closer than the current candidates would have been found
    with probability ``recall``. The probe count adapts to the data; buckets are never truncated.
    """

    def __init__(self, vectors: np.ndarray, tables: int, recall: float, seed: int):
        rng = np.random.default_rng(seed)
        padded_dim = max(ROTATION_DIM, 1 << (vectors.shape[1] - 1).bit_length())
        self._vectors, self._tables = vectors, tables
        self._signs = rng.choice(
            np.float32([-1, 1]), (ROTATION_PASSES, padded_dim, 1, 2 * tables)
        )
        norms = np.linalg.norm(vectors, axis=1)
        self._norm_range = norms.min(), norms.max()

        # Probe t is the bucket of the query's first_ranks[t]-th and second_ranks[t]-th vertices.
        rank_products = np.outer(
            np.arange(1, NUM_VERTICES + 1), np.arange(1, NUM_VERTICES + 1)
        )
        probe_order = np.argsort(rank_products, axis=None, kind="stable")
        self._first_ranks, self._second_ranks = np.divmod(probe_order, NUM_VERTICES)
        self._probes_needed = _probes_needed(
            probe_order, padded_dim, tables, recall, rng
        )

        num_batches = 1 + len(vectors) * self._signs[0].size // COMPONENTS_PER_BATCH
        vertices = np.concatenate(
            [
                _nearest_vertex(self.rotated(batch))
                for batch in np.array_split(vectors, num_batches)
            ]
        )
        buckets = self._buckets(vertices, vertices).ravel()
        self._members = (np.argsort(buckets) // tables).astype(np.int32)
        self._bounds = counts_to_offsets(
            np.bincount(buckets, minlength=tables * NUM_BUCKETS)
        )

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Return the rotated unit vectors' leading coordinates, shaped (axis, vector, hash)."""
        _, padded_dim, _, num_hashes = self._signs.shape
        points = np.zeros((padded_dim, len(vectors), num_hashes), np.float32)
        points[: vectors.shape[1]] = _l2_normalize(vectors).T[:, :, None]
        for signs in self._signs:
            points = hadamard_transform(points * signs)
        return points[:ROTATION_DIM]

    def candidates(
        self, query: np.ndarray, least: int, sure: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices in the probed buckets and their exact distances from ``query``.

        At least ``least`` candidates are returned, unless the shard is smaller. Each of the shard's
        ``sure`` nearest neighbours is included with the index's target recall.
        """
        ranked = _rank_vertices(self.rotated(query[None])[:, 0])
        is_seen = np.zeros(len(self._vectors), bool)
        indices = np.empty(0, np.intp)
        distances = np.empty(0)
        probes_done, probes_needed = 0, NUM_BUCKETS
        while probes_done < probes_needed and len(indices) < len(is_seen):
            probes = slice(probes_done, min(probes_needed, 2 * probes_done + 16))
            first = ranked[self._first_ranks[probes]]
            second = ranked[self._second_ranks[probes]]
            buckets = self._buckets(first, second).ravel()
            starts = self._bounds[buckets]
            members = self._members[
                concat_ranges(starts, self._bounds[buckets + 1] - starts)
            ]
            was_seen = is_seen.copy()
            is_seen[members] = True
            new_indices = np.flatnonzero(is_seen ^ was_seen)
            indices = np.append(indices, new_indices)
            distances = np.append(
                distances, l2_norms(self._vectors.take(new_indices, axis=0) - query)
            )
            probes_done = probes.stop
            if len(indices) >= least:
                cosine = self._least_cosine(
                    query, np.partition(distances, sure - 1)[sure - 1]
                )
                probes_needed = self._probes_needed[
                    np.searchsorted(COSINE_GRID, cosine, "right") - 1
                ]
        return indices, distances

    def _buckets(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Compute bucket ids, unique across tables, from each table's two hash vertices."""
        return (
            first[:, 0::2] * NUM_VERTICES
            + second[:, 1::2]
            + np.arange(self._tables) * NUM_BUCKETS
        )

    def _least_cosine(self, query: np.ndarray, radius: float) -> float:
        """Return a lower bound on cosine similarity for rows of any norm within ``radius``."""
        query_norm = np.linalg.norm(query)
        row_norm = np.clip(
            np.sqrt(max(query_norm**2 - radius**2, 0)), *self._norm_range
        )
        cosine = (query_norm**2 + row_norm**2 - radius**2) / (2 * query_norm * row_norm)
        return cosine if cosine > -1 else -1.0


def hadamard_transform(points: np.ndarray) -> np.ndarray:
    """Apply the fast orthonormal Walsh-Hadamard transform along axis 0 (power-of-two length)."""
    dim = len(points)
    source = (points * points.dtype.type(dim**-0.5)).reshape(dim, points[0].size)
    target = np.empty_like(source)
    for _ in range(dim.bit_length() - 1):
        np.add(source[: dim // 2], source[dim // 2 :], out=target[0::2])
        np.subtract(source[: dim // 2], source[dim // 2 :], out=target[1::2])
        source, target = target, source
    return source.reshape(points.shape)


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute each row's L2 norm without allocating an array of squared values."""
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _nearest_vertex(rotated: np.ndarray) -> np.ndarray:
    axis = np.abs(rotated).argmax(axis=0, keepdims=True)
    return (axis + ROTATION_DIM * (np.take_along_axis(rotated, axis, 0) < 0))[0]


def _rank_vertices(rotated: np.ndarray) -> np.ndarray:
    """Sort vertices nearest first. The second half holds the first half's antipodes, reversed."""
    axes = np.argsort(-np.abs(rotated), axis=0)
    nearest_half = axes + ROTATION_DIM * (np.take_along_axis(rotated, axes, 0) < 0)
    return np.concatenate([nearest_half, nearest_half[::-1] ^ ROTATION_DIM])


def _probes_needed(
    probe_order: np.ndarray,
    dim: int,
    tables: int,
    recall: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Estimate the probe count needed to reach ``recall`` at each cosine in ``COSINE_GRID``.

    Simulates random pairs at each angle to estimate where the neighbour's nearest vertex falls in
    the query's vertex ranking. This stopping criterion follows Aumüller et al., ESA 2019.
    """
    queries, orthogonal = rng.normal(size=(2, NUM_TRIALS, dim))
    queries = _l2_normalize(queries)
    orthogonal = _l2_normalize(
        orthogonal - queries * (orthogonal * queries).sum(axis=1, keepdims=True)
    )
    queries = queries.T[:ROTATION_DIM]
    orthogonal = orthogonal.T[:ROTATION_DIM]
    ranks = np.argsort(_rank_vertices(queries), axis=0)

    probe_counts = []
    for cosine in COSINE_GRID:
        vertex = _nearest_vertex(cosine * queries + np.sqrt(1 - cosine**2) * orthogonal)
        rank_probs = (
            np.bincount(ranks[vertex, np.arange(NUM_TRIALS)], minlength=NUM_VERTICES)
            / NUM_TRIALS
        )
        per_table_recall = np.cumsum(
            np.outer(rank_probs, rank_probs).ravel()[probe_order]
        )
        probe_counts.append(
            1 + np.searchsorted(per_table_recall, 1 - (1 - recall) ** (1 / tables))
        )
    return np.minimum(probe_counts, NUM_BUCKETS)

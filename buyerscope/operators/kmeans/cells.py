"""A bounding-box tree over a block's points, used to prune most distance computations.

A *cell* is a contiguous range of nearby points with their bounding box and totals. If the whole box
is nearest to one centre, its totals are used in place of its points (Kanungo et al., 2002). Only
cells that may span a cluster boundary are expanded, and their share falls as density increases.
The result is exact: every point is assigned to the same centre as in a brute-force search.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from buyerscope.operators.kmeans.blocks import NEAR_TIE, Block, exponentials, hashed

# Pickle this small module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACKED = "group long, points binary, identities binary, cells array<binary>"

# Below this threshold, brute force is faster than traversing the tree.
MIN_POINTS_FOR_CELLS = 4096
POINTS_PER_CELL = 16
CELLS_PER_PARENT = 8
MAX_OUTER_CELLS = 256
# Cells expanded per batch, sized to keep the working arrays in the CPU cache.
CELLS_AT_ONCE = 1024

# Each cell is stored as an array column with these fields.
_MIDDLE = slice(0, 3)
_HALF_WIDTH = slice(3, 6)
_SUMS = slice(6, 9)
_WEIGHT = 9
_SCATTER = 10
_FIGURES = 11

# Cells to expand, keyed by number of candidate centres, as (centre indices, cell indices) pairs.
_CandidateGroups = dict[int, list[tuple[np.ndarray, np.ndarray]]]


class CellBlock:
    """A ``Block`` with points ordered by cell and tree ``levels`` from the top to the leaves."""

    def __init__(
        self, points: np.ndarray, identities: np.ndarray, levels: list
    ) -> None:
        self._levels = levels
        self._points = points.reshape(len(points), levels[-1].shape[1], -1)
        self._identities = identities

    def run_totals(self, runs: Sequence[np.ndarray], with_inertia: bool) -> np.ndarray:
        """Equivalent to ``Block.run_totals``, with a single tree traversal for all runs."""
        centres = np.vstack(runs).T
        totals = np.zeros((len(self._points) + 1, centres.shape[1]))

        def accumulate(
            centre_idx: np.ndarray,
            assigned: np.ndarray,
            sums: np.ndarray,
            inertias: np.ndarray | None,
        ) -> None:
            assigned = assigned.astype(float)
            subtotals = list(np.einsum("cmp,fmp->fcp", assigned, sums))
            if with_inertia:
                subtotals.append((assigned * inertias).sum(axis=1))
            for total, subtotal in zip(totals, subtotals, strict=False):
                total += np.bincount(centre_idx.ravel(), subtotal.ravel(), len(total))

        frontier: _CandidateGroups = defaultdict(list)
        roots = np.arange(self._levels[0].shape[1] // CELLS_PER_PARENT)
        offset = 0
        for k in map(len, runs):
            centre_idx = np.arange(offset, offset + k)[:, None].repeat(
                len(roots), axis=1
            )
            frontier[k].append((centre_idx, roots))
            offset += k
        for level in self._levels:
            next_frontier: _CandidateGroups = defaultdict(list)
            for centre_idx, parents in _iter_candidate_batches(frontier):
                cells = _gather_members(
                    level.reshape(_FIGURES, -1, CELLS_PER_PARENT), parents
                )
                candidates = centres.take(centre_idx, axis=1)
                mask = _candidate_mask(cells, candidates)
                counts = mask.sum(axis=0, dtype=np.uint16)
                inertias = _inertias(cells, candidates) if with_inertia else None
                accumulate(
                    centre_idx,
                    mask & (counts == 1),
                    cells[_SUMS.start : _SCATTER],
                    inertias,
                )
                for count in range(2, int(counts.max()) + 1):
                    child_idx, parent_idx = np.nonzero(counts == count)
                    remaining = (
                        centre_idx.T[parent_idx][mask[:, child_idx, parent_idx].T]
                        .reshape(-1, count)
                        .T
                    )
                    next_frontier[count].append(
                        (remaining, parents[parent_idx] * CELLS_PER_PARENT + child_idx)
                    )
            frontier = next_frontier
        for centre_idx, parents in _iter_candidate_batches(frontier):
            points = _gather_members(self._points, parents)
            distances = _distances(points[:-1], centres.take(centre_idx, axis=1))
            nearest = distances == distances.min(axis=0)
            for i in range(1, len(centre_idx)):
                nearest[i] &= ~nearest[:i].any(axis=0)
            points[:-1] *= points[-1]
            accumulate(
                centre_idx,
                nearest,
                points,
                distances * points[-1] if with_inertia else None,
            )
        return totals.T

    def race(self, centres: np.ndarray, salt: np.uint64) -> tuple[float, ...]:
        """Equivalent to ``Block.race``, pruning top-level cells by a sampling key lower bound."""
        cells = self._levels[0]
        points = self._points.reshape(len(self._points), cells.shape[1], -1)
        identities = self._identities.reshape(cells.shape[1], -1)
        max_offsets = (
            np.abs(cells[_MIDDLE] - centres.reshape(-1, 3, 1))
            + cells[_HALF_WIDTH]
            + NEAR_TIE
        )
        max_distances = (
            (max_offsets**2).sum(axis=1).min(axis=0) if len(centres) else 1.0
        )
        max_hashes = [
            hashed(chunk, salt).max(axis=1) for chunk in np.array_split(identities, 8)
        ]
        with np.errstate(divide="ignore"):
            lower_bounds = exponentials(np.concatenate(max_hashes)) / (
                points[-1].max(axis=1) * max_distances
            )

        def sample_from_cells(cell_idx: np.ndarray) -> tuple[float, ...]:
            candidate_points = points.take(cell_idx, axis=1).reshape(len(points), -1)
            return Block(candidate_points, identities[cell_idx].ravel()).race(
                centres, salt
            )

        upper_bound = sample_from_cells(lower_bounds.argmin(keepdims=True))[0]
        return sample_from_cells(
            np.flatnonzero(~(lower_bounds > upper_bound * (1 + NEAR_TIE)))
        )


def pack_block(group: int, values: np.ndarray) -> pa.RecordBatch:
    """Serialize an array with rows of coordinates, weights and identities to one ``PACKED`` row."""
    levels = []
    if values.shape[1] >= MIN_POINTS_FOR_CELLS and np.isfinite(values).all():
        values = _partition_into_cells(values)
        levels = _levels(values[:-2], values[-2])
    cells = pa.array([[level.tobytes() for level in levels]], pa.list_(pa.binary()))
    points = values[:-1].tobytes()
    identities = values[-1].astype(np.uint64).tobytes()
    return pa.record_batch(
        {
            "group": [group],
            "points": [points],
            "identities": [identities],
            "cells": cells,
        }
    )


def unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Block | CellBlock]]:
    """Deserialize each ``PACKED`` row to a (group, block) pair. Only ``race`` needs identities."""
    for batch in batches:
        for row in batch.to_struct_array():
            points = np.frombuffer(row["points"].as_buffer()).reshape(4, -1)
            identities = None
            if "identities" in batch.column_names:
                identities = np.frombuffer(row["identities"].as_buffer(), np.uint64)
            levels = [
                np.frombuffer(raw.as_buffer()).reshape(_FIGURES, -1)
                for raw in row["cells"]
            ]
            block = (
                CellBlock(points, identities, levels)
                if levels
                else Block(points, identities)
            )
            yield row["group"].as_py(), block


def _iter_candidate_batches(
    frontier: _CandidateGroups,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for entries in frontier.values():
        centre_idx, cell_idx = map(np.hstack, zip(*entries, strict=True))
        for start in range(0, len(cell_idx), CELLS_AT_ONCE):
            yield centre_idx[:, start : start + CELLS_AT_ONCE], cell_idx[
                start : start + CELLS_AT_ONCE
            ]


def _gather_members(members: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Copy the members of the given cells into an array of shape (fields, members, parents)."""
    return members.take(parents, axis=1).transpose(0, 2, 1).copy()


def _candidate_mask(cells: np.ndarray, contenders: np.ndarray) -> np.ndarray:
    """Return a mask of candidate centres not dominated by another over a cell's bounding box."""
    norms = (contenders * contenders).sum(axis=0)
    tolerance = NEAR_TIE * (1 + norms.max(axis=0))
    mask = np.ones((len(norms), *cells.shape[1:]), bool)
    for i, j in combinations(range(len(norms)), 2):
        gradient = 2 * (contenders[:, j] - contenders[:, i])
        distance_diff = np.einsum("dp,dmp->mp", gradient, cells[_MIDDLE]) + (
            norms[i] - norms[j]
        )
        bound = (
            np.einsum("dp,dmp->mp", np.abs(gradient), cells[_HALF_WIDTH]) + tolerance
        )
        mask[i] &= distance_diff <= bound
        mask[j] &= -distance_diff <= bound
    return mask


def _distances(places: np.ndarray, contenders: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances with shape (candidates, members, parents)."""
    return sum(
        (x - centre[:, None]) ** 2 for x, centre in zip(places, contenders, strict=True)
    )


def _partition_into_cells(values: np.ndarray) -> np.ndarray:
    """Partition points into cells by repeated median splits along each cell's widest axis.

    The result has shape (fields, cells, points). The input is padded with zero-weight copies of
    the last point so that every split is even.
    """
    count = values.shape[1]
    max_depth = math.ceil(math.log2(count / POINTS_PER_CELL))
    values = np.pad(values, ((0, 0), (0, -count % 2**max_depth)), "edge")
    values[-2, count:] = 0
    for depth in range(max_depth):
        coordinates = values[:-2].reshape(3, 2**depth, -1)
        cell_idx = np.arange(2**depth)
        split_keys = coordinates[np.ptp(coordinates, axis=2).argmax(axis=0), cell_idx]
        order = (
            split_keys.argpartition(split_keys.shape[1] // 2)
            + cell_idx[:, None] * split_keys.shape[1]
        )
        values = values.take(order.ravel(), axis=1)
    return values.reshape(len(values), 2**max_depth, -1)


def _levels(coordinates: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Compute cell statistics for each tree level, from the top down to the given cells."""
    low = coordinates.min(axis=2)
    high = coordinates.max(axis=2)
    sums = np.einsum("dcp,cp->dc", coordinates, weights)
    weight = weights.sum(axis=1)
    deviations = coordinates - _means(sums, weight)[:, :, None]
    scatter = np.einsum("dcp,dcp,cp->c", deviations, deviations, weights)
    cells = np.vstack([(low + high) / 2, (high - low) / 2, sums, weight, scatter])
    if len(weight) <= MAX_OUTER_CELLS:
        return [cells]
    num_parents = len(weight) // CELLS_PER_PARENT
    return [
        *_levels(
            coordinates.reshape(3, num_parents, -1), weights.reshape(num_parents, -1)
        ),
        cells,
    ]


def _means(sums: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return sums / np.where(weight > 0, weight, 1)


def _inertias(cells: np.ndarray, contenders: np.ndarray) -> np.ndarray:
    means = _means(cells[_SUMS], cells[_WEIGHT])
    return cells[_SCATTER] + cells[_WEIGHT] * _distances(means, contenders)

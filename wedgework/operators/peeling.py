"""The task-local step of truss decomposition: peeling one block of triangles.

Each block receives the total support of the edges it shares with other blocks and assumes that triangles
outside the block are never removed. This can only overestimate a level, so the result is a valid upper bound.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd

SIDES = ("uv", "uw", "vw")
SUPPORTS = tuple(f"{side}_support" for side in SIDES)


def peel_blocks(
    frames: Iterable[pd.DataFrame], by: Sequence[str], block_rows: int, lowest: int = 0
) -> Iterator[pd.DataFrame]:
    """Tighten the ``level`` of triangles sorted by ``place``, in blocks that never split a ``place`` group.

    Triangles whose level drops below ``lowest`` are no longer needed and are subtracted from the supports.
    """
    buffer, n_rows = [], 0
    for frame in frames:
        place_ids = frame["place"].to_numpy()
        last_group_start = np.searchsorted(place_ids, place_ids[-1])
        if n_rows >= block_rows and last_group_start:
            yield _peel_block([*buffer, frame.iloc[:last_group_start]], by, lowest)
            buffer = []
            n_rows = 0
            frame = frame.iloc[last_group_start:]
        buffer.append(frame)
        n_rows += len(frame)
    if buffer:
        yield _peel_block(buffer, by, lowest)


def _peel_block(
    frames: Sequence[pd.DataFrame], by: Sequence[str], lowest: int
) -> pd.DataFrame:
    block = pd.concat(frames, ignore_index=True)
    edge_keys = [*by, "u", "v"]
    edges = pd.concat(
        [block[[*by, *side]].set_axis(edge_keys, axis=1) for side in SIDES]
    )
    edge_ids = (
        edges.groupby(edge_keys, sort=False)
        .ngroup()
        .to_numpy()
        .reshape(len(SIDES), -1)
        .T
    )
    support = np.bincount(edge_ids.ravel())
    shared_support = block[list(SUPPORTS)].to_numpy()
    np.maximum.at(support, edge_ids, shared_support)
    block["level"] = level = peel(edge_ids, support, block["level"].to_numpy())
    np.subtract.at(support, edge_ids[level < lowest], 1)
    block[list(SUPPORTS)] = np.where(
        shared_support > 0, np.maximum(support[edge_ids], 1), 0
    )
    return block


def peel(edge_ids: np.ndarray, support: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """Return the level at which each triangle is removed, given the IDs of its three edges.

    A triangle is removed at level ``k`` if its ``bound`` is ``k`` or one of its edges has at most ``k``
    remaining triangles. Each iteration visits only the triangles of edges that just reached that threshold.
    """
    support, level = support.copy(), bound.copy()
    triangles_by_edge = np.argsort(edge_ids.ravel()) // len(SIDES)
    triangle_counts = np.bincount(edge_ids.ravel())
    offsets = np.cumsum(triangle_counts) - triangle_counts
    is_active = np.ones(len(edge_ids), dtype=bool)
    remaining = np.arange(len(edge_ids))
    while len(remaining := remaining[is_active[remaining]]):
        max_level = np.minimum(
            bound[remaining], support[edge_ids[remaining]].min(axis=1)
        )
        k = max_level.min()
        frontier = remaining[max_level == k]
        while len(frontier):
            is_active[frontier], level[frontier] = False, k
            edges, decrements = np.unique(edge_ids[frontier], return_counts=True)
            peeled_edges = edges[
                (support[edges] > k) & (support[edges] - decrements <= k)
            ]
            support[edges] -= decrements
            affected_triangles = triangles_by_edge[
                _concat_ranges(offsets[peeled_edges], triangle_counts[peeled_edges])
            ]
            frontier = np.unique(affected_triangles[is_active[affected_triangles]])
    return level


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )

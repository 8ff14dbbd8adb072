"""Count pairs of frequency ranks using direct addressing.

The pair matrix is split into tiles. More frequent items have lower ranks, so most occurrences fall in a
few tiles near the origin. These dense tiles are counted in an array with one cell per pair. The
remaining tiles are sparse, so their pairs are sorted to produce coordinates and counts.
"""

from __future__ import annotations

import numpy as np

CELL_DTYPE = np.dtype([("left", "i8"), ("right", "i8"), ("count", "i8")])
# Two ranks below this limit can be packed into one int64 address.
MAX_ADDRESSABLE_RANK = 1 << 31

# A 256 x 256 tile of counters fits in the CPU cache.
_TILE_SIZE_BITS = 8
_TILE_SIZE = 1 << _TILE_SIZE_BITS
# Tiles with a row or column index at or above this are always treated as sparse.
_DENSE_GRID_SIZE = 32
# A tile is dense if it has at least one occurrence per this many cells, which also bounds total dense tile memory.
_CELLS_PER_OCCURRENCE = 8


def count_pairs(
    left: np.ndarray, right: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return one `CELL_DTYPE` record per distinct pair of non-negative ranks, summing its `weights` (default 1 each)."""
    tile_ids = np.minimum(left >> _TILE_SIZE_BITS, _DENSE_GRID_SIZE) * (
        _DENSE_GRID_SIZE + 1
    ) + np.minimum(right >> _TILE_SIZE_BITS, _DENSE_GRID_SIZE)
    tile_counts = np.bincount(tile_ids, minlength=(_DENSE_GRID_SIZE + 1) ** 2).reshape(
        _DENSE_GRID_SIZE + 1, -1
    )
    dense_tiles = np.nonzero(
        tile_counts[:_DENSE_GRID_SIZE, :_DENSE_GRID_SIZE] * _CELLS_PER_OCCURRENCE
        >= _TILE_SIZE**2
    )
    tile_to_slot = np.full(tile_counts.shape, -1, np.int32)
    tile_to_slot[dense_tiles] = np.arange(len(dense_tiles[0]))
    slots = tile_to_slot.ravel()[tile_ids]

    def select_pairs(indices: np.ndarray) -> tuple:
        return (
            left[indices],
            right[indices],
            None if weights is None else weights[indices],
        )

    has_large_rank = (left | right) >= MAX_ADDRESSABLE_RANK
    dense_idx, sparse_idx, large_idx = map(
        np.flatnonzero, (slots >= 0, (slots < 0) & ~has_large_rank, has_large_rank)
    )
    cell_arrays = (
        _count_dense(dense_tiles, slots[dense_idx], *select_pairs(dense_idx)),
        _count_sparse(*select_pairs(sparse_idx)),
        _count_large_ranks(*select_pairs(large_idx)),
    )
    return np.concatenate(cell_arrays)


def _count_dense(
    dense_tiles: tuple,
    slots: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    weights: np.ndarray | None,
) -> np.ndarray:
    """Count pairs in dense tiles. `dense_tiles` holds the tile rows and columns, and `slots` each pair's index into them."""
    tile_rows, tile_cols = dense_tiles
    counts = np.bincount(
        (slots * _TILE_SIZE + left % _TILE_SIZE) * _TILE_SIZE + right % _TILE_SIZE,
        weights,
    )
    addresses = np.flatnonzero(counts)
    slots = addresses >> 2 * _TILE_SIZE_BITS
    row_offsets = (addresses >> _TILE_SIZE_BITS) % _TILE_SIZE
    col_offsets = addresses % _TILE_SIZE
    return _build_cells(
        tile_rows[slots] * _TILE_SIZE + row_offsets,
        tile_cols[slots] * _TILE_SIZE + col_offsets,
        counts[addresses],
    )


def _count_sparse(
    left: np.ndarray, right: np.ndarray, weights: np.ndarray | None
) -> np.ndarray:
    addresses = left.astype(np.int64) << 32 | right
    if weights is None:
        addresses, counts = np.unique(addresses, return_counts=True)
    else:
        addresses, inverse = np.unique(addresses, return_inverse=True)
        counts = np.bincount(inverse, weights)
    return _build_cells(addresses >> 32, addresses & 0xFFFFFFFF, counts)


def _count_large_ranks(
    left: np.ndarray, right: np.ndarray, weights: np.ndarray | None
) -> np.ndarray:
    """Count pairs whose ranks are too large for a packed address by first remapping the ranks to contiguous indices."""
    (unique_left, left_codes), (unique_right, right_codes) = (
        np.unique(ranks, return_inverse=True) for ranks in (left, right)
    )
    cells = _count_sparse(left_codes, right_codes, weights)
    return _build_cells(
        unique_left[cells["left"]], unique_right[cells["right"]], cells["count"]
    )


def _build_cells(left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> np.ndarray:
    cells = np.empty(len(counts), CELL_DTYPE)
    cells["left"], cells["right"], cells["count"] = left, right, counts
    return cells

"""A K^2-treap (Brisaboa et al., 2016) over one shard's term-document matrix, with top-k search.

The structure is a quadtree in which each cell stores its maximum-weight point and passes the remaining points down to
its four quadrants. There is therefore one node per point, and a node's impact is an upper bound for its subtree. Nodes
are numbered in level order starting at 1, and 0 denotes an empty cell.
"""

from collections.abc import Sequence

import numpy as np

# Number of top ranges expanded per search step, so that numpy can vectorize over all their paths.
RANGES_PER_STEP = 256
# Above this many open paths (e.g. for a query with very many terms), the narrowest ranges are processed first.
MAX_OPEN_PATHS = 1 << 22

_BIT_SPREAD_MASKS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def _spread_bits(count: int) -> np.ndarray:
    """Return the integers in [0, `count`) with a zero inserted before each bit, for Morton encoding."""
    values = np.arange(count)
    for shift, mask in _BIT_SPREAD_MASKS:
        values = (values | values << shift) & mask
    return values


def _pack(values: np.ndarray) -> bytes:
    return values.astype(np.min_scalar_type(values.max()).newbyteorder("<")).tobytes()


def _unpack(packed: bytes, count: int) -> np.ndarray:
    return np.frombuffer(packed, f"<u{len(packed) // count}").astype(np.int32)


def grid_height(n_rows: int, n_columns: int) -> int:
    """Return the quadtree height: how many times the grid's bounding square is halved to reach single-point cells."""
    return max(n_rows - 1, n_columns - 1, 1).bit_length()


def build_levels(
    rows: np.ndarray, columns: np.ndarray, impact_ranks: np.ndarray, height: int
) -> list[dict[str, bytes]]:
    """Build the compressed tree levels, root first, from distinct points with non-negative impact ranks.

    In each level, `quarters` is a bitmap with four bits per parent node marking its non-empty quadrants. For each of
    these, `rows` and `columns` hold the point's offset within the cell, and `drops` holds the parent's impact rank
    minus its own. Values are packed into the smallest integer type that fits.
    """
    morton_codes = (
        _spread_bits(rows.max() + 1)[rows] << 1
        | _spread_bits(columns.max() + 1)[columns]
    )
    order = np.argsort(morton_codes)
    morton_codes = morton_codes[order]
    rows = rows[order]
    columns = columns[order]
    impact_ranks = impact_ranks[order]
    # In Morton order a cell's points are contiguous, and a new cell starts where a high enough bit of the code changes.
    changed_bits = np.concatenate(
        [[1 << 2 * height], morton_codes[1:] ^ morton_codes[:-1]]
    )
    unassigned_keys = impact_ranks.astype(np.int64) << 32 | np.arange(len(morton_codes))

    levels = []
    parent_cells = np.zeros(1, np.int64)
    parent_ranks = impact_ranks.max(keepdims=True)
    for shift in range(height, -1, -1):
        cell_max_keys = np.maximum.reduceat(
            unassigned_keys, np.flatnonzero(changed_bits >= 1 << 2 * shift)
        )
        points = cell_max_keys[cell_max_keys >= 0] & 0xFFFFFFFF
        if not len(points):
            break
        unassigned_keys[points] = -1
        cells = morton_codes[points] >> 2 * shift
        offset_mask = (1 << shift) - 1
        parents = np.searchsorted(parent_cells, cells >> 2)
        quadrant_bitmap = np.zeros(4 * len(parent_cells), bool)
        quadrant_bitmap[4 * parents + (cells & 3)] = True
        levels.append(
            {
                "quarters": np.packbits(quadrant_bitmap).tobytes(),
                "rows": _pack(rows[points] & offset_mask),
                "columns": _pack(columns[points] & offset_mask),
                "drops": _pack(parent_ranks[parents] - impact_ranks[points]),
            }
        )
        parent_cells = cells
        parent_ranks = impact_ranks[points]
    return levels


class K2Treap:
    """The output of `build_levels`, decoded for searching. `impact_by_rank` lists the impacts in ascending order.

    Node `n` stores the point at (`rows[n]`, `columns[n]`), and its quadrants are `children[4 * n : 4 * n + 4]`.
    """

    def __init__(
        self,
        levels: Sequence[dict[str, bytes]],
        height: int,
        impact_by_rank: np.ndarray,
    ) -> None:
        row_origins = column_origins = zero = np.zeros(1, np.int32)
        impact_ranks = np.array([len(impact_by_rank) - 1], np.int32)
        bitmaps, nodes = [], [(zero - 1, zero, zero)]
        for shift, level in zip(range(height, -1, -1), levels):
            bitmaps.append(
                np.unpackbits(
                    np.frombuffer(level["quarters"], np.uint8),
                    count=4 * len(impact_ranks),
                )
            )
            slots = np.flatnonzero(bitmaps[-1]).astype(np.int32)
            parents = slots >> 2
            row_origins = row_origins[parents] | (slots >> 1 & 1) << shift
            column_origins = column_origins[parents] | (slots & 1) << shift
            row_offsets, column_offsets, rank_deltas = (
                _unpack(level[name], len(slots))
                for name in ("rows", "columns", "drops")
            )
            impact_ranks = impact_ranks[parents] - rank_deltas
            nodes.append(
                (
                    row_origins + row_offsets,
                    column_origins + column_offsets,
                    impact_by_rank[impact_ranks],
                )
            )
        self.height = height
        self.rows, self.columns, self.impacts = map(np.concatenate, zip(*nodes))
        self.width = int(self.columns.max()) + 1
        # A child's node number is the rank (cumulative count of set bits) of its bit in the topology bitmap.
        topology = np.concatenate(
            [
                np.zeros(4, np.uint8),
                *bitmaps[1:],
                np.zeros(4 * len(impact_ranks), np.uint8),
            ]
        )
        self.children = (np.cumsum(topology, dtype=np.int32) + 1) * topology

    def best_columns(
        self, rows: np.ndarray, weights: np.ndarray, k: int, floor: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` columns and their scores (weighted sums over the distinct `rows`) of at least `floor`.

        Uses best-first branch and bound. Each open column range tracks one node per row: the cell where that row's
        path intersects the range. The range with the highest upper bound is split first, descending all its paths
        together, and a range is pruned once its bound falls below the k-th best score so far. Ties are broken by the
        lower column index.
        """
        # Per-column score contributed by the queried rows' points in cells that have already been visited.
        partial_scores = np.zeros(self.width + 1, np.int64)
        quadrant_offsets = 2 * (
            rows >> np.arange(self.height, dtype=np.int32)[:, None] & 1
        )
        batch_size = min(RANGES_PER_STEP, MAX_OPEN_PATHS // (4 * len(rows)) + 1)
        top_columns, top_scores = np.zeros((2, 0), np.int64)
        # Each range is (upper bound, first column, log2 of width).
        ranges = np.array([[floor, 0, self.height]])
        paths = np.ones((1, len(rows)), np.int32)
        while len(ranges):
            queue = np.argsort(
                ranges[:, 2] if paths.size > MAX_OPEN_PATHS else -ranges[:, 0]
            )
            batch = queue[:batch_size]
            pending = queue[batch_size:]
            batch = batch[np.argsort(ranges[batch, 1])]
            nodes, shifts = paths[batch], ranges[batch, 2] - 1

            row_matches = np.flatnonzero(self.rows.take(nodes) == rows)
            points = nodes.take(row_matches)
            np.add.at(
                partial_scores,
                self.columns[points],
                weights[row_matches % len(rows)] * self.impacts[points],
            )

            left_quadrants = 4 * nodes + quadrant_offsets[shifts]
            child_nodes = self.children.take(
                np.hstack([left_quadrants, left_quadrants + 1]).reshape(-1, len(rows))
            )
            edges = np.minimum(
                ranges[batch, 1, None] + (np.arange(3) << shifts[:, None]), self.width
            )
            max_partial_scores = (
                np.maximum.reduceat(partial_scores, edges.ravel())
                .reshape(-1, 3)[:, :2]
                .ravel()
            )
            upper_bounds = self.impacts.take(child_nodes) @ weights + max_partial_scores
            subranges = np.column_stack(
                [upper_bounds, edges[:, :2].ravel(), shifts.repeat(2)]
            )

            # For a single-column range, the upper bound is the exact score.
            if len(
                leaves := subranges[(subranges[:, 2] == 0) & (upper_bounds >= floor)]
            ):
                top_columns = np.concatenate([top_columns, leaves[:, 1]])
                top_scores = np.concatenate([top_scores, leaves[:, 0]])
                top_indices = np.lexsort([top_columns, -top_scores])[:k]
                top_columns = top_columns[top_indices]
                top_scores = top_scores[top_indices]
                floor = top_scores[-1] if len(top_scores) == k else floor
            pending = pending[ranges[pending, 0] >= floor]
            is_candidate = (subranges[:, 2] > 0) & (upper_bounds >= floor)
            ranges = np.concatenate([ranges[pending], subranges[is_candidate]])
            paths = np.concatenate([paths[pending], child_nodes[is_candidate]])
        return top_columns, top_scores

"""Vectorized upper bounds on the pairwise intersection sizes between two blocks of sets."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# Maximum size of the set-by-element incidence matrix. Kept below 2 ** 24 so that float32 counts are exact.
MATRIX_CELLS = 1 << 22


def compute_overlap_upper_bounds(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the overlap of each set indexed by `left` with each other set indexed by `right`.

    The most frequent elements, as many as fit in the matrix, are counted exactly. For the rest, each set's number of
    rare elements shared with any other set is counted, and the smaller of the pair's two counts is added. The bound
    is therefore exact when all shared elements fit in the matrix.
    """
    set_indices = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    element_ids = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    frequencies = np.bincount(element_ids)
    shared_ids = np.flatnonzero(frequencies > 1)
    frequent_ids = shared_ids[
        np.argsort(-frequencies[shared_ids], kind="stable")[: MATRIX_CELLS // len(sets)]
    ]
    column_by_element = np.full(len(frequencies), -1)
    column_by_element[frequent_ids] = np.arange(len(frequent_ids))
    columns = column_by_element[element_ids]
    is_frequent = columns >= 0

    matrix = np.zeros((len(sets), len(frequent_ids)), np.float32)
    matrix[set_indices[is_frequent], columns[is_frequent]] = 1
    rare_counts = np.bincount(
        set_indices[~is_frequent & (frequencies[element_ids] > 1)], minlength=len(sets)
    )
    return (matrix[left] @ matrix[right].T).astype(np.int64) + np.minimum.outer(
        rare_counts[left], rare_counts[right]
    )

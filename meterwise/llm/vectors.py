"""Embedding columns as NumPy matrices of scaled whole numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def whole_vectors(column: pa.Array, scale: int, most: float = 2.0**62) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each vector length, the rows that have it and a matrix of ``floor(scale * component)`` in double precision.

    Left out are rows whose vector is null or empty, or holds a component that is null, not
    finite or, once scaled, beyond ``most``.
    """
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = column.flatten()
    missing = values.is_null().to_numpy(zero_copy_only=False) if values.null_count else None
    values = pc.fill_null(values, 0).to_numpy(zero_copy_only=False).astype(np.float64)
    ends = np.cumsum(sizes, dtype=np.int64)
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        at = (ends[rows] - size)[:, None] + np.arange(size)
        with np.errstate(over="ignore", invalid="ignore"):
            whole = np.floor(values[at] * scale) + 0.0
            good = (np.abs(whole) <= most).all(1)
        if missing is not None:
            good &= ~missing[at].any(1)
        if good.any():
            yield rows[good], whole[good]

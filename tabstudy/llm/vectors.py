"""Vectors as exact integers, for work that must not depend on the order of additions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Scaled components stay below this size, so that squared distances of up to 128 components fit into 64 bits.
LARGEST = 1 << 27


def scaled_rows(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, integers) of the vectors with exactly ``size`` components, each floor(scale * component).

    Vectors that hold a null, a non-finite component or one of ``LARGEST`` and more
    after scaling are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    places = np.flatnonzero(lengths == size)
    values = column.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False)
    scaled = np.floor(values.astype(np.float64).reshape(len(places), size) * scale)
    usable = (np.abs(scaled) < LARGEST).all(axis=1)  # false for what is not a number
    return places[usable], scaled[usable].astype(np.int64)

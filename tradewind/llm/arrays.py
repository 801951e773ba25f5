"""Hold and send arrays in few bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd


def planes(column: np.ndarray) -> bytes:
    """An array as bytes, all lowest ones first: the high bytes of small numbers then compress to nothing."""
    return np.ascontiguousarray(column).view(np.uint8).reshape(len(column), -1).T.tobytes()


def unpacked(rows: Iterable[bytes], kind: type) -> np.ndarray:
    """The arrays of several rows in turn, as one."""
    size = np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(data, np.uint8).reshape(size, -1).T.ravel().view(kind) for data in rows])


def in_slices(batches: Iterable[pd.DataFrame], rows: int = 1_000) -> Iterator[pd.DataFrame]:
    """The same rows in smaller batches, where a result is much larger than its row."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows].reset_index(drop=True)

"""Compare each row with the rows before and after it in sorted partitions, in bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def sorted_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], slice]]:
    """Yield (columns, rows): every row of the partition falls once in ``rows``,
    beside its neighbours on both sides (as far as the partition has them)."""
    held: list[np.ndarray] | None = None
    first = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns)]
        if len(columns[0]) > 1:
            yield columns, slice(first, len(columns[0]) - 1)
            first = 1
        held = [column[-2:] for column in columns]
    if held is not None:
        yield held, slice(first, len(held[0]))


def same_as_neighbours(rows: slice, *columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each of ``rows`` equals the row before it and the row after it in all ``columns``."""
    same = np.logical_and.reduce([column[1:] == column[:-1] for column in columns])
    return np.concatenate([[False], same])[rows], np.concatenate([same, [False]])[rows]

"""Runs of whole groups from sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def borders(table: pa.Table, keys: list[str]) -> np.ndarray:
    """The first row of each group of equal, neighbouring keys, and the number of rows."""
    new = np.ones(table.num_rows + 1, bool)
    if table.num_rows > 1:
        new[1:-1] = np.any([(v := table[k].to_numpy())[1:] != v[:-1] for k in keys], axis=0)
    return np.flatnonzero(new)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows, the last excepted, that cut no group in two."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            table = pa.Table.from_batches(held)
            cut = int(borders(table, keys)[-2])
            if cut:
                yield table.slice(0, cut).combine_chunks()
                held, count = table.slice(cut).to_batches(), table.num_rows - cut
    if count:
        yield pa.Table.from_batches(held).combine_chunks()

"""Groups of rows in sorted partitions, for functions over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def groups(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """The runs of rows with equal ``by`` columns in a sorted partition, also where they cross batches."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows]).combine_chunks()
        values = np.stack([rows[c].to_numpy() for c in by])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1).tolist()]
        yield from (rows.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))
        rest = rows.slice(cuts[-1])
    if rest is not None and len(rest):
        yield rest

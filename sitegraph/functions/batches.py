"""Arrow batches in pieces that a Python step can hold together with what it makes of them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of documents that a step works on at once.
BYTES_AT_ONCE = 1 << 20


def by_size(batches: Iterable[pa.RecordBatch], column: str = "body", most: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices whose ``column`` has ``most`` bytes, or that have one row.

    Spark's batches hold up to 10,000 documents, and what is found in them can take many
    times their size.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, end - start)
            start = end

"""Cut Arrow batches by size, so that a task's memory does not follow the length of its texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

#: Bytes that are worked on at once; Python strings, words and hashes take many times as much.
PART_BYTES = 2 << 20


def parts(batches: Iterable[pa.RecordBatch], most: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in the same order, in parts of at most ``most`` bytes or of one row."""
    for batch in batches:
        if batch.num_rows < 2 or batch.nbytes <= most:
            yield batch
        else:
            half = batch.num_rows // 2
            yield from parts((batch.slice(0, half), batch.slice(half)), most)

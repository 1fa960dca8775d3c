"""Bounded memory for Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

#: Documents whose words are held at a time.
SLICE = 500
#: Words longer than this are computed anew instead of being remembered.
LONGEST_KEPT = 64


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class Memory(dict):
    """Results of ``compute`` by word; emptied when ``limit`` words are known."""

    def __init__(self, compute: Callable, limit: int = 600_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word: str):
        value = self.compute(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value

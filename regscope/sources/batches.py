"""Rows that Python makes, handed back to Spark a few at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

# Rows and characters of text in a batch, bounding a task's Python memory.
MOST_ROWS, MOST_TEXT = 1024, 8 << 20


def record_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of limited size, so that no task holds all rows of its input."""
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    out, held = [], 0
    for row in rows:
        out.append(row)
        held += sum(len(v) for v in row if isinstance(v, str))
        if len(out) >= MOST_ROWS or held >= MOST_TEXT:
            yield batch()
            out, held = [], 0
    if out:
        yield batch()


def plain_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of ``batches`` as Python values, one at a time."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield tuple(c[k].as_py() for c in batch.columns)

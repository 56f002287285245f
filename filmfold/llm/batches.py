"""Arrow batches of bounded size, with results attached to the rows they belong to."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text that one call of a batch function sees, unless a single text is longer.
BATCH_BYTES = 2_000_000


def by_bytes(batches: Iterator[pa.RecordBatch], text: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``most`` bytes of text, and one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    # The process lives on after its task; what Arrow holds in reserve would be missing elsewhere.
    pa.default_memory_pool().release_unused()


def free_name(taken: Sequence[str], wanted: str) -> str:
    """Return ``wanted``, with underscores appended until no column has that name."""
    names = {c.lower() for c in taken}
    while wanted.lower() in names:
        wanted += "_"
    return wanted


def attach(df: DataFrame, text: str, keep: Sequence[str], fields: str,
           compute: Callable[[pa.Array], Sequence[pa.Array]]) -> tuple[DataFrame, str]:
    """Run ``compute`` over the texts and return the ``keep`` columns with its results.

    The results (one array for each of ``fields``, a DDL string) go into one struct column whose
    name is free in ``df``, so that no column of the input can clash with them. Returns the frame
    and that column's name.
    """
    name = free_name(df.columns, "found")
    found = T.StructType.fromDDL(fields)
    schema = T.StructType([*(df.schema[c] for c in keep), T.StructField(name, found)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, text):
            values = pa.StructArray.from_arrays([pa.array(x) for x in compute(batch.column(text))], found.names)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), values], [*keep, name])

    return df.select(*dict.fromkeys([*keep, text])).mapInArrow(run, schema), name


def runs(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[list[pa.RecordBatch]]:
    """Group sorted rows by some columns; a run may span batches."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in by], 1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if held and tuple(keys[a]) != last:
                yield held
                held = []
            held.append(batch.slice(a, b - a))
            last = tuple(keys[a])
    if held:
        yield held


def chunks(values: np.ndarray, n: int = 64) -> tuple[pa.Array, pa.Array]:
    """Cut a task's array into numbered rows, so that tasks can add up all tasks' arrays side by side."""
    return pa.array(range(n), pa.int32()), pa.array([x.astype(np.float32).tobytes() for x in np.array_split(values, n)], pa.binary())


def add_chunks(df: DataFrame, size: int) -> np.ndarray:
    """Add up arrays that came as ``chunks`` in two columns, number and bytes. The result has a fixed size."""
    number, values = df.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, [number]):
            total = sum(np.frombuffer(x, np.float32).astype(np.float64) for b in run for x in b.column(values).to_pylist())
            yield pa.RecordBatch.from_arrays([run[0].column(number)[:1], pa.array([total.tobytes()], pa.binary())], [number, values])

    rows = df.repartition(number).sortWithinPartitions(number).mapInArrow(add, df.schema).collect()
    return np.concatenate([np.frombuffer(r[1], np.float64) for r in sorted(rows)]) if rows else np.zeros(size)


def summed(df: DataFrame, text: str, measure: Callable[[pa.Array], np.ndarray], size: int) -> np.ndarray:
    """Return the sum of ``measure(texts)``, an array of ``size`` values, over all texts of ``df``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in by_bytes(batches, text):
            total += measure(batch.column(text))
        if total.any():
            yield pa.RecordBatch.from_arrays([*chunks(total)], ["chunk", "part"])

    return add_chunks(df.select(text).mapInArrow(run, "chunk int, part binary"), size)

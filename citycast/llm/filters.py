"""Bloom filters over 16-byte keys, built in tasks with numpy.

Their size is a parameter and does not grow with the data, so they may be sent
to every task. An overfull filter reports keys that it does not hold; callers
compare what it reports exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

FILTER_BITS = 1 << 25
PROBES = 4


def _places(keys: list[bytes], bits: int) -> np.ndarray:
    """Filter positions of each key, one row per probe."""
    halves = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
    steps = np.arange(PROBES, dtype=np.uint64)[:, None]
    return (halves[:, 0] + steps * (halves[:, 1] | np.uint64(1))) % np.uint64(bits)


def _packed(flags: np.ndarray) -> bytes:
    return np.packbits(flags, bitorder="little").tobytes()


def once_and_twice(sets: Iterable[set[bytes]], bits: int = FILTER_BITS) -> tuple[bytes, bytes]:
    """Filters of the keys in at least one and in at least two of ``sets``."""
    once, twice = np.zeros(bits, bool), np.zeros(bits, bool)
    for keys in sets:
        if keys:
            at = _places(list(keys), bits)
            twice[at[:, once[at].all(0)]] = True
            once[at] = True
    return _packed(once), _packed(twice)


def merge(a: tuple[bytes, bytes], b: tuple[bytes, bytes]) -> tuple[bytes, bytes]:
    """Filters of two collections of sets taken together: seen once in both means seen twice."""
    a1, a2, b1, b2 = (np.frombuffer(x, np.uint64) for x in (*a, *b))
    return (a1 | b1).tobytes(), (a2 | b2 | (a1 & b1)).tobytes()


def may_hold(packed: bytes, keys: list[bytes]) -> np.ndarray:
    """For each key, whether the filter may hold it; false is certain."""
    if not keys:
        return np.zeros(0, bool)
    at = _places(keys, len(packed) * 8)
    words = np.frombuffer(packed, np.uint8)
    return ((words[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(0)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 1000):
    """The batches cut to at most ``rows`` rows, so that what is made from whole texts stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def sliced(table: bytes, parts: int = 64) -> pa.RecordBatch:
    """A task's table in numbered slices of equal size, for :func:`merged`."""
    size = len(table) // parts
    return pa.RecordBatch.from_pydict({"slice": range(parts), "part": [table[i * size:(i + 1) * size] for i in range(parts)]})


def merged(tables: DataFrame, combine) -> list[bytes]:
    """Combine all tasks' tables, given as ``tables(slice, part)``, and return the slices in order.

    Every slice is combined in a task of its own, one part after another, so the driver
    receives one table however many tasks there are.
    """
    def join(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total = None, None
        for batch in parts:
            for number, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                total = part.as_py() if total is None else combine(total, part.as_py())
        yield pa.RecordBatch.from_pydict({"slice": [number], "part": [total]})

    found = tables.groupBy("slice").applyInArrow(join, "slice long, part binary").toArrow().sort_by("slice")
    return found["part"].to_pylist()


def merged_filters(rows: DataFrame, sets_of, bits: int = FILTER_BITS) -> tuple[bytes, bytes]:
    """Merge every task's filters; ``sets_of(batch)`` yields the sets of keys of an Arrow batch of ``rows``."""
    def build(batches):
        once, twice = map(sliced, once_and_twice((keys for b in batches for keys in sets_of(b)), bits))
        yield pa.RecordBatch.from_pydict({"slice": once["slice"], "part": [
            a.as_py() + b.as_py() for a, b in zip(once["part"], twice["part"])]})

    halves = lambda part: (part[:len(part) // 2], part[len(part) // 2:])
    found = merged(rows.mapInArrow(build, "slice long, part binary"), lambda a, b: b"".join(merge(halves(a), halves(b))))
    once, twice = (b"".join(x) for x in zip(*map(halves, found))) if found else (bytes(bits // 8), bytes(bits // 8))
    return once, twice

"""Texts of an Arrow batch as flat numpy arrays, so that work on words needs no loop over words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Texts are handled in pieces of about this many bytes; a longer text is a piece of its own.
PIECE_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each begins; one more offset closes the last. Null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) for runs of rows whose texts stay near the piece size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1
            end = min(max(end, first + 1), batch.num_rows)
            yield batch.slice(first, end - first), data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
            first = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and text number of every word; ASCII white space separates words."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, from its bytes and their places."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    powers = np.cumprod(np.full(int(lengths.max()) + 1, _MULTIPLIER, np.uint64))
    letters = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) + np.arange(lengths.sum())
    places = letters - np.repeat(starts, lengths)
    terms = (data[letters].astype(np.uint64) + np.uint64(1)) * powers[places]
    return mixed(np.add.reduceat(terms, np.cumsum(lengths) - lengths))


def summed(rows: DataFrame, gather: Callable[[Iterator[pa.RecordBatch]], np.ndarray], block: int = 8192) -> np.ndarray:
    """Add up one integer array per partition, whose length does not depend on the data.

    The arrays travel in blocks that are added on the executors, so the driver receives
    one array however many partitions there are.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = gather(batches)
        parts = [total[k:k + block].astype(np.int64).tobytes() for k in range(0, len(total), block)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(parts))), pa.array(parts, pa.binary())], names=["block", "total"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.int64(0)
        for batch in batches:
            for part in batch.column("total"):
                total = total + np.frombuffer(part.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()]), pa.array([total.tobytes()], pa.binary())], names=["block", "total"])

    kind = "block long, total binary"
    blocks = rows.mapInArrow(cut, kind).groupBy("block").applyInArrow(add, kind).collect()
    return np.concatenate([np.frombuffer(row.total, np.int64) for row in sorted(blocks)] or [np.zeros(0, np.int64)])

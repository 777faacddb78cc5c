"""Remove byte strings that occur more than once, by a sparse suffix array.

A full suffix array of a corpus is many times its size.  But a repeated string of ``size`` bytes repeats each
of its parts, so suffixes are first taken only where a string's part has the lowest hash, about one byte in
fifty.  They are grouped by their leading bytes.  Only around those that recur in different contexts are all
suffixes formed.  These are dealt out by ranges of their leading bytes, at splitters that Spark samples, and
sorted in each range, first by the leading bytes and then by a fingerprint of the rest up to ``size`` bytes.
Repeats are then neighbours, and a range never ends between equal ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm import arrays
from quarry.llm.repeated_windows import Units, covered, keyed, repeated_windows, texts_of


def byte_units(data: np.ndarray, offsets: np.ndarray) -> Units:
    leading = np.zeros(len(data), np.uint64)
    for i in range(min(8, len(data))):
        leading[: len(data) - i] |= data[i:].astype(np.uint64) << np.uint64(56 - 8 * i)
    # Spark compares signed numbers; with the top bit turned they sort as the bytes do.
    return Units(offsets, arrays.SpanHashes(arrays.byte_values(data)), leading ^ np.uint64(1 << 63))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def lowest_parts(size: int):
    """Anchors of windows of ``size`` bytes: of their parts half as long, the first with the lowest hash."""
    part = size // 2

    def anchors(units: Units, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.arange(units.offsets[-1] - part + 1)
        parts = units.hashes.of(at, at + part)
        # Hash above and position below, so the minimum also tells where it is.
        best = sliding_minimum((parts >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64), size - part + 1)[starts]
        number = (best & np.uint64(2**32 - 1)).astype(np.int64)
        return number, parts[number]

    return anchors


def remove_repeated_bytes(docs: DataFrame, size: int = 200) -> DataFrame:
    """``doc_id, content, n_bytes, n_removed, n_spans`` for every row of ``docs`` (``doc_id, text``).

    A byte of the UTF-8 text goes if it lies in a string of ``size`` bytes that also starts anywhere else, in the
    same text or another; all copies go.  ``content`` is what is left, which may cut characters in two; ``n_spans``
    counts the gaps.  A null text is empty.  Equal rows are copies of each other.  Other columns are ignored, and an
    empty table gives no rows.
    """
    docs = keyed(docs)
    runs = repeated_windows(docs, byte_units, lowest_parts(size), size, by_range=True)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.parts(batches):
            runs = batch.column("runs").to_pylist()
            for row, end, data, offsets in arrays.chunks(texts_of(batch)):
                rows = []
                for i in range(end - row):
                    text = data[offsets[i] : offsets[i + 1]]
                    cut = covered([(r["start"], r["n"]) for r in runs[row + i] or ()], size, len(text))
                    spans = np.count_nonzero(cut[1:] & ~cut[:-1]) + int(cut[:1].sum())
                    rows.append((text[~cut].tobytes(), len(text), int(cut.sum()), spans))
                kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                    ["doc_id", "content", "n_bytes", "n_removed", "n_spans"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(runs, ["place", "salt"], "left").select("doc_id", "packed", "runs").mapInArrow(
        remove, f"doc_id {kind}, content binary, n_bytes long, n_removed long, n_spans long"
    )

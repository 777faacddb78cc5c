"""Find every window of a fixed size that occurs in more than one place, in sequences too many to compare.

Consecutive windows that share an *anchor*, a piece chosen by the window's content alone, form a segment.
Equal windows have equal anchors.  So:

1. segments go to tasks by their anchor.  An anchor found once rules out all its windows; a segment found
   twice settles all of its own;
2. only where one anchor lies in different segments are single windows compared, by a key each.

That moves a small row for each segment, and single windows only near the edges of repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm import arrays
from quarry.session import materialize, ship_package


@dataclass
class Units:
    """The units (words or bytes) of a run of texts.

    ``offsets`` by text, ``hashes`` of any span, and ``leading``: a sort key of what begins at each unit.
    """

    offsets: np.ndarray
    hashes: arrays.SpanHashes
    leading: np.ndarray


#: Units of a run of texts, and for each window's start its anchor's number and name.
Split = Callable[[np.ndarray, np.ndarray], Units]
Anchors = Callable[[Units, np.ndarray], tuple[np.ndarray, np.ndarray]]

_KEY = ["place", "salt"]


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, a key, and the text compressed, since it is shuffled: ``doc_id, place, salt, packed``.

    ``place`` is the id, the lowest number if null.  Only if ids recur does ``salt`` tell their rows apart, by a hash
    of the text; otherwise it is 0 and takes no room.
    """
    ship_package(docs.sparkSession)
    recur = docs.groupBy("doc_id").count().where("count > 1").limit(1).count() > 0
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    rows = docs.select("doc_id", place.alias("place"), (F.hash("text") if recur else F.lit(0)).alias("salt"), "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 3)
        for batch in arrays.parts(batches):
            texts = [t and len(t).to_bytes(8, "little") + codec.compress(t, asbytes=True) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(texts, pa.binary())], ["doc_id", *_KEY, "packed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(pack, f"doc_id {kind}, place long, salt int, packed binary")


def texts_of(batch: pa.RecordBatch) -> pa.Array:
    """The texts of a batch of ``keyed`` documents, as bytes."""
    codec = pa.Codec("zstd")
    unpack = lambda t: codec.decompress(t[8:], int.from_bytes(t[:8], "little"), asbytes=True)
    return pa.array([t and unpack(t) for t in batch.column("packed").to_pylist()], pa.binary())


def repeated_windows(
    docs: DataFrame, split: Split, anchors: Anchors, size: int, earlier_only: bool = False, by_range: bool = False
) -> DataFrame:
    """``place, salt, runs``: for each row of ``keyed`` documents, runs ``(start, n)`` of windows that also start elsewhere.

    ``earlier_only`` counts only places in documents with a smaller id.  Rows alike in id and text share a key and
    come once; rows without such a window are left out.  ``by_range`` sorts single windows by what they begin with.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.parts(batches):
            place, salt = (batch.column(c).to_numpy() for c in _KEY)
            for row, _, data, offsets in arrays.chunks(texts_of(batch)):
                units = split(data, offsets)
                starts, owner = arrays.window_starts(units.offsets, size)
                if not len(starts):
                    continue
                number, name = anchors(units, starts)
                first = np.flatnonzero(np.concatenate([[True], (np.diff(number) != 0) | (np.diff(owner) != 0)]))
                n = np.diff(np.append(first, len(starts)))
                begin, text = starts[first], owner[first]
                segment = units.hashes.of(begin, begin + n - 1 + size)
                # A segment that recurs within its text travels once, with a list of its other places.
                order = np.lexsort([begin, segment, text])
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(segment[order]) != 0) | (np.diff(text[order]) != 0)
                head, begin = order[new], (begin - units.offsets[text]).astype(np.int32)
                others = np.diff(np.append(np.flatnonzero(new), len(order))) - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(place[row + text[head]]),
                        pa.array(salt[row + text[head]]),
                        pa.array(begin[head]),
                        pa.array(n[head].astype(np.int32)),
                        pa.array(arrays.signed(name[first[head]])),
                        pa.array(arrays.signed(segment[head])),
                        pa.ListArray.from_arrays(np.append(0, np.cumsum(others)).astype(np.int32), pa.array(begin[order[~new]])),
                    ],
                    ["place", "salt", "start", "n", "anchor", "segment", "also"],
                )

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.parts(batches):
            place, salt = (batch.column(c).to_numpy() for c in _KEY)
            asked = batch.column("asked")
            lists, fields = np.concatenate([[0], np.cumsum(asked.value_lengths().to_numpy())]), asked.flatten()
            begin, n = (fields.field(i).to_numpy().astype(np.int64) for i in (0, 1))
            for row, end, data, offsets in arrays.chunks(texts_of(batch)):
                units = split(data, offsets)
                mine = slice(lists[row], lists[end])
                text = np.repeat(np.arange(end - row), np.diff(lists[row : end + 1]))
                at = arrays.ranges(begin[mine], n[mine])
                text = np.repeat(text, n[mine])
                start = units.offsets[text] + at
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(place[row + text]),
                        pa.array(salt[row + text]),
                        pa.array(at.astype(np.int32)),
                        pa.array(arrays.signed(units.leading[start])),
                        pa.array(arrays.signed(units.hashes.of(start, start + size))),
                    ],
                    ["place", "salt", "start", "leading", "window"],
                )

    found = docs.select(*_KEY, "packed").mapInArrow(
        segments, "place long, salt int, start int, n int, anchor long, segment long, also array<int>"
    )
    same = Window.partitionBy("anchor", "segment")
    around = Window.partitionBy("anchor")
    settled = F.min("place").over(same) < F.col("place") if earlier_only else (F.count("*").over(same) > 1) | (F.size("also") > 0)
    # Of a segment that is settled, one copy still speaks for it where others are compared with it.
    speaks = F.min(F.struct("place", "salt", "start")).over(same) == F.struct("place", "salt", "start")
    marked = (
        found.repartition("anchor")
        .select("*", settled.alias("settled"), speaks.alias("speaks"), F.min("segment").over(around).alias("low"), F.max("segment").over(around).alias("high"))
        .withColumn("ask", (F.col("low") < F.col("high")) & (F.col("speaks") | ~F.col("settled")))
        .where("settled OR ask")
        .select(*_KEY, "n", "settled", "ask", F.posexplode(F.concat(F.array("start"), "also")).alias("copy", "start"))
        .withColumn("ask", F.col("ask") & ((F.col("copy") == 0) | ~F.col("settled")))
    )
    marked = marked.groupBy(*_KEY).agg(
        F.collect_set(F.when(F.col("settled"), F.struct("start", "n"))).alias("runs"),
        F.collect_set(F.when(F.col("ask"), F.struct("start", "n"))).alias("asked"),
    )
    marked = materialize(marked)
    single = (
        docs.select(*_KEY, "packed")
        .join(marked.where(F.size("asked") > 0).select(*_KEY, "asked"), _KEY)
        .mapInArrow(windows, "place long, salt int, start int, leading long, window long")
    )
    if by_range:
        # Sampled splitters deal the windows out by their leading units; equal ones stay together and are neighbours once sorted.
        single = single.repartitionByRange("leading", "window")
    else:
        single = single.withColumn("leading", F.lit(0))
    equal = Window.partitionBy("leading", "window")
    again = F.min("place").over(equal) < F.col("place") if earlier_only else F.count("*").over(equal) > 1
    single = single.select(*_KEY, "start", again.alias("again")).where("again")
    runs = marked.select(*_KEY, F.explode("runs").alias("run")).union(
        single.select(*_KEY, F.struct("start", F.lit(1).alias("n")).alias("run"))
    )
    return runs.groupBy(*_KEY).agg(F.collect_set("run").alias("runs"))


def covered(runs: list[tuple[int, int]], size: int, length: int) -> np.ndarray:
    """Which of ``length`` units lie in a window of these runs."""
    edges = np.zeros(length + 1, np.int64)
    if len(runs):
        start, n = np.array(runs, np.int64).T
        np.add.at(edges, start, 1)
        np.add.at(edges, start + n - 1 + size, -1)
    return np.cumsum(edges[:-1]) > 0

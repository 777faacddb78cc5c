"""Mine phrases whose words occur together far more often than apart.

Counting every n-gram of a large corpus means moving nearly all of them, though few are frequent.  So:

1. every task counts its n-grams and sends the counts, packed, to the partition of their hash.  There a
   Misra-Gries summary takes them in: it holds more counters than the partition's mass divided by the
   threshold, so no frequent n-gram can drop out, whatever their order.  The first run does this for single
   words, the second for pairs of surviving words, the third for longer n-grams made of surviving pairs.  Hashes
   are cut to 32 bits within a partition: if two n-grams share one, their joint count only keeps both;
2. the survivors set bits in a filter of fixed size, and a last run counts exactly those n-grams whose bit is
   set.  A chance hit only adds an n-gram that the threshold then removes.

All memory is bounded: a summary by its capacity, the filter by its parameter.  What moves is sorted and compressed
first: of sorted hashes only the steps between them count, and sorted phrases repeat their beginnings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.llm import arrays
from quarry.session import materialize, ship_package

#: Bytes that end a piece of text: punctuation and line breaks.  Phrases never cross them.
BREAK = np.zeros(256, bool)
BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
#: Bytes that separate words: those and space and tab.
SEPARATOR = BREAK.copy()
SEPARATOR[list(b" \t")] = True

#: A task sums up its n-grams each time it holds this many.
BATCH_GRAMS = 1 << 22
#: A task sums up its phrases each time it holds this many.
BATCH_PHRASES = 1 << 20


@dataclass(frozen=True)
class Filter:
    """A set of hashes as bits.  Partition ``i`` of ``parts`` owns the ``i``-th slice of ``slice_bytes``."""

    parts: int
    slice_bytes: int
    bits: np.ndarray

    def part(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(self.parts)) >> np.uint64(32)

    def within(self, hashes: np.ndarray) -> np.ndarray:
        """The bit in a slice; the lower half of a hash decides it."""
        return hashes.astype(np.uint32) % np.uint32(8 * self.slice_bytes)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = self.part(hashes) * np.uint64(8 * self.slice_bytes) + self.within(hashes)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


class Summary:
    """A Misra-Gries summary: an item's counter is at most its count, and at least that less ``lost``.

    With ``capacity`` counters for a total of ``mass``, ``lost`` stays below ``mass / capacity``.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.items, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._n = 0

    def add(self, items: np.ndarray, counts: np.ndarray) -> None:
        """Take in counted items, as they come or from another summary."""
        self._waiting.append((items, counts))
        self._n += len(items)
        if self._n > self.capacity:
            self.settle()

    def settle(self) -> None:
        items = np.concatenate([self.items, *(w[0] for w in self._waiting)])
        counts = np.concatenate([self.counts, *(w[1] for w in self._waiting)])
        self._waiting, self._n = [], 0
        self.items, place = np.unique(items, return_inverse=True)
        self.counts = np.bincount(place, counts, len(self.items)).astype(np.int64)
        if len(self.items) > self.capacity:
            cut = np.partition(self.counts, len(self.counts) - self.capacity - 1)[len(self.counts) - self.capacity - 1]
            self.lost += int(cut)
            left = self.counts > cut
            self.items, self.counts = self.items[left], self.counts[left] - cut


def _compress(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _decompress(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)


def pack_sorted(items: np.ndarray) -> bytes:
    """Ascending 32-bit numbers by the steps between them, first all lowest bytes, last all highest, which are mostly 0."""
    return _compress(np.diff(items, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes())


def unpack_sorted(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(_decompress(packed), np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(np.uint32).ravel(), dtype=np.uint32)


@dataclass
class Words:
    """The words of a run of texts, each followed by one space in ``text``; ``run`` numbers the pieces."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    run: np.ndarray
    hashes: arrays.SpanHashes

    def grams(self, size: int) -> np.ndarray:
        """The first word of every n-gram of ``size`` words within a piece."""
        last = len(self.run) - size + 1
        return np.flatnonzero(self.run[size - 1 :] == self.run[:last]) if last > 0 else np.zeros(0, np.int64)

    def names(self, first: np.ndarray, size: int, seeds: np.ndarray) -> np.ndarray:
        """Hashes of n-grams together with the seed of their text."""
        return arrays.mix(self.hashes.of(self.starts[first], self.ends[first + size - 1]) ^ seeds[self.row[first]])


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Cut a run of texts into lower-case words and pieces."""
    starts, ends, words = arrays.word_spans(data, offsets, SEPARATOR)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(words))
    run = np.cumsum(BREAK[data], dtype=np.int64)[starts] + row
    length = ends - starts + 1
    text = np.append(arrays.lower_ascii(data), np.uint8(32))[arrays.ranges(starts, length)]
    stop = np.cumsum(length)
    text[stop - 1] = 32
    return Words(text, stop - length, stop - 1, row, run, arrays.SpanHashes(arrays.byte_values(text)))


def _groups(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct groups of a batch, each row's group number and its hash seed."""
    coded = column.dictionary_encode()
    number = coded.indices.to_numpy(zero_copy_only=False)
    seeds = [int.from_bytes(blake2b(g.encode(), digest_size=8).digest(), "little") for g in coded.dictionary.to_pylist()]
    return coded.dictionary, number, np.array(seeds, np.uint64)[number] if len(number) else np.zeros(0, np.uint64)


def _survivors(docs: DataFrame, sizes: range, threshold: int, known: Filter) -> Filter:
    """Add to ``known`` the n-grams of these sizes that may occur ``threshold`` times.

    Above one word, only n-grams are counted whose parts are all known: their words, or above two words their pairs.
    """
    slots = Filter(known.parts, known.slice_bytes, np.zeros(0, np.uint8))  # where bits go; tasks that set them need no others
    inner = min(sizes.start - 1, 2)

    def pack(grams: list[np.ndarray]) -> pa.RecordBatch:
        grams = np.concatenate(grams)
        items, counts = np.unique(slots.part(grams) << np.uint64(32) | grams & np.uint64(0xFFFFFFFF), return_counts=True)
        part = (items >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(part, prepend=-1))
        edges = np.append(first, len(items))
        mass = np.add.reduceat(counts, first) if len(first) else counts
        items, counts, n = items.astype(np.uint32), counts.astype(np.uint32), len(first)
        more = counts > 1
        spans = [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]
        # The masses of a partition come first there, so that a summary knows its capacity before its counts.
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.tile(part[first], 2).astype(np.int32)),
                pa.array(np.append(mass, np.zeros(n, np.int64))),
                pa.array([None] * n + [pack_sorted(items[s][~more[s]]) for s in spans], pa.binary()),
                pa.array([None] * n + [pack_sorted(items[s][more[s]]) for s in spans], pa.binary()),
                pa.array([None] * n + [_compress(counts[s][more[s]].tobytes()) for s in spans], pa.binary()),
            ],
            ["part", "mass", "once", "more", "counts"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            _, _, seeds = _groups(batch.column("part_of"))
            for at, end, data, offsets in arrays.chunks(batch.column("text")):
                words = split_words(data, offsets)
                own = seeds[at:end]
                if inner:
                    unknown = np.zeros(len(words.row) + 1, np.int64)
                    at_inner = words.grams(inner)
                    unknown[at_inner + 1] = ~known.holds(words.names(at_inner, inner, own))
                    unknown = np.cumsum(unknown)
                for size in sizes:
                    first = words.grams(size)
                    if inner:
                        first = first[unknown[first + size - inner + 1] == unknown[first]]
                    held.append(words.names(first, size, own))
                    n += len(first)
                if n >= BATCH_GRAMS:
                    yield pack(held)
                    held, n = [], 0
        if n:
            yield pack(held)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary = None, 0, None

        def bits() -> pa.RecordBatch:
            summary.settle()
            found = summary.items[summary.counts + summary.lost >= threshold]
            marks = np.zeros(8 * slots.slice_bytes, np.uint8)
            marks[slots.within(found)] = 1
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([np.packbits(marks, bitorder="little").tobytes()], pa.binary())], ["part", "bits"]
            )

        for batch in batches:
            for p, m, once, more, counts in zip(*(column.to_pylist() for column in batch.columns)):
                if p != part:
                    if summary:
                        yield bits()
                    part, mass, summary = p, 0, None
                if once is None:
                    mass += m
                    continue
                summary = summary or Summary(mass // threshold + 1)
                once, counts = unpack_sorted(once), np.frombuffer(_decompress(counts), np.uint32)
                summary.add(np.append(once, unpack_sorted(more)), np.append(np.ones(len(once), np.int64), counts))
        if summary:
            yield bits()

    counted = docs.mapInArrow(count, "part int, mass long, once binary, more binary, counts binary")
    slices = (
        counted.repartition(max(1, known.parts // 4), "part")
        .sortWithinPartitions("part", F.col("once").isNotNull())
        .mapInArrow(summarise, "part int, bits binary")
    )
    bits = known.bits.copy()
    for s in slices.collect():  # as large as the filter, whatever the data
        here = slice(s["part"] * known.slice_bytes, (s["part"] + 1) * known.slice_bytes)
        bits[here] |= np.frombuffer(s["bits"], np.uint8)
    return Filter(known.parts, known.slice_bytes, bits)


def _sums(held: list[pa.Table]) -> pa.Table:
    """One row for each phrase of a group, with the sum of its counts."""
    keys = ["part", "part_of", "phrase"]
    summed = pa.concat_tables(held).group_by(keys, use_threads=False).aggregate([("f", "sum")])
    return summed.select([*keys, "f_sum"]).rename_columns([*keys, "f"])


def _pack_phrases(held: list[pa.Table]) -> pa.RecordBatch:
    """``part, packed``: the summed phrases of each partition, sorted and compressed."""
    rows = _sums(held).sort_by([("part", "ascending"), ("part_of", "ascending"), ("phrase", "ascending")])
    part, edges = np.unique(rows["part"].to_numpy(), return_index=True)
    packed = []
    for start, end in zip(edges, np.append(edges[1:], len(rows))):
        own = rows.slice(start, end - start).combine_chunks()
        own = own.set_column(1, "part_of", own["part_of"].dictionary_encode())
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, own.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(own)
        packed.append(sink.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(packed, pa.binary())], ["part", "packed"])


def _add_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``part_of, phrase, f`` from packed phrases; a phrase may come out a few times, each with a part of its count."""
    held, n = [], 0
    for batch in batches:
        for packed in batch.column("packed"):
            rows = pa.ipc.open_stream(packed.as_buffer()).read_all()
            held.append(rows.set_column(1, "part_of", rows["part_of"].cast(pa.string())))
            n += len(rows)
            if n >= BATCH_PHRASES:
                yield from _sums(held).drop_columns("part").to_batches()
                held, n = [], 0
    if held:
        yield from _sums(held).drop_columns("part").to_batches()


def count_phrases(docs: DataFrame, max_words: int, threshold: int, filter_bytes: int) -> DataFrame:
    """``part_of, phrase, size, f``: every phrase of up to ``max_words`` words that its group holds ``threshold`` times.

    ``docs`` has ``part_of, text`` without nulls.  An empty phrase of size 0 carries the number of words of the group.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    parts = 4 * tasks
    size = -(-filter_bytes // parts)
    known = Filter(parts, size, np.zeros(parts * size, np.uint8))
    for sizes in (range(1, 2), range(2, 3), range(3, max_words + 1)):
        if sizes:
            known = _survivors(docs, sizes, threshold, known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "part_of", "phrase", "f"]
        held, n = [], 0
        for batch in batches:
            groups, number, seeds = _groups(batch.column("part_of"))
            for at, end, data, offsets in arrays.chunks(batch.column("text")):
                words = split_words(data, offsets)
                group = number[at:end][words.row]
                total = np.bincount(group, minlength=len(groups))
                held.append(pa.table([pa.array(np.zeros(len(groups), np.int32)), groups, pa.array([""] * len(groups), pa.string()), pa.array(total)], names))
                shorter = np.ones(len(words.row) + 1, bool)
                for size in range(1, max_words + 1):
                    first = words.grams(size)
                    if size > 1:  # a frequent phrase has frequent parts
                        first = first[shorter[first] & shorter[first + 1]]
                    gram = words.names(first, size, seeds[at:end])
                    hit = known.holds(gram)
                    shorter[:] = False
                    shorter[first[hit]] = True
                    gram, one, f = np.unique(gram[hit], return_index=True, return_counts=True)
                    first = first[hit][one]
                    start, length = words.starts[first], words.ends[first + size - 1] - words.starts[first]
                    edges = np.append(0, np.cumsum(length)).astype(np.int64)
                    letters = words.text[arrays.ranges(start, length)]
                    phrases = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(edges), pa.py_buffer(letters))
                    part = ((gram >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32)).astype(np.int32)
                    held.append(pa.table([pa.array(part), groups.take(pa.array(group[first])), pc.cast(phrases, pa.string()), pa.array(f)], names))
                    n += len(first)
                if n >= BATCH_PHRASES:
                    yield _pack_phrases(held)
                    held, n = [], 0
        if held:
            yield _pack_phrases(held)

    packed = docs.mapInArrow(count, "part int, packed binary").repartition(tasks, "part")
    counted = packed.mapInArrow(_add_phrases, "part_of string, phrase string, f long").groupBy("part_of", "phrase").agg(F.sum("f").alias("f"))
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))).alias("size")
    return counted.select("part_of", "phrase", size, "f").where((F.col("f") >= threshold) | (F.col("size") == 0))


def mine_collocations(
    docs: DataFrame,
    group: str = "lang",
    missing: str = "und",
    max_words: int = 4,
    min_count: int = 30,
    inside_percent: int = 80,
    top: int = 2000,
    filter_bytes: int = 1 << 23,
) -> DataFrame:
    """``<group>, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each group by how their parts attract each other.

    Text is lower-cased (A-Z) and cut at punctuation and line breaks; phrases of 2 to ``max_words`` words lie within a
    piece.  ``a`` is a phrase's count, at least ``min_count``; ``l`` and ``r`` count its first and last part at the cut
    that gives the lowest ``score``, two million times ``a / (l + r)`` without remainder (of equal ones the first cut);
    ``n`` counts the group's words.  A phrase goes if a longer one that holds it has ``inside_percent`` of its count.
    Ties rank by ``a``, then by phrase.

    A null group counts as ``missing``, a null text as empty.  Repeated rows count each for itself, other columns are
    ignored, and an empty table gives no rows.  ``filter_bytes`` bounds the filter of frequent phrases, which every task
    holds; a smaller one costs time, never phrases.
    """
    rows = docs.select(F.coalesce(F.col(group).cast("string"), F.lit(missing)).alias("part_of"), F.coalesce("text", F.lit("")).alias("text"))
    counted = materialize(count_phrases(rows, max_words, min_count, filter_bytes))
    words = F.split("phrase", " ")
    long = counted.where("size > 1").withColumnRenamed("f", "a")
    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")

    # Each cut asks for the counts of its two parts.
    cuts = long.select("*", words.alias("words")).select(
        "part_of", "phrase", "size", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    )
    asked = cuts.select(
        "part_of", "phrase", "size", "a", "k",
        F.posexplode(F.array(joined(F.lit(1), F.col("k")), joined(F.col("k") + 1, F.col("size") - F.col("k")))).alias("side", "part"),
    )
    known = counted.select("part_of", F.col("phrase").alias("part"), "f")
    sides = asked.join(known, ["part_of", "part"]).groupBy("part_of", "phrase", "size", "a").agg(
        *[F.max(F.when((F.col("k") == k) & (F.col("side") == side), F.col("f"))).alias(f"{name}{k}") for k in range(1, max_words) for side, name in enumerate("lr")]
    )
    score = lambda k: F.expr(f"(CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(20,0))) DIV CAST(l{k} + r{k} AS DECIMAL(20,0))")
    cut = lambda k: F.when(F.col("size") > k, F.struct(score(k).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
    scored = sides.withColumn("cut", F.array_min(F.array(*[cut(k) for k in range(1, max_words)])))

    # Each longer phrase tells those inside it how often it occurs.
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("size") - 1),
            lambda m: F.transform(F.sequence(F.lit(1), F.col("size") - m + 1), lambda i: F.array_join(F.slice("words", i, m), " ")),
        )
    )
    around = long.where("size > 2").select("part_of", "a", "size", words.alias("words")).select("part_of", "a", F.explode(inner).alias("phrase"))
    around = around.groupBy("part_of", "phrase").agg(F.max("a").alias("around"))
    kept = scored.join(around, ["part_of", "phrase"], "left").where(
        F.col("around").isNull() | (F.col("around").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * inside_percent)
    )

    # The first ones of each slice of a group, then the first of those: no task sorts a whole group.
    order = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    first = lambda df, *keys: df.withColumn("rank", F.row_number().over(Window.partitionBy("part_of", *keys).orderBy(*order))).where(F.col("rank") <= top)
    best = first(first(kept.withColumn("slice", F.pmod(F.hash("phrase"), F.lit(64))), "slice"))
    total = counted.where("size = 0").select("part_of", F.col("f").alias("n"))
    return best.join(total, "part_of").select(
        F.col("part_of").alias(group), F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )

"""Remove text that documents share line by line, by aligning them in pairs.

Two documents overlap if they share a telling passage: a line of several words, or as many consecutive lines
as it takes to have them, so verse, lists and code count too.  It links each document that has it to the
earliest one, so links grow with the lines, not with their square, however common a passage is.

Each linked pair is aligned with patience diff: lines that occur once in both anchor the alignment, and what
lies between is aligned the same way.  Aligned common blocks are deleted from the later document.  So are
blocks that no alignment in order can hold, as they are moved, or repeated in either document.  The earliest
copy of a line always stays.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import arrays
from quarry.session import materialize, ship_package

#: Two characters of a script written without spaces (Thai to Burmese, Khmer, Kana, Han), which count as a word.
UNSPACED = "[\\x{E00}-\\x{109F}\\x{1780}-\\x{17FF}\\x{3040}-\\x{30FF}\\x{3400}-\\x{9FFF}\\x{20000}-\\x{3FFFF}]{2}"


def patience_diff(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned pairs of positions with equal items, increasing in both."""
    pairs: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        once = Counter(a[a0:a1])
        where = {x: i for i, x in enumerate(a[a0:a1], a0) if once[x] == 1}
        twice = Counter(b[b0:b1])
        common = [(where[x], j) for j, x in enumerate(b[b0:b1], b0) if twice[x] == 1 and x in where]
        # The longest run of anchors that increases in both: patience sorting with links back.
        tops: list[int] = []
        piles: list[int] = []
        back: list[int] = []
        for n, (i, _) in enumerate(common):
            at = bisect_left(tops, i)
            tops[at:] = [i] if at == len(tops) else [i, *tops[at + 1 :]]
            piles[at:] = [n] if at == len(piles) else [n, *piles[at + 1 :]]
            back.append(piles[at - 1] if at else -1)
        n, anchors = (piles[-1] if piles else -1), []
        while n >= 0:
            anchors.append(common[n])
            n = back[n]
        edge = (a0, b0)
        for i, j in reversed(anchors):
            pairs.append((i, j))
            todo.append((edge[0], i, edge[1], j))
            edge = (i + 1, j + 1)
        if anchors:
            todo.append((edge[0], a1, edge[1], b1))
    return sorted(pairs)


def passages(lines: np.ndarray, words: np.ndarray, offsets: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """First line, end and hash of the shortest passages of ``min_words`` words from each line on and up to each line.

    ``lines`` are the line hashes of several texts, which begin at ``offsets``.  Any run of lines with that many
    words is the union of the passages in it, so texts that share the run share those.
    """
    at, text = np.arange(len(lines)), np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    total = np.concatenate([[0], np.cumsum(words)])
    end = np.maximum(np.searchsorted(total, total[:-1] + min_words), at + 1)
    start = np.minimum(np.searchsorted(total, total[1:] - min_words, "right") - 1, at)
    down, up = end <= offsets[text + 1], (start >= offsets[text]) & (start < at)
    start, end = np.concatenate([at[down], start[up]]), np.concatenate([end[down], at[up] + 1])
    return start, end, arrays.SpanHashes(lines.astype(np.int64).view(np.uint64)).of(start, end)


def common_blocks(a: list[int], b: list[int], words: list[int], min_words: int) -> list[int]:
    """Positions in ``b`` of blocks that ``a`` has too and that hold ``min_words`` words or more."""
    out: set[int] = set()
    block: list[int] = []
    last = (-2, -2)
    for i, j in [*patience_diff(a, b), (-9, -9)]:
        if (i, j) != (last[0] + 1, last[1] + 1):
            if sum(words[k] for k in block) >= min_words:
                out.update(block)
            block = []
        block.append(j)
        last = (i, j)
    if not {x for j, x in enumerate(b) if j not in out}.isdisjoint(a):
        size = dict(zip(b, words))
        # Lines that b lacks end a passage, as none that goes on through them is shared.
        of_a = np.array([size.get(x, min_words) for x in a])
        _, _, held = passages(np.array(a), of_a, np.array([0, len(a)]), min_words)
        start, end, found = passages(np.array(b), np.array(words), np.array([0, len(b)]), min_words)
        shared = np.isin(found, held)
        out.update(arrays.ranges(start[shared], (end - start)[shared]).tolist())
    return sorted(out)


def remove_shared_lines(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """Every row and column of ``docs``, with shared lines taken out of ``text``, and ``n_lines``, ``n_removed``.

    ``min_words`` is the size of a telling passage and of the smallest block that is deleted; where a script has no
    spaces, two characters count as a word.  Lines are compared without outer spaces.  The earlier document has the
    smaller ``doc_id`` (null first); rows that share a ``doc_id`` go by a hash of their text, and of equal rows the
    copies stay alike.  A null text stays null and has no lines; an empty table stays empty.  Columns named ``n_lines`` or ``n_removed`` are replaced.
    """
    ship_package(docs.sparkSession)
    others = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    split = F.split("text", "\n")
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Only texts with characters beyond ASCII can have such scripts.
    spaced = F.when(F.octet_length("text") > F.length("text"), F.regexp_replace("text", UNSPACED, "$0 ")).otherwise(F.col("text"))
    lines = materialize(
        docs.where("text IS NOT NULL").select(
            key.alias("key"),
            F.transform(split, lambda x: F.xxhash64(F.btrim(x))).alias("hashes"),
            F.transform(F.split(spaced, "\n"), lambda x: F.size(F.filter(F.split(x, "\\s+"), lambda w: w != ""))).alias("words"),
        ).dropDuplicates(["key"])
    )

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.parts(batches):
            hashes, words = (batch.column(c).flatten().to_numpy() for c in ("hashes", "words"))
            offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(batch.column("hashes")).to_numpy())])
            start, _, found = passages(hashes, words, offsets, min_words)
            text = pa.array(np.searchsorted(offsets, start, "right") - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(text), batch.column("hash").take(text), pa.array(arrays.signed(found))], ["id", "hash", "passage"]
            )

    telling = (
        lines.select("key.id", "key.hash", "hashes", "words")
        .mapInArrow(tell, f"id {kind}, hash long, passage long")
        .select(F.struct("id", "hash").alias("key"), "passage")
    )
    earliest = telling.groupBy("passage").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last").drop("last")
    pairs = telling.join(earliest, "passage").where("first < key").select("first", "key").distinct()
    both = pairs.join(lines.select(F.col("key").alias("first"), F.col("hashes").alias("a")), "first").join(lines, "key")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, words = (batch.column(c).to_pylist() for c in ("a", "hashes", "words"))
            blocks = [common_blocks(*x, min_words) for x in zip(a, b, words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("hash"), pa.array(blocks, pa.list_(pa.int32()))], ["id", "hash", "gone"]
            )

    gone = (
        both.select("key.id", "key.hash", "a", "hashes", "words")
        .mapInArrow(align, f"id {kind}, hash long, gone array<int>")
        .select("id", "hash", F.explode("gone").alias("gone"))
        .groupBy("id", "hash")
        .agg(F.collect_set("gone").alias("gone"))
    )
    kept = F.filter(split, lambda x, i: ~F.array_contains("gone", i))
    found = docs.select(*others, key.alias("_key")).join(
        gone, F.col("_key.id").eqNullSafe(F.col("id")) & (F.col("_key.hash") == F.col("hash")), "left"
    )
    return found.select(
        *[F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias(c) if c == "text" else F.col(c) for c in others],
        F.coalesce(F.size(split), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
    )

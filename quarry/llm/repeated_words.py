"""Remove long word sequences that an earlier document has, found by recompression.

Every text starts as a sequence of words.  First, runs of one word get a name.  Then, in each of several
rounds, every name falls by a bit of its hash into a left or a right half, and each left name followed by a
right one is replaced by a name for the pair.  Names are hashes of what they stand for, so all tasks give
equal sequences equal names, without a shared dictionary.

What a name's making depended on is kept with it: the words it covers, and those beside it that could have
changed it.  If these lie inside a window, every copy of the window has the same name in the same place.  The
highest such name is the window's anchor; shared anchors reveal long repeats, and hashes of whole windows
verify them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import arrays
from quarry.llm.repeated_windows import Units, covered, keyed, repeated_windows, texts_of

ROUNDS = 8


@dataclass
class Names:
    """One level: names in order, the text of each, and the first and last unit (exclusive) that shaped it."""

    name: np.ndarray
    text: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def beside(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Whether a name has one before and after it in its text, and how far those two reach.

        At a text's edge it reaches one unit beyond, which no window contains.
        """
        joined = self.text[1:] == self.text[:-1]
        before, after = np.append(False, joined), np.append(joined, False)
        low = np.where(before, np.append(self.low[:1], self.low[:-1]), self.low - 1)
        high = np.where(after, np.append(self.high[1:], self.high[-1:]), self.high + 1)
        return before, after, low, high


def name_runs(level: Names) -> Names:
    """Replace each run of one name by a name for the run."""
    before, _, low, high = level.beside()
    first = np.flatnonzero(~(before & (level.name == np.append(level.name[:1], level.name[:-1]))))
    length = np.diff(np.append(first, len(level.name)))
    name = np.where(length > 1, arrays.mix(level.name[first] + length.astype(np.uint64)), level.name[first])
    return Names(name, level.text[first], low[first], high[first + length - 1])


def name_pairs(level: Names, turn: int) -> Names:
    """Replace each left name followed by a right one by a name for the pair."""
    before, after, low, high = level.beside()
    left = (level.name >> np.uint64(turn)) & np.uint64(1) == 1
    opens = left & after & ~np.append(left[1:], True)
    closes = np.append(False, opens[:-1])
    following = np.append(level.name[1:], level.name[:1])
    name = np.where(opens, arrays.mix(level.name * np.uint64(3) + following), level.name)
    # A pair needs no more than its two halves.  A left name alone depends on what follows, a right one on what precedes.
    new = Names(
        name,
        level.text,
        np.where(left, level.low, low),
        np.where(opens, np.append(level.high[1:], level.high[-1:]), np.where(left, high, level.high)),
    )
    keep = ~closes
    return Names(new.name[keep], new.text[keep], new.low[keep], new.high[keep])


def word_units(data: np.ndarray, offsets: np.ndarray) -> Units:
    starts, ends, at = arrays.word_spans(data, offsets)
    words = arrays.word_hashes(data, starts, ends)
    return Units(at, arrays.SpanHashes(words), words)


def highest_names(size: int):
    """Anchors of windows of ``size`` words: the first of the highest names that lie wholly inside."""

    def anchors(units: Units, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = units.leading
        at = np.arange(len(words))
        text = np.repeat(np.arange(len(units.offsets) - 1), np.diff(units.offsets))
        levels = [Names(words, text, at, at + 1)]
        levels.append(name_runs(levels[0]))
        for turn in range(ROUNDS):
            levels.append(name_pairs(levels[-1], turn))
        number, name = np.full(len(starts), -1), np.zeros(len(starts), np.uint64)
        for n, level in reversed(list(enumerate(levels))):
            open_ = np.flatnonzero(number < 0)
            first = np.searchsorted(level.low, starts[open_])
            inside = first < len(level.low)
            inside[inside] = level.high[first[inside]] <= starts[open_][inside] + size
            found, first = open_[inside], first[inside]
            number[found] = first * len(levels) + n
            name[found] = arrays.mix(level.name[first] + np.uint64(n))
        return number, name

    return anchors


def remove_repeated_words(docs: DataFrame, size: int = 50) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` for every row of ``docs`` (``doc_id, text``).

    A word goes if it lies in a window of ``size`` words that also starts in a document with a smaller
    ``doc_id``.  ``text`` is what is left, joined by single spaces.  A null text has no words; a null id counts as
    the smallest.  Equal rows are treated alike.  Other columns are ignored, and an empty table gives no rows.
    """
    docs = keyed(docs)
    runs = repeated_windows(docs, word_units, highest_names(size), size, earlier_only=True)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.parts(batches):
            runs = batch.column("runs").to_pylist()
            for row, end, data, offsets in arrays.chunks(texts_of(batch)):
                starts, ends, at = arrays.word_spans(data, offsets)
                texts, gone = [], []
                for i in range(end - row):
                    mine = slice(at[i], at[i + 1])
                    cut = covered([(r["start"], r["n"]) for r in runs[row + i] or ()], size, at[i + 1] - at[i])
                    text = data[offsets[i] : offsets[i + 1]].tobytes()
                    keep = zip((starts[mine][~cut] - offsets[i]).tolist(), (ends[mine][~cut] - offsets[i]).tolist())
                    texts.append(b" ".join([text[a:b] for a, b in keep]))
                    gone.append(int(cut.sum()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), pa.array(texts).cast(pa.string()), pa.array(np.diff(at)), pa.array(gone, pa.int64())],
                    ["doc_id", "text", "n_words", "n_removed"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(runs, ["place", "salt"], "left").select("doc_id", "packed", "runs").mapInArrow(
        remove, f"doc_id {kind}, text string, n_words long, n_removed long"
    )

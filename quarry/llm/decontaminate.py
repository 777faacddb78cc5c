"""Find training documents that contain benchmark items, copied or edited.

Seeds are the rarest words of each item in the corpus.  A copy that reaches the wanted score keeps at least that
share of the item's words, so edits can't break more seeds than the rest of the words: the item has that many
seeds and some more, and a copy holds at least as many of them as there are more.  Passages with so many seeds
close together are aligned with the item by Smith-Waterman over words.  The score is the share of the best
possible, so it tells how much of the item is there, in order, despite edits.  Openings and phrases that many
items share are made of common words, so they seldom are seeds.

Items are held in memory in blocks of bounded size, and every block is compared with all documents, which are
read twice: once to count the block's words, once to search.  That suits benchmarks much smaller than the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quarry.llm import arrays
from quarry.session import ship_package

#: Words of benchmark text that are compared with the corpus at a time.
BLOCK_WORDS = 1_000_000
#: Fewer words in common are no copy, however short the item is.
LEAST_WORDS = 3
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[i for i in range(33, 127) if not chr(i).isalnum()]] = True


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows: the first row, a hash of each word without case and outer punctuation, word offsets."""
    for row, _, data, offsets in arrays.chunks(texts):
        data = arrays.lower_ascii(data)
        starts, ends, at = arrays.word_spans(data, offsets)
        if len(starts):
            place = np.arange(len(data))
            marks = _PUNCTUATION[data]
            first = np.minimum.accumulate(np.where(marks, len(data), place)[::-1])[::-1][starts]
            last = np.maximum.accumulate(np.where(marks, -1, place))[ends - 1]
            # A word of nothing but punctuation stays as it is.
            plain = first < ends
            starts, ends = np.where(plain, first, starts), np.where(plain, last + 1, ends)
        yield row, arrays.word_hashes(data, starts, ends), at


@dataclass
class Items:
    """A block of benchmark items: word hashes, offsets of the items, and the items of each seed, by hash.

    A copy of an item has ``needed`` seeds or more within ``reach`` words.
    """

    ids: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    seeds: np.ndarray
    owner: np.ndarray
    needed: np.ndarray
    reach: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, words: np.ndarray, offsets: np.ndarray, counts: np.ndarray, min_score: float) -> Items:
        """``counts`` tells how often each of ``words`` occurs in the corpus."""
        length = np.diff(offsets)
        item = np.repeat(np.arange(len(length)), length)
        order = np.lexsort([words, counts, item])
        rank = np.arange(len(words)) - offsets[item]
        needed = 1 + length // 10
        # A match counts 2 and an edit costs 1, so this many words may lack a match, and a copy is no longer than that.
        spare = np.floor((1 - min_score) * length + 1e-9).astype(np.int64)
        needed = np.maximum(np.minimum(needed, length - spare), 1)
        reach = np.ceil((3 - 2 * min_score) * length).astype(np.int64)
        chosen = (rank < (spare + needed)[item]) & (length >= LEAST_WORDS)[item]
        pairs = np.unique(np.rec.fromarrays([words[order][chosen], item[chosen]], names="word,item"))
        return cls(ids, words, offsets, pairs["word"], pairs["item"], needed, reach)

    def passages(self, words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where copies may be in texts that begin at ``at``: text, item, first word and end."""
        if not len(self.seeds) or not len(words):
            return (np.zeros(0, np.int64),) * 4
        low = np.searchsorted(self.seeds, words)
        place = np.flatnonzero(self.seeds[np.minimum(low, len(self.seeds) - 1)] == words)
        low, many = low[place], np.searchsorted(self.seeds, words[place], "right") - low[place]
        owner, place = self.owner[arrays.ranges(low, many)], np.repeat(place, many)
        order = np.argsort(owner * len(words) + place)
        owner, place = owner[order], place[order]
        text = np.searchsorted(at, place, "right") - 1
        here = np.arange(len(place))
        there = here + self.needed[owner] - 1
        last = np.minimum(there, len(place) - 1)
        reach = self.reach[owner]
        dense = (there == last) & (owner[last] == owner) & (text[last] == text) & (place[last] - place < reach)
        text, owner, reach = text[dense], owner[dense], reach[dense]
        begin = np.maximum(place[last[dense]] - reach + 1, at[text])
        end = np.minimum(place[dense] + reach, at[text + 1])
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (owner[1:] != owner[:-1]) | (begin[1:] > end[:-1])
        first = np.flatnonzero(new)
        return text[first], owner[first], begin[first], end[np.append(first[1:], len(text)) - 1] if len(first) else first


def align(passage: np.ndarray, item: np.ndarray) -> float:
    """The score of the best local alignment, as a share of the item's own.

    A match counts 2; a word changed, added or left out costs 1.
    """
    steps = np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 2, -1))
        row = np.maximum.accumulate(new + steps) - steps
        best = max(best, float(row.max()))
    return best / (2 * len(item))


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.6) -> DataFrame:
    """``doc_id, item_id, score``: each document that holds an item, with the best score at least ``min_score``.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``; other columns are ignored.  Null and
    empty texts match nothing, nor do items of fewer than three words; of a short item
    at least three words must match.  Repeated rows of either table give one
    row for each pair of ids.  An empty table on either side gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    words = items.agg(F.sum(F.size(F.split("text", "\\s+")))).first()[0] or 0
    blocks = words // BLOCK_WORDS + 1
    kinds = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, score double"
    found = []
    for n in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == n).distinct().collect()
        parts = [(w, at) for _, w, at in hashed_words(pa.array([r.text for r in rows], pa.string()))]
        if parts:
            ids = pa.array([r.item_id for r in rows], to_arrow_type(benchmark.schema["item_id"].dataType))
            words = np.concatenate([w for w, _ in parts])
            offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(at) for _, at in parts]))])
            block = Items.of(ids, words, offsets, count_words(docs, words), min_score)
            found.append(_search(docs, spark.sparkContext.broadcast(block), min_score, schema))
    if not found:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def count_words(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """How often each of the hashed ``words`` occurs in the texts of ``docs``."""
    known, back = np.unique(words, return_inverse=True)
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for _, words, _ in hashed_words(batch.column("text")):
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                total += np.bincount(at[known[at] == words], minlength=len(known))
        word = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(total[word])], ["word", "n"])

    counts = np.zeros(len(known), np.int64)
    if len(known):
        for r in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
            counts[r.word] = r.n
    return counts[back]


def _search(docs: DataFrame, block: Broadcast, min_score: float, schema: str) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = block.value
        for batch in batches:
            rows, owners, scores = [], [], []
            for row, words, at in hashed_words(batch.column("text")):
                for text, owner, begin, end in zip(*items.passages(words, at)):
                    item, passage = items.words[items.offsets[owner] : items.offsets[owner + 1]], words[begin:end]
                    wanted = max(min_score, LEAST_WORDS / len(item))
                    if np.isin(item, passage).mean() < wanted:
                        continue
                    score = align(passage, item)
                    if score >= wanted:
                        rows.append(row + text)
                        owners.append(owner)
                        scores.append(score)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    items.ids.take(pa.array(owners, pa.int64())),
                    pa.array(scores, pa.float64()),
                ],
                ["doc_id", "item_id", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(search, schema)

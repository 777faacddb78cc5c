"""Pack tokenised examples into training sequences under several limits at once.

Each example is a vector: tokens, segments, and tokens that bear loss.  An open sequence takes, of the
examples that fit, the one whose vector has the largest dot product with the room that is left, so an
example that needs much of what is plentiful goes first.  When none fits, one is cut so that the
sequence is full.  Sequences whose length is a power of two need no padding, so what remains at the end
of a task is cut into such lengths.  Tasks pack their own rows; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.vocabulary import piece_encoder
from quarry.session import ship_package

#: Examples are compared with each other in groups of this size; all are packed.
GROUP = 2048


@dataclass(frozen=True)
class Limits:
    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096


@dataclass
class Packer:
    """Places pieces ``(example, start, length, first loss-bearing token of the example)`` into sequences."""

    limits: Limits
    sequence: int
    placed: list[tuple[int, int, int, int, int]] = field(default_factory=list)

    def _close(self, pieces: list[tuple[int, int, int, int]]) -> None:
        """Write one full sequence, or sequences that are powers of two long."""
        left = sum(p[2] for p in pieces)
        room = at = left if left == self.limits.tokens else 1 << left.bit_length() - 1 if left else 0
        at = 0
        for example, start, length, _ in pieces:
            while length:
                take = min(length, room - at)
                self.placed.append((example, start, take, self.sequence, at))
                start, length, at, left = start + take, length - take, at + take, left - take
                if at == room:
                    self.sequence += 1
                    room, at = 1 << left.bit_length() - 1 if left else 0, 0

    def pack(self, pieces: list[tuple[int, int, int, int]], last: bool) -> list[tuple[int, int, int, int]]:
        """Place all pieces; the content of a sequence that isn't full is returned, unless this is the ``last`` call."""
        most = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        waiting = np.array(pieces, np.int64).reshape(-1, 4)
        while len(waiting):
            loss = np.clip(waiting[:, 1] + waiting[:, 2] - np.maximum(waiting[:, 1], waiting[:, 3]), 0, waiting[:, 2])
            needs = np.stack([waiting[:, 2], np.ones(len(waiting), np.int64), loss], 1) / most
            open_, room, here = np.ones(len(waiting), bool), np.ones(3), []
            while open_.any():
                value = needs @ room
                fits = open_ & (needs <= room + 1e-12).all(1)
                if fits.any():
                    best = int(np.argmax(np.where(fits, value, -1)))
                    here.append(tuple(waiting[best].tolist()))
                    room, open_[best] = room - needs[best], False
                    continue
                tokens = round(room[0] * most[0])
                if tokens and round(room[1] * most[1]) and (bear := round(room[2] * most[2])):
                    best = int(np.argmax(np.where(open_, value, -1)))
                    example, start, length, first = waiting[best].tolist()
                    take = min(tokens, length, max(0, first - start) + bear)
                    here.append((example, start, take, first))
                    waiting[best, 1:3] += (take, -take)
                break
            waiting = waiting[open_]
            full = sum(p[2] for p in here) == self.limits.tokens
            if not len(waiting) and not full and not last:
                return here
            self._close(here)
        return []


def pack_documents(docs: DataFrame, vocabulary: bytes, end_id: int, limits: Limits = Limits()) -> DataFrame:
    """Encode and pack every row of ``docs``: one output row for each piece of a document.

    ``docs`` has ``doc_id, text`` and may have ``prompt_tokens``, how many leading tokens bear no loss
    (null or absent: 0).  Other columns are ignored.  A document is its tokens and then ``end_id``; a null
    text counts as empty, so it is ``end_id`` alone.  Each token lies in exactly one piece.  Returns
    ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``: ``ids`` holds the piece as
    little-endian unsigned 32-bit integers, ready to be memory-mapped.  An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    prompt = F.coalesce("prompt_tokens", F.lit(0)) if "prompt_tokens" in docs.columns else F.lit(0)
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = piece_encoder(vocabulary), np.array([end_id], "<u4").tobytes()
        packer = Packer(limits, TaskContext.get().partitionId() << 32)
        keys: dict[int, object] = {}
        held: dict[int, bytes] = {}
        open_: list[tuple[int, int, int, int]] = []
        seen = 0

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal open_, keys, held
            open_ = packer.pack(open_, last)
            placed, packer.placed = packer.placed, []
            rows = [
                (keys[e], start, length, held[e][4 * start : 4 * (start + length)], len(held[e]) // 4, sequence, offset)
                for e, start, length, sequence, offset in placed
            ]
            needed = {p[0] for p in open_}
            keys, held = ({e: d[e] for e in needed} for d in (keys, held))
            kinds = (kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 7, kinds)], names
            )

        kind = pa.int64()
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for at in range(0, len(batch), GROUP):
                part = batch.slice(at, GROUP)
                texts = [t or "" for t in part.column("text").to_pylist()]
                for key, ids, first in zip(part.column("doc_id").to_pylist(), encoder.encode(texts), part.column("prompt").to_pylist()):
                    keys[seen], held[seen] = key, ids + end
                    length = len(ids) // 4 + 1
                    # Whole sequences are cut off first; the rest is compared with other documents.
                    whole = length // limits.tokens * limits.tokens if limits.loss_tokens >= limits.tokens else 0
                    for start in range(0, whole, limits.tokens):
                        packer._close([(seen, start, limits.tokens, first)])
                    if length > whole:
                        open_.append((seen, whole, length - whole, first))
                    seen += 1
                yield flush(False)
        yield flush(True)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", prompt.cast("long").alias("prompt")).mapInArrow(
        pack,
        f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )

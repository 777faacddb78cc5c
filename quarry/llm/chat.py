"""Format conversations for fine-tuning: one text, its tokens, and a loss mask over the assistant's words.

A conversation is rendered whole and encoded once.  Turn texts lie between marks that are single tokens,
so no token crosses the edge of a text; the tokens that bear loss follow from a binary search of the
sorted text spans in the sorted token ends.

    <|turn|>user<|text|>Hello<|end|><|turn|>assistant<|text|>Hi<|end|>

Inside roles and texts a backslash is put between ``<`` and ``|``, so they never contain a mark, and
taken out again when read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.vocabulary import byte_encoder
from quarry.session import ship_package

TURN, TEXT, END = MARKS = ("<|turn|>", "<|text|>", "<|end|>")
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation, as they were before."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


def render(turns: list[dict], loss_role: str) -> tuple[str, list[int]]:
    """The formatted text, and the start and end byte of every text of ``loss_role``, in order."""
    parts, edges, at = [], [], 0
    for turn in turns:
        role, text = turn["role"] or "", escape(turn["text"] or "")
        head = f"{TURN}{escape(role)}{TEXT}"
        start = at + len(head.encode())
        end = start + len(text.encode())
        if role == loss_role:
            edges += [start, end]
        parts += [head, text, END]
        at = end + len(END)
    return "".join(parts), edges


def format_conversations(turns: DataFrame, ranks: bytes, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, n_turns, text, token_ids, loss_mask``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Turns go by ``turn``, nulls
    first, equal turn numbers by role and text; repeated rows are turns of their own.  A null role or text
    counts as empty, and rows with a null ``conv_id`` make one conversation.  An empty table gives no rows.
    ``ranks`` is the content of a byte-level rank file.  A conversation is one training example, so it is
    assembled in one task.
    """
    ship_package(turns.sparkSession)
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks, MARKS)
        for batch in batches:
            lists, texts, ids, masks = batch.column("turns").to_pylist(), [], [], []
            for turns in lists:
                text, edges = render(turns, loss_role)
                tokens, ends = encoder.encode(text)
                # A token lies in a loss span if an odd number of edges come before its end.
                masks.append(np.searchsorted(np.array(edges, np.int64), ends, "left") % 2 == 1)
                texts.append(text)
                ids.append(tokens.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("conv_id"),
                    pa.array([len(t) for t in lists], pa.int64()),
                    pa.array(texts, pa.string()),
                    pa.array(ids, pa.list_(pa.int32())),
                    pa.array(masks, pa.list_(pa.bool_())),
                ],
                ["conv_id", "n_turns", "text", "token_ids", "loss_mask"],
            )

    kind = turns.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(
        encode, f"conv_id {kind}, n_turns long, text string, token_ids array<int>, loss_mask array<boolean>"
    )


def conversation_digests(formatted: DataFrame, ranks: bytes) -> DataFrame:
    """Read formatted conversations back and digest what they hold, to compare data sets and runs.

    ``turns_sha256`` covers role, newline, text, newline of every turn; ``loss_chars`` and ``loss_sha256``
    the decoded tokens under the loss mask, unescaped; ``formatted_chars`` is the length of the text.
    """
    ship_package(formatted.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks, MARKS)
        for batch in batches:
            rows = []
            for text, ids, mask in zip(*(batch.column(c).to_numpy(False) for c in ("text", "token_ids", "loss_mask"))):
                turns = read_turns(text)
                edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
                loss = "".join(unescape(encoder.decode(ids[a:b])) for a, b in edges.reshape(-1, 2))
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((len(turns), _sha256(whole), len(loss), _sha256(loss), len(text)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "text", "token_ids", "loss_mask").mapInArrow(
        digest,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()

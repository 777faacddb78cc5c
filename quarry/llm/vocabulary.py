"""Tokenizers inside tasks: built from a vocabulary file's content, which travels with the function.

Executors need no copy of the file.  Each Python worker builds a tokenizer once and keeps it.
"""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np

#: The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: Python takes these for white space, the tokenizers don't.
SEPARATORS = "\x1c\x1d\x1e\x1f"
_PIECE = re.compile(rf"[\S{SEPARATORS}]+")


def split_pieces(text: str) -> list[str]:
    """The parts of a text between white space as tokenizers know it."""
    return _PIECE.findall(text) if any(c in text for c in SEPARATORS) else text.split()


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of at most a few MB, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class ByteEncoder:
    """Byte-level BPE whose tokens are spans of the text's UTF-8 bytes."""

    def __init__(self, ranks: bytes, marks: tuple[str, ...] = ()):
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        special = {m: max(table.values()) + 1 + i for i, m in enumerate(marks)}
        self.marks = special
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens=special)
        self._lengths = np.zeros(max([*table.values(), *special.values()]) + 1, np.int64)
        for token, i in table.items():
            self._lengths[i] = len(token)
        for mark, i in special.items():
            self._lengths[i] = len(mark.encode())

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the whole text and the byte at which each token ends."""
        ids = self._encoding.encode_to_numpy(text, allowed_special=set(self.marks), disallowed_special=())
        return ids, np.cumsum(self._lengths[ids])

    def decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode_bytes(ids.tolist()).decode("utf-8")


class PieceEncoder:
    """A tokenizer that never joins text across white space, run once for each distinct piece.

    Ids come as little-endian unsigned 32-bit integers.  At most ``LIMIT`` pieces are remembered.
    """

    LIMIT = 400_000

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(content.decode())
        self._known: dict[str, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _learn(self, pieces: list[str]) -> None:
        """Words of letters alone are encoded a thousand at a time and told apart by the tokens that end a word."""
        rest = [p for p in pieces if not p.isalpha()]
        letters = [p for p in pieces if p.isalpha()]
        for at in range(0, len(letters), 1000):
            words = letters[at : at + 1000]
            ids = np.array(self._tokenizer.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
            ends = 4 * (np.flatnonzero(self._ends_word[ids]) + 1)
            if len(ends) == len(words) and ends[-1] == 4 * len(ids):
                data, start = ids.tobytes(), 0
                for word, end in zip(words, ends.tolist()):
                    self._known[word] = data[start:end]
                    start = end
            else:
                rest += words
        for piece, found in zip(rest, self._tokenizer.encode_batch(rest, add_special_tokens=False)):
            self._known[piece] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        known = self._known
        if len(known) > self.LIMIT:
            known.clear()
        split = [split_pieces(t) for t in texts]
        new = {piece for pieces in split for piece in pieces if piece not in known}
        # A letter is never joined with a full stop or comma after it, and ASCII case makes no difference.
        stems = {p: (p[:-1] if p[-1] in ".," and p[-2:-1].lower().isalpha() else p) for p in new}
        stems = {p: (s.lower() if s.isascii() else s) for p, s in stems.items()}
        self._learn(list({*stems.values(), ".", ","} - known.keys()))
        for piece, stem in stems.items():
            known[piece] = known[stem] + (known[piece[-1]] if len(piece) > len(stem) else b"")
        return [b"".join([known[p] for p in pieces]) for pieces in split]


@functools.lru_cache(maxsize=4)
def byte_encoder(ranks: bytes, marks: tuple[str, ...] = ()) -> ByteEncoder:
    return ByteEncoder(ranks, marks)


@functools.lru_cache(maxsize=4)
def piece_encoder(content: bytes) -> PieceEncoder:
    return PieceEncoder(content)

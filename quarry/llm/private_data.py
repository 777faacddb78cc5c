"""Find personal data: patterns with checks, and a skip-chain conditional random field that adds to them.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers.  What a pattern misses
in one place is often plain from another: the part before an address's ``@`` signs a text further down,
a number recurs without its ``+``.  So tokens that could identify somebody form a graph for each document.
Neighbours share a potential, and so do repeated or similar tokens however far apart: all mentions of a part
are linked to one node that stands for it, so each gets the same evidence however many there are.  Loopy message
passing weighs the evidence over the whole graph; tokens that end up more likely identifying than not are
added as kind ``id``.

The field is trained by pieces on a bounded sample of documents, with the patterns' finds as labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

KINDS = ("email", "ip", "card", "phone", "id")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: Tokens the field looks at: those with a digit or an @, and words, which count only as repeats of a part of those.
_TOKEN = re.compile(r"[^\s,;:!?()<>\[\]{}\"']+")
_PARTS = re.compile(r"[^\W\d_]{4,}|[0-9]{4,}")


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches; a match can only start where the run of local characters before an @ does."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        found = _EMAIL.match(text, start) if start < at else None
        if found:
            done = found.end()
            yield found.span()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every pattern match that passes its check, sorted; kind is a place in KINDS."""
    spans = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        spans += [(*m.span()[:1], 1, m.end()) for m in _IP.finditer(text) if all(_at_most_255(p) for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
        if "+" in text:
            spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(spans)


def _at_most_255(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or "0") <= 255


@dataclass(frozen=True)
class Field:
    """Log-odds for each feature of a token, and how strongly neighbours and repeats agree."""

    weights: tuple[float, ...]
    chain: float
    skip: float


def _features(token: str) -> list[float]:
    digits = sum(c.isdigit() for c in token)
    letters = sum(c.isalpha() for c in token)
    return [
        1.0, digits >= 4, digits >= 8, digits / max(1, len(token)), "@" in token, letters > 0 and digits > 0,
        token.count(".") >= 2, "=" in token or "_" in token, len(token) >= 12,
    ]


@dataclass
class Graph:
    """The tokens of one document that the field looks at, and after them a node for each part that recurs.

    ``known`` covers both: a token that a pattern found, and a part of such a token.
    """

    spans: list[tuple[int, int]]
    features: np.ndarray
    known: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def document_graph(text: str, base: list[tuple[int, int, int]]) -> Graph | None:
    """Candidates are tokens with a digit or an ``@``, and words equal to a part of a pattern's match.

    Each mention of a part is linked to the part's node, so links grow with the tokens, not with their square.  None if nothing in the text can be identifying.
    """
    if not base and not _DIGIT.search(text) and "@" not in text:
        return None
    parts = {p.lower() for a, _, b in base for p in _PARTS.findall(text[a:b].partition("@")[0])}
    if parts:
        wanted = re.compile("[0-9@]|" + "|".join(map(re.escape, sorted(parts))), re.IGNORECASE)
    else:
        wanted = re.compile("[0-9@]")
    spans, last = [], -1
    for hit in wanted.finditer(text):
        if hit.start() < last:
            continue
        start = hit.start()
        while start > max(last, 0) and not _TOKEN_EDGE[text[start - 1]]:
            start -= 1
        found = _TOKEN.match(text, start)
        if found:
            last = found.end()
            end = last - (len(found[0]) - len(found[0].rstrip(".")))
            word = text[start:end]
            if _DIGIT.search(word) or "@" in word or word.lower() in parts:
                spans.append((start, end))
    if not spans:
        return None
    known = np.zeros(len(spans), bool)
    starts = np.array([a for a, _ in spans])
    for a, _, b in base:
        i, j = np.searchsorted(starts, [a, b])
        known[max(0, i - 1 if i and spans[i - 1][1] > a else i) : j] = True
    mentions: dict[str, list[int]] = {}
    for i, (a, b) in enumerate(spans):
        for part in {p.lower() for p in _PARTS.findall(text[a:b].partition("@")[0])}:
            mentions.setdefault(part, []).append(i)
    repeated = [m for m in mentions.values() if len(m) > 1]
    skip = [(i, node) for node, m in enumerate(repeated, len(spans)) for i in m]
    known = np.concatenate([known, np.array([known[m].any() for m in repeated], bool)])
    near = [(i, i + 1) for i in range(len(spans) - 1) if spans[i + 1][0] - spans[i][1] <= 2]
    pairs = lambda x: np.array(x, np.int64).reshape(-1, 2)
    return Graph(spans, np.array([_features(text[a:b]) for a, b in spans], float), known, pairs(near), pairs(skip))


class _Edges(dict):
    def __missing__(self, char: str) -> bool:
        self[char] = char.isspace() or char in ",;:!?()<>[]{}\"'"
        return self[char]


_TOKEN_EDGE = _Edges()


def beliefs(graph: Graph, model: Field) -> np.ndarray:
    """Log-odds that each token is identifying, by loopy sum-product message passing.  Pattern finds are fixed.

    All links pull towards agreement, so messages that start as low as they can be only rise, until they rest.
    """
    tokens = len(graph.spans)
    own = np.zeros(len(graph.known))
    own[:tokens] = graph.features @ np.array(model.weights)
    own[graph.known] = 20.0
    edges = np.concatenate([graph.chain, graph.skip])
    if not len(edges):
        return own
    # Two links lead from mention to mention through an open node, so each has the root of the whole pull.
    skip = np.tanh(model.skip / 2) ** np.where(graph.known[graph.skip[:, 1]], 1, 0.5)
    pull = np.concatenate([np.full(len(graph.chain), np.tanh(model.chain / 2)), skip])
    pull = np.concatenate([pull, pull])
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    message = -2 * np.arctanh(pull)
    back = np.concatenate([np.arange(len(edges)) + len(edges), np.arange(len(edges))])
    moved = np.inf
    while moved > 1e-3:
        total = own + np.bincount(target, message, len(own))
        new = 2 * np.arctanh(pull * np.tanh((total[source] - message[back]) / 2))
        moved, message = np.max(new - message), new
    return (own + np.bincount(target, message, len(own)))[:tokens]


def train_field(docs: DataFrame, sample_size: int = 2000) -> Field:
    """Fit the potentials on the ``sample_size`` different documents that hash lowest.

    Token weights come from a ridge-penalised logistic regression of the patterns' finds.  The strength of a
    link is the log-odds with which the two ends of such links agree, never negative.
    """
    hashed = docs.where("text IS NOT NULL").select(F.xxhash64("doc_id", "text").alias("hash"), "text")
    # Texts are moved only once the last hash of the sample is known.
    last = hashed.select("hash").distinct().orderBy("hash").limit(sample_size).agg(F.max("hash")).first()[0]
    rows = hashed.where(F.col("hash") <= F.lit(last)).distinct().orderBy("hash")
    graphs = [g for r in rows.toLocalIterator() if (g := document_graph(r.text, pattern_spans(r.text)))]
    if not graphs:
        return Field((-3.0, *[0.0] * 8), 0.0, 2.0)
    x, y = np.concatenate([g.features for g in graphs]), np.concatenate([g.known[: len(g.spans)] for g in graphs]).astype(float)
    w, penalty = np.zeros(x.shape[1]), np.eye(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + w)

    def agreement(links: str) -> float:
        same = [g.known[e[:, 0]] == g.known[e[:, 1]] for g in graphs if len(e := getattr(g, links))]
        same = np.concatenate(same) if same else np.zeros(0)
        return float(np.clip(np.log((same.sum() + 1) / (len(same) - same.sum() + 1)), 0, 4))

    return Field(tuple(w.tolist()), agreement("chain"), max(2.0, agreement("skip")))


def find_private_data(docs: DataFrame, model: Field) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs`` (``doc_id, text``).

    ``spans`` is an array of ``(kind, start, end)``, in code points, by start and then kind as in KINDS.  Spans
    of kind ``id`` overlap no other.  A null or empty text has none.  Repeated rows are searched each for
    itself, other columns are ignored, and an empty table gives no rows.
    """
    ship_package(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                spans = pattern_spans(text or "")
                graph = document_graph(text, spans) if text else None
                # Without a find or a repeat to spread from, the field has nothing to add to the patterns.
                if graph is not None and len(graph.skip) and graph.known.any():
                    likely = (beliefs(graph, model) > 0) & ~graph.known[: len(graph.spans)]
                    linked = np.isin(np.arange(len(likely)), graph.skip)
                    spans = sorted(spans + [(*graph.spans[i][:1], 4, graph.spans[i][1]) for i in np.flatnonzero(likely & linked)])
                found.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {key}, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )

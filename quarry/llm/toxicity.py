"""Score texts for toxicity with a small recurrent network that reads every text in overlapping windows.

A word enters as two vectors: one of its own and the mean of those of its character n-grams, so that unseen forms
of an insult still count.  Gated recurrent units read each window forwards and backwards, attention pools their
states, and a text is as toxic as its worst window.  Tables of vectors are indexed by hashes and have a fixed size.

Labels belong to whole texts, but few windows of a toxic text show why.  Training therefore runs twice; the second
run keeps only those windows of toxic texts that the first found telling.  Long texts have many windows, so their worst
one looks bad by chance; whole texts that training didn't see tell how a worst window turns into a probability.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import arrays
from quarry.session import ship_package

#: Words in a window, and words from one window to the next.
WINDOW, STRIDE = 32, 16
GRAMS = (3, 4, 5)
#: Rows of each table, numbers in a vector, states in each direction.
ROWS, SIZE, STATES = 1 << 15, 8, 8

#: Words consist of ASCII letters and digits and of anything beyond ASCII.
_GAP = np.ones(256, bool)
_GAP[128:] = False
_GAP[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = False


@dataclass
class Vocabulary:
    """Distinct words: the table row of each, and those of its n-grams from ``edges[i]`` to ``edges[i + 1]``."""

    word: np.ndarray
    grams: np.ndarray
    edges: np.ndarray

    def take(self, words: np.ndarray) -> Vocabulary:
        n = np.diff(self.edges)[words]
        return Vocabulary(self.word[words], self.grams[arrays.ranges(self.edges[words], n)], np.append(0, np.cumsum(n)))


def read_words(data: np.ndarray, offsets: np.ndarray) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """The distinct words of a run of texts, each word's number among them, and the offsets of each text's words."""
    starts, ends, offsets = arrays.word_spans(data, offsets, _GAP)
    data = arrays.lower_ascii(data)
    _, one, number = np.unique(arrays.word_hashes(data, starts, ends), return_index=True, return_inverse=True)
    length = ends[one] - starts[one]
    stop = np.cumsum(length + 1) + 1
    text = np.full(stop[-1] if len(stop) else 1, 32, np.uint8)  # one space around each word marks its edges in n-grams
    start = stop - 1 - length
    text[arrays.ranges(start, length)] = data[arrays.ranges(starts[one], length)]
    spans = arrays.SpanHashes(arrays.byte_values(text))
    row = lambda a, b: (spans.of(a, b) % np.uint64(ROWS)).astype(np.int32)
    counts = [np.maximum(length + 3 - n, 0) for n in GRAMS]
    edges = np.append(0, np.cumsum(sum(counts)))
    grams, at = np.zeros(edges[-1], np.int32), edges[:-1]
    for n, count in zip(GRAMS, counts):
        first = arrays.ranges(start - 1, count)
        grams[arrays.ranges(at, count)] = row(first, first + n)
        at = at + count
    return Vocabulary(row(start, start + length), grams, edges), number, offsets


def cut_windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and text of every window; each text has one at least, so an empty one has an empty window."""
    words = np.diff(offsets)
    n = np.maximum(-(-(words - WINDOW) // STRIDE), 0) + 1
    text = np.repeat(np.arange(len(words)), n)
    at = arrays.ranges(np.zeros(len(n), np.int64), n) * STRIDE
    return offsets[text] + at, np.minimum(words[text] - at, WINDOW), text


class Network:
    """The parameters, by name, and how they turn windows into scores."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.p = {
            "word": np.zeros((ROWS, SIZE), np.float32),
            "gram": np.zeros((ROWS, SIZE), np.float32),
            "into": draw(2, 2 * SIZE, 3 * STATES, scale=0.3),
            "start": np.zeros((2, 1, 3 * STATES), np.float32),
            "over": draw(2, STATES, 3 * STATES, scale=0.3),
            "attend": draw(2 * STATES, scale=0.3),
            "decide": draw(2 * STATES, scale=0.5),
            "bias": np.zeros(1, np.float32),
        }
        self.scale, self.shift = 1.0, 0.0

    def inputs(self, words: Vocabulary) -> np.ndarray:
        grams = self.p["gram"][words.grams]
        mean = np.add.reduceat(grams, words.edges[:-1], axis=0) / np.diff(words.edges)[:, None] if len(words.word) else grams
        return np.concatenate([self.p["word"][words.word], mean], axis=1).astype(np.float32)

    def forward(self, inputs: np.ndarray, window: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Log odds of windows (rows of word numbers, -1 past their end); ``keep`` also returns what training needs."""
        p, h = self.p, STATES
        ready = inputs @ p["into"] + p["start"]
        idle = np.zeros((2, 1, 3 * h), np.float32)
        idle[:, :, :h] = 30  # a closed gate leaves the state as it is
        ready = np.concatenate([ready, idle], axis=1)
        steps = window.shape[1]
        state = np.zeros((2, len(window), h), np.float32)
        out = np.empty((steps, 2, len(window), h), np.float32)
        trace = []
        for t in range(steps):
            x = np.stack([ready[0][window[:, t]], ready[1][window[:, steps - 1 - t]]])
            u = state @ p["over"]
            gates = 1 / (1 + np.exp(-(x[..., : 2 * h] + u[..., : 2 * h])))
            z, r = gates[..., :h], gates[..., h:]
            new = np.tanh(x[..., 2 * h :] + r * u[..., 2 * h :])
            if keep:
                trace.append((state, z, r, new, u[..., 2 * h :]))
            state = new + z * (state - new)
            out[t, 0], out[steps - 1 - t, 1] = state[0], state[1]
        both = np.concatenate([out[:, 0], out[:, 1]], axis=2)
        weight = np.where(window.T >= 0, both @ p["attend"], np.float32(-1e4))
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, both)
        return pooled @ p["decide"] + p["bias"], {"trace": trace, "both": both, "weight": weight, "pooled": pooled}

    def gradients(self, words: Vocabulary, window: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy over windows labelled ``toxic`` (0 or 1)."""
        p, h, steps = self.p, STATES, window.shape[1]
        inputs = self.inputs(words)
        odds, kept = self.forward(inputs, window, keep=True)
        both, weight = kept["both"], kept["weight"]
        d_odds = (1 / (1 + np.exp(-odds)) - toxic) / len(toxic)
        d_pooled = d_odds[:, None] * p["decide"]
        d_weight = np.einsum("tbh,bh->tb", both, d_pooled)
        d_weight = weight * (d_weight - (weight * d_weight).sum(axis=0))
        d_both = weight[..., None] * d_pooled + d_weight[..., None] * p["attend"]
        g = {
            "decide": d_odds @ kept["pooled"],
            "bias": d_odds.sum(keepdims=True),
            "attend": np.einsum("tb,tbh->h", d_weight, both),
            "over": np.zeros_like(p["over"]),
        }
        d_state = np.zeros((2, len(window), h), np.float32)
        d_ready = np.empty((2, steps, len(window), 3 * h), np.float32)
        for t in reversed(range(steps)):
            state, z, r, new, u = kept["trace"][t]
            d_state = d_state + np.stack([d_both[t, :, :h], d_both[steps - 1 - t, :, h:]])
            d_z = d_state * (state - new) * z * (1 - z)
            d_new = d_state * (1 - z) * (1 - new * new)
            d_r = d_new * u * r * (1 - r)
            d_u = np.concatenate([d_z, d_r, d_new * r], axis=2)
            g["over"] += state.transpose(0, 2, 1) @ d_u
            x = np.concatenate([d_z, d_r, d_new], axis=2)
            d_ready[0, t], d_ready[1, steps - 1 - t] = x[0], x[1]
            d_state = d_state * z + d_u @ p["over"].transpose(0, 2, 1)
        order = np.argsort(window.T.ravel(), kind="stable")
        used, first = np.unique(window.T.ravel()[order], return_index=True)
        by_word = np.zeros((2, len(words.word) + 1, 3 * h), np.float32)
        by_word[:, used] = np.add.reduceat(d_ready.reshape(2, -1, 3 * h)[:, order], first, axis=1)
        by_word = by_word[:, :-1]  # the last one stands for the space past a window's end
        g["into"], g["start"] = inputs.T @ by_word, by_word.sum(axis=1, keepdims=True)
        d_inputs = (by_word @ p["into"].transpose(0, 2, 1)).sum(axis=0)
        grams = np.diff(words.edges)
        spread = lambda at, d: np.stack([np.bincount(at, column, ROWS) for column in d.T], axis=1)
        g["word"] = spread(words.word, d_inputs[:, :SIZE])
        g["gram"] = spread(words.grams, np.repeat(d_inputs[:, SIZE:] / grams[:, None], grams, axis=0))
        return g

    def worst(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The highest log odds among the windows of every text of a run."""
        words, number, offsets = read_words(data, offsets)
        first, length, text = cut_windows(offsets)
        inputs, worst = self.inputs(words), np.full(len(offsets) - 1, -np.inf, np.float32)
        number = np.append(number, -1)
        for at in range(0, len(first), 4096):
            here = slice(at, at + 4096)
            np.maximum.at(worst, text[here], self.forward(inputs, _rows(number, first[here], length[here]))[0])
        return worst.astype(float)

    def calibrate(self, worst: np.ndarray, toxic: np.ndarray, shares: np.ndarray) -> None:
        """Fit scores to texts of known label, weighted so that the labels have their true ``shares``.

        Targets stay clear of 0 and 1, so labels that separate well don't ask for an endless slope.
        """
        n = np.bincount(toxic, minlength=2)
        if not n.all():
            self.shift = float(np.log(shares[1] / shares[0]))
            return
        x = np.stack([worst, np.ones(len(worst))], axis=1)
        weight, target = (shares / n)[toxic], np.where(toxic == 1, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
        loss = lambda b: np.sum(weight * (np.logaddexp(0, x @ b) - target * (x @ b)))
        line = np.array([0.0, np.log(shares[1] / shares[0])])
        while True:
            p = _probability(x @ line)
            step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-9 * np.eye(2), x.T @ (weight * (p - target)))
            while loss(line - step) > loss(line) and np.abs(step).max() > 1e-6:
                step = step / 2
            if np.abs(step).max() <= 1e-6:
                break
            line = line - step
        self.scale, self.shift = max(float(line[0]), 1e-3), float(line[1])

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability that each text of a run is toxic."""
        return _probability(self.scale * self.worst(data, offsets) + self.shift)


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def _rows(number: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Windows as rows of word numbers, filled up with the last entry of ``number``, which is -1."""
    step = np.arange(max(1, length.max(initial=1)))
    return number[np.where(step < length[:, None], first[:, None] + step, len(number) - 1)]


def _common(words: Vocabulary, window: np.ndarray, doc: np.ndarray, documents: int) -> dict[str, np.ndarray]:
    """Which rows of the two tables occur in at least so many documents; the others stay zero, like those never seen."""
    at = np.flatnonzero(window >= 0)
    doc = np.unique(doc, return_inverse=True)[1][at // window.shape[1]]
    pairs = np.unique(window.ravel()[at] * (doc.max() + 1) + doc)
    word, doc = pairs // (doc.max() + 1), pairs % (doc.max() + 1)
    grams = np.diff(words.edges)[word]
    rows = {"word": (words.word[word], doc), "gram": (words.grams[arrays.ranges(words.edges[word], grams)], np.repeat(doc, grams))}
    return {k: np.bincount(np.unique(row + d * ROWS) % ROWS, minlength=ROWS)[:, None] >= documents for k, (row, d) in rows.items()}


def _train(
    network: Network, words: Vocabulary, window: np.ndarray, toxic: np.ndarray, common: dict[str, np.ndarray], steps: int, rng: np.random.Generator
) -> None:
    """Adam on batches that hold as many toxic windows as others."""
    classes = [np.flatnonzero(toxic == c) for c in (0, 1)]
    mean, square = ({k: np.zeros_like(v) for k, v in network.p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        batch = np.concatenate([rng.choice(c, 64) for c in classes])
        used, local = np.unique(window[batch], return_inverse=True)
        skip = int(used[0] == -1)
        g = network.gradients(words.take(used[skip:]), local.reshape(len(batch), -1) - skip, toxic[batch])
        rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
        for k, d in g.items():
            d = d * common.get(k, 1)
            mean[k] += 0.1 * (d - mean[k])
            square[k] += 0.01 * (d * d - square[k])
            network.p[k] -= (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)


def train_network(docs: DataFrame, labels: DataFrame, per_label: int = 2000, windows: int = 8, documents: int = 4, steps: int = 600, seed: int = 5) -> Network | None:
    """Learn from labelled texts; None if one of the two labels is missing.

    ``labels`` has ``doc_id, toxic``; a document with several labels is toxic if one says so, and null labels are
    ignored.  For each label, at most ``per_label`` documents are drawn, and at most ``windows`` windows of each, both
    by hashes; a quarter of the documents is set aside to calibrate scores.  A window whose text is longer than 64 bytes a word isn't drawn.  Words and n-grams found in fewer than
    ``documents`` of them teach nothing, as they would only be learnt by heart.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not (total.get(0) and total.get(1)):
        return None
    draw = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(per_label) for c in (0, 1)]
    drawn = draw[0].union(draw[1]).select("doc_id", F.col("toxic").cast("int").alias("toxic"), (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("aside"))
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # a row for each label and draw, at most

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for row, _, data, offsets in arrays.chunks(batch.column("text")):
                starts, ends, own = arrays.word_spans(data, offsets, _GAP)
                first, length, text = cut_windows(own)
                first, length, text = (a[length > 0] for a in (first, length, text))
                begin, end = starts[first], ends[first + length - 1]
                order = np.lexsort([arrays.word_hashes(data, begin, end), text])
                place = np.arange(len(order)) - np.searchsorted(text[order], text[order])
                order = order[(place < windows) & ((end - begin)[order] <= 64 * WINDOW)]
                doc = arrays.signed(arrays.word_hashes(data, offsets[:-1], offsets[1:]))[text[order]]
                cut = [data[a:b].tobytes() for a, b in zip(begin[order], end[order])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(toxic[row + text[order]]), pa.array(doc), pa.array(cut, pa.binary())], ["toxic", "doc", "cut"]
                )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        network = _fit(table, documents, steps, seed) if len(table) else None
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(network)], pa.binary())], ["network"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in arrays.chunks(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(row, end - row), pa.array(network.worst(data, offsets))], ["toxic", "worst"])

    # The bounded sample trains in one task, which Spark repeats if it is lost.
    drawn_windows = rows.where("NOT aside").select("toxic", "text").mapInArrow(sample, "toxic int, doc long, cut binary")
    fitted = drawn_windows.repartition(1).sortWithinPartitions(F.xxhash64("cut"), "toxic", "doc").mapInArrow(learn, "network binary").collect()
    network = pickle.loads(fitted[0]["network"]) if fitted else None
    if network:
        held = rows.where("aside").select("toxic", "text").mapInArrow(judge, "toxic int, worst double").toPandas()
        network.calibrate(held["worst"].to_numpy(), held["toxic"].to_numpy(np.int64), np.array([total[0], total[1]]) / (total[0] + total[1]))
    return network


def _fit(table: pa.Table, documents: int, steps: int, seed: int) -> Network | None:
    """Train on windows ``toxic, doc, cut``; None if they have one label only."""
    toxic = table["toxic"].to_numpy().astype(np.float32)
    if toxic.min() == toxic.max():
        return None
    cuts = table["cut"].combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(cuts.buffers()[1], np.int64)[: len(cuts) + 1]
    words, number, own = read_words(np.frombuffer(cuts.buffers()[2], np.uint8)[: offsets[-1]], offsets)
    window = _rows(np.append(number, -1), own[:-1], np.diff(own))
    network, rng = Network(seed), np.random.default_rng(seed)
    common = _common(words, window, table["doc"].to_numpy(), documents)
    _train(network, words, window, toxic, common, steps // 2, rng)
    inputs = network.inputs(words)
    odds = np.concatenate([network.forward(inputs, window[at : at + 4096])[0] for at in range(0, len(window), 4096)])
    telling = (toxic == 0) | (odds >= min(0.0, np.median(odds[toxic == 1])))
    _train(network, words, window[telling], toxic[telling], common, steps - steps // 2, rng)
    return network


def score_toxicity(docs: DataFrame, network: Network | None) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (``doc_id, text``); 0 to 1, higher for texts likelier toxic.

    A null text counts as empty and gets the score of a text that shows nothing; without a network all scores are 0.
    """
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(len(batch))
            if network:
                for row, end, data, offsets in arrays.chunks(batch.column("text")):
                    found[row:end] = network.scores(data, offsets)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")

"""The toxicity scorer: its gradients, its accuracy on texts it hasn't seen, and unusual rows."""

import random

import numpy as np

from quarry.llm import toxicity as T

# Texts are made up for the test; invented words stand for insults.
INSULTS = ["grobbel", "snarkwit", "flumph"]


def run_of(texts):
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    return data, np.append(0, np.cumsum([len(t.encode()) for t in texts]))


def test_gradients_equal_differences():
    words, number, own = T.read_words(*run_of(["so it is, and More", "é ok", "x"]))
    assert np.diff(own).tolist() == [5, 2, 1]
    window, toxic = T._rows(np.append(number, -1), own[:-1], np.diff(own)), np.array([1.0, 0, 1])
    network = T.Network()
    rng = np.random.default_rng(0)
    network.p = {k: v + rng.standard_normal(v.shape) * 0.2 for k, v in network.p.items()}

    def loss():
        odds, _ = network.forward(network.inputs(words).astype(float), window)
        return np.mean(np.logaddexp(0, odds) - toxic * odds)

    for name, gradient in network.gradients(words, window, toxic).items():
        flat, at = network.p[name].reshape(-1), int(np.abs(gradient).argmax())
        old, sides = flat[at], []
        for move in (1e-3, -1e-3):
            flat[at] = old + move
            sides.append(loss())
        flat[at] = old
        assert np.isclose((sides[0] - sides[1]) / 2e-3, gradient.reshape(-1)[at], rtol=1e-2)


def test_windows_cover_every_word_and_overlap():
    first, length, text = T.cut_windows(np.array([0, 0, 5, 5 + T.WINDOW, 300]))
    covered = np.zeros(300, int)
    for a, n in zip(first, length):
        covered[a : a + n] += 1
    assert covered.min() == 1 and covered[5 + T.WINDOW + T.STRIDE : 250].min() == 2
    assert sorted(set(text)) == [0, 1, 2, 3] and length[0] == 0 and length.max() == T.WINDOW


def test_unseen_texts_are_told_apart(spark):
    rng = random.Random(4)
    plain = ["".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randrange(2, 8))) for _ in range(300)]

    def text(toxic):
        words = [rng.choice(plain) for _ in range(rng.randrange(10, 150))]
        for _ in range(3 * toxic):
            words[rng.randrange(len(words))] = rng.choice(INSULTS) + rng.choice(["", "s", "ish", "!"])
        return " ".join(words)

    rows = [(i, text(int(i % 4 == 0)), int(i % 4 == 0)) for i in range(1200)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(None, "x", 0.5), (5000, None, 0.5), (5001, "", 0.5), (5002, "\U0001f600" * 40000, 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(1, None), (None, 1), (4, 0)], "doc_id long, toxic int")
    network = T.train_network(docs, labels, steps=300)
    got = {r.doc_id: r.score for r in T.score_toxicity(docs, network).collect()}
    unseen = [(got[i], y) for i, _, y in rows if i % 3 == 0]
    assert np.mean([(s >= 0.3) == y for s, y in unseen]) > 0.95
    assert len(got) == 1204 and all(0 <= s <= 1 for s in got.values())
    assert got[5000] == got[5001] < 0.3
    assert T.train_network(docs, labels.where("toxic = 0")) is None
    assert T.score_toxicity(docs.where("false"), network).count() == 0
    assert {r.score for r in T.score_toxicity(docs.limit(3), None).collect()} == {0.0}

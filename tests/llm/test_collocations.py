"""Phrase mining against a count of everything, and the guarantee of its summaries."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from quarry.llm.collocations import Summary, count_phrases, mine_collocations, pack_sorted, unpack_sorted


def count_everything(rows, max_words, min_count, top):
    found, words = defaultdict(Counter), Counter()
    for group, text in rows:
        group = "und" if group is None else group
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[group] += len(w)
            found[group].update(tuple(w[i : i + k]) for k in range(1, max_words + 1) for i in range(len(w) - k + 1))
    out = []
    for group, f in found.items():
        long = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in long.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        scored = []
        for p, a in long.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((group, rank, p.decode(), -a, l, r, words[group], -score))
    return sorted(out)


def test_phrases_equal_a_full_count(spark):
    # Texts made up for the test: few words, so that phrases repeat, with odd spaces, marks and letters.
    rng = random.Random(5)
    words = ["to", "be", "or", "NOT", "été", "😀", "a.b", "x y"]
    line = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", "\r\x0b"]) for _ in range(n))
    rows = [(rng.choice(["en", "fr", None, "und"]), line(rng.randrange(60))) for _ in range(150)]
    rows += [("en", "new york " * 3000), ("en", None), (None, ""), ("fr", " .\n"), ("xx", "once only")] + rows[:5] * 3
    docs = spark.createDataFrame([(i % 9, 1, g, t) for i, (g, t) in enumerate(rows)], "phrase int, f int, lang string, text string")
    for top in (1000, 7):
        got = sorted(tuple(r) for r in mine_collocations(docs.repartition(5), min_count=8, top=top, filter_bytes=1 << 12).collect())
        assert got == count_everything(rows, 4, 8, top)
    assert mine_collocations(docs.where("false")).count() == 0


def test_full_filter_and_other_lengths_change_nothing(spark):
    rows = [("en", "a b c d e a b c a b")] * 12
    docs = spark.createDataFrame(rows, "lang string, text string")
    for filter_bytes in (1, 1 << 16):
        got = sorted(tuple(r) for r in mine_collocations(docs, max_words=3, min_count=10, filter_bytes=filter_bytes).collect())
        assert got == count_everything(rows, 3, 10, 2000)


def test_frequent_items_survive_any_order_and_merging():
    rng = np.random.default_rng(3)
    threshold = 30
    for trial in range(20):
        items = np.concatenate([np.repeat(np.arange(40), rng.integers(25, 40, 40)), rng.integers(1000, 10**6, 5000)]).astype(np.uint64)
        rng.shuffle(items)
        if trial % 2:
            items.sort()
        summary = Summary(len(items) // threshold + 1)
        for part in np.array_split(items, 37):
            summary.add(*np.unique(part, return_counts=True))
        summary.settle()
        true = Counter(items.tolist())
        kept = dict(zip(summary.items.tolist(), summary.counts.tolist()))
        assert summary.lost < threshold and len(kept) <= summary.capacity
        assert all(i in kept for i, n in true.items() if n >= threshold)
        assert all(n <= true[i] <= n + summary.lost for i, n in kept.items())


def test_sorted_numbers_are_packed_without_loss():
    for n in (0, 1, 100_000):
        items = np.unique(np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32))
        packed = pack_sorted(items)
        assert np.array_equal(unpack_sorted(packed), items)
    assert len(packed) < 0.7 * items.nbytes


def test_packed_phrases_keep_their_counts(spark):
    # A text made up for the test, in which every phrase is frequent.
    texts = [" ".join(f"word{(i * k) % 97}" for i in range(300)) for k in range(1, 40)]
    docs = spark.createDataFrame([("en", t) for t in texts * 5], "part_of string, text string").coalesce(1)
    counted = count_phrases(docs, 4, 5, 1 << 16)
    want = Counter(tuple(w[i : i + k]) for w in map(str.split, texts * 5) for k in range(1, 5) for i in range(len(w) - k + 1))
    got = {r["phrase"]: (r["size"], r["f"]) for r in counted.collect()}
    assert got.pop("") == (0, 300 * 39 * 5)
    assert got == {" ".join(p): (len(p), f) for p, f in want.items() if f >= 5}

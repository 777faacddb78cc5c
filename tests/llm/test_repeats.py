"""Removal of repeated words and bytes, near-duplicate groups and line dedup against brute force on small rows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import arrays, line_dedup, repeated_bytes, repeated_words, similar_documents

SCHEMA = "doc_id long, text string, runs int, place string"


def made_texts(seed):
    """Texts made up for the test: few distinct words, long runs of one word, copies, edits, odd rows."""
    rng = random.Random(seed)
    words = ["a", "b", "the", "É", "x."]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(12)]
    texts += ["a " * 40, "a " * 25 + "b " * 9, "b " * 9 + "a " * 33, "", " \t\n", None, texts[0], texts[1] + " " + texts[2]]
    edited = texts[3].split()
    if edited:
        edited[len(edited) // 2] = "new"
    return [*texts, " ".join(edited), texts[4].upper()]


def frame(spark, texts, ids=None):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, 7, "clash") for i, t in zip(ids, texts)], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_repeated_words_match_brute_force(spark, seed):
    texts, size = made_texts(seed), 10
    split = [words_of(t) for t in texts]
    first = {}
    for i, w in enumerate(split):
        for k in range(len(w) - size + 1):
            first.setdefault(tuple(w[k : k + size]), i)
    want = {}
    for i, w in enumerate(split):
        gone = {k + j for k in range(len(w) - size + 1) if first[tuple(w[k : k + size])] < i for j in range(size)}
        want[i] = (" ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone))
    got = repeated_words.remove_repeated_words(frame(spark, texts), size=size).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == want


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_bytes_match_brute_force(spark, seed):
    texts, size = made_texts(seed), 20
    data = [(t or "").encode() for t in texts]
    count = {}
    for b in data:
        for k in range(len(b) - size + 1):
            count[b[k : k + size]] = count.get(b[k : k + size], 0) + 1
    want = {}
    for i, b in enumerate(data):
        gone = {k + j for k in range(len(b) - size + 1) if count[b[k : k + size]] > 1 for j in range(size)}
        spans = sum(k - 1 not in gone for k in gone)
        want[i] = (bytes(x for k, x in enumerate(b) if k not in gone), len(b), len(gone), spans)
    got = repeated_bytes.remove_repeated_bytes(frame(spark, texts), size=size).collect()
    assert {r.doc_id: (bytes(r.content), r.n_bytes, r.n_removed, r.n_spans) for r in got} == want


@pytest.mark.parametrize("words,percent", [(3, 90), (2, 60)])
def test_similar_groups_match_brute_force(spark, words, percent):
    texts = made_texts(5)
    base = [f"w{i}" for i in range(60)]  # made-up near copies: each differs from the base in one word
    texts += [" ".join([*base[:k], "z", *base[k + 1 :]]) for k in range(0, 60, 4)]
    sets = []
    for t in texts:
        w = [x.lower() if x.isascii() else x for x in words_of(t)]
        sets.append({tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    got = similar_documents.group_similar(frame(spark, texts), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(s), component[i]) for i, s in enumerate(sets)
    }


def test_empty_tables_and_missing_ids(spark):
    none = frame(spark, []).where("false")
    assert repeated_words.remove_repeated_words(none).count() == 0
    assert repeated_bytes.remove_repeated_bytes(none).count() == 0
    assert similar_documents.group_similar(none).count() == 0
    assert line_dedup.remove_shared_lines(none).count() == 0
    text = " ".join(f"w{i}" for i in range(12))
    rows = repeated_words.remove_repeated_words(frame(spark, [text] * 3, [None, 4, 4]), size=10).collect()
    assert sorted(r.n_removed for r in rows) == [0, 12, 12]


def test_shared_lines_leave_the_later_document(spark):
    shared = "one two three four five six seven eight nine"
    texts = [f"first\n{shared}\nshort\nend", f"other\n{shared}\nshort\nrest", "short", None, f"  {shared}  "]
    got = {r.doc_id: r for r in line_dedup.remove_shared_lines(frame(spark, texts)).collect()}
    assert [got[i].text for i in range(5)] == [texts[0], "other\nrest", "short", None, ""]
    assert [got[i].n_removed for i in range(5)] == [0, 2, 0, 0, 1]
    assert got[1].place == "clash"


def test_patience_diff_aligns_equal_items_in_order():
    rng = random.Random(3)
    for _ in range(200):
        a, b = ([rng.randint(0, 9) for _ in range(rng.randint(0, 15))] for _ in range(2))
        pairs = line_dedup.patience_diff(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
    assert len(line_dedup.patience_diff([1, 2, 3, 4], [1, 9, 2, 3, 4])) == 4


def test_common_blocks_are_found_wherever_they_stand():
    rng = random.Random(5)
    size = {rng.getrandbits(63): 2 * n for n in range(6)}
    for _ in range(500):
        a, b = (rng.choices(list(size), k=rng.randint(1, 12)) for _ in range(2))
        words, want = [size[x] for x in b], set()
        runs = {tuple(a[i:j]) for i in range(len(a)) for j in range(i + 1, len(a) + 1)}
        for i in range(len(b)):
            for j in range(i + 1, len(b) + 1):
                if sum(words[i:j]) >= 8 and tuple(b[i:j]) in runs:
                    want.update(range(i, j))
        assert line_dedup.common_blocks(a, b, words, 8) == sorted(want), (a, b)


def test_a_line_that_the_first_holder_repeats_leaves_all_later_ones(spark):
    line = "one two three four five six seven eight nine"
    texts = [f"a\n{line}\nb\n{line}\nc", f"d\n{line}\ne", f"f\n{line}\ng\n{line}\nh"]
    got = {r.doc_id: r.text for r in line_dedup.remove_shared_lines(frame(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "d\ne", 2: "f\ng\nh"}


def test_copies_of_short_lines_and_unspaced_text_are_removed(spark):
    verse = "\n\n".join(f"line {i} ends\nhere" for i in range(9))
    chinese = "这是为测试编写的一行文字没有空格"
    texts = [f"top\n{verse}", verse, f"{chinese}\n甲", f"乙\n{chinese}", "line 1 ends\nhere"]
    got = {r.doc_id: r.text for r in line_dedup.remove_shared_lines(frame(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "", 2: texts[2], 3: "乙", 4: texts[4]}


def test_span_hashes_depend_on_content_alone():
    values = np.random.default_rng(1).integers(0, 3, 200).astype(np.uint64)
    hashes = arrays.SpanHashes(values)
    seen = {}
    for i in range(190):
        key = tuple(values[i : i + 5])
        assert seen.setdefault(key, hashes.of(np.array([i]), np.array([i + 5]))[0]) == hashes.of(np.array([i]), np.array([i + 5]))[0]
    assert len(set(seen.values())) == len(seen)
    assert list(arrays.chunks(pa.array([], pa.string()))) == []

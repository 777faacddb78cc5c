"""Formatting, counting, packing, private data, quality rules and decontamination on small rows and the tables."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import chat, decontaminate, packing, private_data, quality, token_counts
from quarry.llm.vocabulary import byte_encoder, piece_encoder, read_vocabulary


@pytest.fixture(scope="module")
def ranks():
    return read_vocabulary("byte_bpe_50k.tiktoken")


def test_conversations_read_back(spark, ranks):
    # Turns made up for the test; some hold the template's own marks.
    rows = [
        (1, 1, "assistant", "<|end|> <\\|text|> ok\n\n"), (1, 0, "user", " hi "), (1, 2, "user", None), (1, 3, "assistant", ""),
        (1, 4, "assistant", "😀é <"), (2, 0, None, "<|turn|>"), (None, 0, "assistant", "x"), (None, 0, "assistant", "x"),
    ]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, n_turns int")
    got = {r.conv_id: r for r in chat.format_conversations(turns, ranks).collect()}
    assert chat.read_turns(got[1].text) == [
        ("user", " hi "), ("assistant", "<|end|> <\\|text|> ok\n\n"), ("user", ""), ("assistant", ""), ("assistant", "😀é <"),
    ]
    encoder = byte_encoder(ranks, chat.MARKS)
    loss = encoder.decode(np.array(got[1].token_ids)[np.array(got[1].loss_mask)])
    assert chat.unescape(loss) == "<|end|> <\\|text|> ok\n\n😀é <"
    assert chat.read_turns(got[2].text) == [("", "<|turn|>")] and got[None].n_turns == 2
    assert chat.format_conversations(turns.where("false"), ranks).count() == 0


def test_section_tokens_add_up(spark, ranks):
    texts = ["one\n\ntwo é😀\n", "", None, "\n", "x" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in token_counts.count_section_tokens(docs, ranks).collect():
        ids, _ = byte_encoder(ranks).encode(texts[r.doc_id] or "")
        assert r.n_tokens == len(ids) == sum(r.section_tokens)
        assert r.n_sections == len((texts[r.doc_id] or "").split("\n"))


def test_packed_documents_round_trip(spark, data_root):
    vocabulary = read_vocabulary("word_bpe_49k.json")
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).select("doc_id", "text").where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    limits = packing.Limits(tokens=256, segments=6, loss_tokens=200)
    rows = packing.pack_documents(docs, vocabulary, 2, limits).collect()
    encode = Tokenizer.from_str(vocabulary.decode()).encode
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for d in docs.collect():
        own = sorted(pieces[d.doc_id], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == [*encode(d.text or "", add_special_tokens=False).ids, 2]
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        total = sum(r.length for r in own)
        assert total <= 200 and len(own) <= 6 and total & (total - 1) == 0


def test_pieces_give_the_tokenizer_s_own_ids():
    vocabulary = read_vocabulary("word_bpe_49k.json")
    rng = random.Random(4)
    texts = ["".join(rng.choices("aB é'sİ.,!1 \n\x0bß漢" + more, k=40)) for more in ("", "\x1c\x1d\x1e\x1f") for _ in range(300)]
    want = [e.ids for e in Tokenizer.from_str(vocabulary.decode()).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(b, "<u4").tolist() for b in piece_encoder(vocabulary).encode(texts)] == want


def test_private_data_patterns_and_repeats(spark):
    # Addresses and numbers made up for the test.
    text = "write jo.smithers@mail.example.com or 10.0.0.1, 300.1.1.1; card 4111 1111 1111 1111 tel +1 (555) 010-9999. smithers42 again"
    model = private_data.Field((0.5, *[0.0] * 8), 0.0, 3.0)
    docs = spark.createDataFrame([(1, text), (2, None), (3, "no data here at all")], "doc_id long, text string")
    got = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.spans] for r in private_data.find_private_data(docs, model).collect()}
    assert got[1] == [
        ("email", "jo.smithers@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"), ("id", "smithers42"),
    ]
    assert got[2] == got[3] == []


def test_every_repeat_of_a_name_is_found(spark, medium):
    # A name and an address made up for the test.
    model = private_data.train_field(spark.read.parquet(f"{medium}/documents.parquet"))
    for repeats in (1, 2, 3, 30):
        text = "write to smithers@mail.example.com" + " and then Smithers went home" * repeats
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        spans = private_data.find_private_data(docs, model).first().spans
        assert [text[s.start : s.end] for s in spans if s.kind == "id"] == ["Smithers"] * repeats


def test_emails_equal_the_plain_pattern():
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choices("a.@-% ", k=14))
        plain = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert list(private_data._emails(text)) == plain, text


def test_beliefs_are_exact_without_loops():
    # A made-up graph: three tokens in a row, the last two of which repeat a part that has a node of its own.
    chain, skip = np.array([[0, 1]]), np.array([[1, 3], [2, 3]])
    features = np.array([[1.0], [-0.5], [0.3]])
    graph = private_data.Graph([(0, 1), (2, 3), (9, 10)], features, np.zeros(4, bool), chain, skip)
    got = private_data.beliefs(graph, private_data.Field((1.0,), 1.5, 2.0))
    half = 2 * np.arctanh(np.tanh(1.0) ** 0.5)
    weight = np.zeros((3, 2))
    for state in np.ndindex(2, 2, 2, 2):
        spin = 2 * np.array(state) - 1
        energy = spin[:3] @ features[:, 0] / 2 + 1.5 / 2 * spin[0] * spin[1] + half / 2 * (spin[1] + spin[2]) * spin[3]
        weight[range(3), state[:3]] += np.exp(energy)
    assert got == pytest.approx(np.log(weight[:, 1] / weight[:, 0]), abs=0.01)


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices(["a", "b ", " ", "\n", "\t", "#", "!", "é "], k=60)) for _ in range(40)] + ["", None, " \n "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality.text_statistics(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(repeated),
        )


def test_binomial_tail_is_exact(spark):
    from math import comb, exp

    rows = [(k, n) for n in (1, 7, 40) for k in range(0, n + 1, 3)]
    df = spark.createDataFrame(rows, "k long, n long")
    for r in df.withColumn("p", quality.binomial_tail(df.k, df.n, 0.05)).collect():
        want = sum(comb(r.n, i) * 0.05**i * 0.95 ** (r.n - i) for i in range(r.k + 1))
        assert exp(r.p) == pytest.approx(want, rel=1e-9)


def test_quality_rules_keep_good_documents(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.judge_quality(docs, labels).join(labels, "doc_id").where("NOT base_failed").collect()
    good, bad = ([r.kept for r in judged if r.quality == q] for q in (1, 0))
    assert np.mean(good) > 0.95 and np.mean(bad) < 0.5


def test_false_rejection_keeps_its_bound_in_each_stratum(spark):
    # Made-up scores of good documents, uniform and independent, so the true share that cutoffs reject is known.
    # Each stratum is a labelling of its own; delta is divided among them, so each may fail with probability 0.1.
    rng = np.random.default_rng(4)
    strata, size = 150, 600
    rows = [(i, f"s{i % strata}", dict(zip(quality.RULES, map(float, x)))) for i, x in enumerate(rng.random((strata * size, 4)) ** 4)]
    scored = spark.createDataFrame(rows, "doc_id long, stratum string, score map<string, double>")
    labels = scored.selectExpr("doc_id", "1 AS quality")
    found = quality.safe_cutoffs(scored, labels, 0.2, 0.1 * strata).collect()
    shares = [1 - np.prod([min(c, 1) ** 0.25 for c in r.cutoffs.values()]) for r in found]
    assert len(found) > strata / 2 and np.mean(shares) > 0.05
    assert sum(x > 0.2 for x in shares) <= 0.1 * strata + 8
    assert quality.safe_cutoffs(scored, labels.where("false"), 0.2, 0.1).count() == 0


def test_leaks_are_found_despite_edits(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    items = [[word() for _ in range(30)] for _ in range(5)]
    filler = lambda: [word() for _ in range(80)]
    edited = [w if i % 7 else word() for i, w in enumerate(items[1])]
    texts = [[*filler(), *items[0], *filler()], [*filler(), *edited], filler(), [*filler(), *items[2][:8]]]
    docs = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(texts)), (8, None), (9, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (7, None), (8, "a b")], "item_id long, text string")
    found = decontaminate.find_contamination(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1)}
    assert decontaminate.find_contamination(docs.where("false"), benchmark).count() == 0
    assert decontaminate.find_contamination(docs, benchmark.where("false")).count() == 0


def test_edited_leaks_are_found_beside_exact_ones(spark):
    # Random words; in the edited copies every fifth one is another.
    rng = random.Random(10)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    items = [[word() for _ in range(30)] for _ in range(2)]
    filler = lambda: [word() for _ in range(80)]
    edited = [[w if i % 5 else word() for i, w in enumerate(item)] for item in items]
    texts = [[*filler(), *edited[0], *filler()], [*filler(), *edited[1]], [*items[1], *filler()]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontaminate.find_contamination(docs, benchmark).collect()}
    assert found.keys() == {(0, 0), (1, 1), (2, 1)}
    assert found[2, 1] == 1 and found[0, 0] == found[1, 1] < 0.8


def test_leaks_equal_an_alignment_of_all_pairs(spark):
    # Random words of a small vocabulary; copies have words changed, added or left out, some at every second place.
    rng = random.Random(12)
    word = lambda: f"w{int(rng.paretovariate(0.5)) % 3000}"
    items = [["which", "of", "these", "is", *(word() for _ in range(rng.choice([1, 4, 12, 30])))] for _ in range(40)]

    def edited(item, rate):
        out = []
        for w in item:
            kind = rng.random() / rate
            out += [w] if kind > 1 else [w, word()] if kind > 0.5 else [word()] if kind > 0.25 else []
        return out

    texts = [[*(word() for _ in range(50)), *edited(rng.choice(items), rng.choice([0.1, 0.4, 0.7])), *(word() for _ in range(50))] for _ in range(120)]
    texts.append([x for w in items[3] for x in (w, word())][: 2 * len(items[3])])
    texts.append([f'"({w})......' for w in items[5]])
    docs = spark.createDataFrame([(str(i), " ".join(t)) for i, t in enumerate(texts)], "doc_id string, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id int, text string")
    found = {(int(r.doc_id), r.item_id): r.score for r in decontaminate.find_contamination(docs.repartition(3), benchmark).collect()}
    want = {}
    texts[-1] = items[5]
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            score = decontaminate.align(np.array(text), np.array(item))
            if score >= max(0.6, 3 / len(item)):
                want[i, j] = score
    assert len(want) > 60 and found == pytest.approx(want)

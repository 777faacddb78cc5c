"""Paged neighbours, pair counts by file and lemma associations against plain counts."""

import re
from collections import Counter, defaultdict
from itertools import permutations
from math import log2

import pytest

from quarry.operators import cooccurrence as co
from quarry.plans import corpus

# Corpus lines and a dictionary made up for the test; "est" is ambiguous and "et" yields nothing.
LINES = [
    ("f", 1, "<1> arma est uirum arma"), ("f", 1, "<1> arma est uirum arma"), ("g", 1, "<2> est"), ("g", 2, "<3> arma est"),
    ("g", 3, "<4> uirum arma, ARMA"), ("g", 4, "no tag"), ("g", 5, "<5> et"), ("f", 2, "<6> edo est"),
]
LEMMAS = {"est": ["edo", "sum", "sum"], "et": []}


@pytest.fixture(scope="module")
def tables(spark):
    return (
        spark.createDataFrame(LINES, "file string, line_no long, value string"),
        spark.createDataFrame(list(LEMMAS.items()), "form string, lemmas array<string>"),
    )


def pairs_of(value):
    tokens = value.lower().replace(",", "").split("> ")[1].split()
    lemmas = lambda t: LEMMAS.get(t, [t])
    return [(x, y) for a, b in permutations(tokens, 2) if a != b for x in lemmas(a) for y in lemmas(b) if x != y]


def test_pairs_by_file(tables):
    want = Counter((f, *pair) for f, _, value in LINES if ">" in value for pair in pairs_of(value))
    assert {(r["file"], r["w1"], r["w2"]): r["n"] for r in co.lemma_pairs_by_file(*tables).collect()} == want


def test_pairs_move_in_one_order(tables):
    rows = co._lemma_pair_rows(*tables).select("w1", "w2").distinct().collect()
    pairs = {(r["w1"], r["w2"]) for r in rows}
    assert pairs and not any((b, a) in pairs for a, b in pairs)


def test_lemmas_move_as_numbers(tables):
    plan = co._lemma_pair_rows(*tables)._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "RepartitionByExpression":
        plan = plan.children().apply(0)
    moved = plan.output()
    kinds = [moved.apply(i).dataType().simpleString() for i in range(moved.size())]
    assert "array<bigint>" in kinds and "array<string>" not in kinds


@pytest.mark.parametrize("most", [0, 10**6])
def test_large_vocabularies_are_not_broadcast(tables, monkeypatch, most):
    want = sorted(co._lemma_pair_rows(*tables).collect())
    monkeypatch.setattr(co, "MOST_WORDS", most)
    rows = co._lemma_pair_rows(*tables)
    assert ("strategy=broadcast" in rows._jdf.queryExecution().analyzed().toString()) == (most > 0)
    assert sorted(rows.collect()) == want != []


def test_lists_of_the_commonest_pairs_are_gathered_in_parts(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(co, "CHUNK_LOCATIONS", 2)
    tables[0].write.parquet(f"{tmp_path}/corpus_lines.parquet")
    spark.createDataFrame([(1, "est,edo,sum,sum"), (2, "et")], "line_no long, value string").write.parquet(f"{tmp_path}/lemma_entries.parquet")
    every = sorted(co.lemma_pairs(*tables).collect(), key=lambda r: (-r["n"], r["w1"], r["w2"]))
    found = corpus.top_lemma_pairs(spark, str(tmp_path), 5)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(i, r["w1"], r["w2"], r["n"], r["locs"]) for i, r in enumerate(every[:5], 1)]
    assert every[0]["n"] > 2  # its list has several parts


@pytest.mark.parametrize("job", [co.lemma_pairs_by_file, co.lemma_pair_locations, co.pair_concordance_locations, co.lemma_triple_locations])
def test_rows_are_counted_where_their_lines_are(tables, monkeypatch, job):
    together = job(*tables)
    plan = together._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(w1" not in plan
    monkeypatch.setattr(co, "MOST_ROWS", 2)  # now most values of the key are too large for one task
    dealt = job(*tables)
    assert "hashpartitioning(w1" in dealt._jdf.queryExecution().executedPlan().toString()
    assert sorted(together.collect()) == sorted(dealt.collect()) != []


def test_triples_are_made_where_they_are_grouped(tables):
    found = co.lemma_triples(*tables)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(w1" in plan and not re.search(r"hashpartitioning\(w1#\d+, w2#\d+, w3", plan)
    long = Counter()
    for r in co.lemma_triple_locations(*tables).collect():
        long[r["w1"], r["w2"], r["w3"], r["loc"]] += r["n"]
    assert Counter((r["w1"], r["w2"], r["w3"], loc) for r in found.collect() for loc in r["locs"]) == long != {}


def test_stored_pairs_are_kept_in_one_order(spark, tables, tmp_path):
    lines, _ = tables
    lines.write.parquet(f"{tmp_path}/corpus_lines.parquet")
    spark.createDataFrame([(1, "est,edo,sum")], "line_no long, value string").write.parquet(f"{tmp_path}/lemma_entries.parquet")
    for i, job in enumerate([corpus.lemma_pairs_job, corpus.pair_concordance_job]):
        found = job(spark, str(tmp_path), f"{tmp_path}/out{i}")
        stored = spark.read.parquet(*{f.rsplit("/", 1)[0] for f in found.inputFiles()})
        pairs = {(r["w1"], r["w2"]) for r in found.collect()}
        assert stored.count() < found.count() == spark.read.text(f"{tmp_path}/out{i}").count()
        assert pairs == {(b, a) for a, b in pairs}


def test_lines_move_once_for_associations(tables):
    assert "RoundRobinPartitioning" not in co.lemma_associations(*tables)._jdf.queryExecution().executedPlan().toString()


def test_associations(tables):
    single, joint, total = Counter(), Counter(), 0
    for _, _, value in {line for line in LINES if ">" in line[2]}:
        own = {x for t in value.lower().replace(",", "").split("> ")[1].split() for x in LEMMAS.get(t, [t])}
        single.update(own)
        joint.update({p for p in pairs_of(value) if p[0] < p[1]})
        total += bool(own)
    got = {(r["w1"], r["w2"]): (r["lines"], r["lift"], r["log_dice"]) for r in co.lemma_associations(*tables).collect()}
    assert got.keys() == joint.keys()
    for (a, b), n in joint.items():
        assert got[a, b] == pytest.approx((n, n * total / (single[a] * single[b]), 14 + log2(2 * n / (single[a] + single[b]))))


@pytest.mark.parametrize("page_size", [1, 7, 100])
def test_pages_of_neighbours(spark, odd, page_size, tmp_path):
    got = defaultdict(list)
    for r in corpus.stripes_long(spark, odd, f"{tmp_path}/out", page_size).collect():
        got[r["word"]].append((r["w2"], r["page"], r["n"]))
    want = defaultdict(list)
    for r in sorted(co.pair_counts(corpus.post_lines(spark, odd)).collect()):
        want[r["w1"]].append((r["w2"], len(want[r["w1"]]) // page_size + 1, r["n"]))
    assert {w: sorted(rows) for w, rows in got.items()} == want

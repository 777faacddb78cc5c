import pytest
from pyspark.sql import functions as F

from quarry.operators import cooccurrence as co
from quarry.plans import corpus
from quarry.session import table

from . import reference_corpus as ref

# Tagged lines and dictionary entries made up for the golden cases.
GOLDEN_LINES = [("f", 1, "<L1> Vias jam, est"), ("f", 2, "<L2> uia via est")]
GOLDEN_DICT = [(1, "uias,uia"), (2, "est,sum,edo")]


def _frames(spark, lines, entries):
    c = spark.createDataFrame(lines, "file string, line_no bigint, value string")
    e = spark.createDataFrame(entries, "line_no bigint, value string")
    return c, e


def test_word_count_keeps_case_and_punctuation(spark):
    lines = spark.createDataFrame([("a A a,",)], "value string")
    got = {r["word"]: r["n"] for r in co.word_count(lines).collect()}
    assert got == {"a": 1, "A": 1, "a,": 1}


def test_pair_counts_goldens(spark):
    four = spark.createDataFrame([("w x y z",)], "value string")
    got = co.pair_counts(four).collect()
    assert len(got) == 12 and all(r["n"] == 1 for r in got)
    rep = spark.createDataFrame([("a b a c,",)], "value string")
    got = {(r["w1"], r["w2"]): r["n"] for r in co.pair_counts(rep).collect()}
    assert got == {("a", "a"): 2, ("a", "b"): 2, ("b", "a"): 2}


def test_stripes_golden_and_law(spark):
    lines = spark.createDataFrame([("a b a",), ("solo",)], "value string")
    got = {r["word"]: dict(r["neighbours"]) for r in co.stripes(lines).collect()}
    assert got == {"a": {"a": 2, "b": 2}, "b": {"a": 2}, "solo": {}}
    exploded = sorted(tuple(r) for r in co.explode_stripes(co.stripes(lines)).collect())
    pairs = sorted(tuple(r) for r in co.pair_counts(lines).select("w1", "w2", "n").collect())
    assert exploded == pairs


@pytest.fixture(scope="module")
def odd_inputs(spark, odd):
    lines = [r["value"] for r in table(spark, odd, "corpus_lines").collect()]
    entries = [(r["line_no"], r["value"]) for r in table(spark, odd, "lemma_entries").collect()]
    return lines, entries


def test_lemma_pairs_match_brute_force(spark, odd, odd_inputs):
    lines, entries = odd_inputs
    want = ref.lemma_pairs(lines, ref.dictionary(entries))
    got = {(r["w1"], r["w2"]): r["locs"] for r in corpus.lemma_pairs_job(spark, odd).collect()}
    assert got == want


def test_concordances_match_brute_force(spark, odd, odd_inputs):
    lines, entries = odd_inputs
    want = ref.concordance(lines, ref.dictionary(entries, lowercase=True))
    got = {(r["lemma"], r["form"]): r["locs"] for r in corpus.concordance_job(spark, odd).collect()}
    assert got == want
    want = ref.pair_concordance(lines, ref.dictionary(entries))
    got = {(r["w1"], r["w2"], r["form1"], r["form2"]): r["locs"] for r in corpus.pair_concordance_job(spark, odd).collect()}
    assert got == want


def test_lemma_triples_match_brute_force(spark, small):
    lines = [r["value"] for r in table(spark, small, "corpus_lines").collect()]
    entries = [(r["line_no"], r["value"]) for r in table(spark, small, "lemma_entries").collect()]
    want = ref.lemma_triples(lines, ref.dictionary(entries))
    got = {(r["w1"], r["w2"], r["w3"]): r["locs"] for r in corpus.lemma_triples_job(spark, small).collect()}
    assert got == want


def test_pair_count_job_matches_brute_force_and_laws(spark, odd):
    texts = [r["text"] for r in table(spark, odd, "posts").collect()]
    want = ref.pair_counts(texts)
    got = {(r["w1"], r["w2"]): r["n"] for r in corpus.pair_count_job(spark, odd).collect()}
    assert got == want
    assert all(got[(b, a)] == n for (a, b), n in got.items())


def test_long_form_regroups_to_pairs(spark, odd):
    long = corpus.lemma_pair_locations_long(spark, odd)
    regrouped = {(r["w1"], r["w2"]): r["n"] for r in long.groupBy("w1", "w2").agg(F.sum("n").alias("n")).collect()}
    pairs = {(r["w1"], r["w2"]): r["n"] for r in corpus.lemma_pairs_job(spark, odd).collect()}
    assert regrouped == pairs


def test_top_lemma_pairs_order(spark, odd):
    top = corpus.top_lemma_pairs(spark, odd).orderBy("rank").collect()
    pairs = sorted(((-r["n"], r["w1"], r["w2"]) for r in corpus.lemma_pairs_job(spark, odd).collect()))[:20]
    assert [(-r["n"], r["w1"], r["w2"]) for r in top] == pairs
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))


def test_frequent_words_guarantees(spark, odd):
    texts = [r["text"] for r in table(spark, odd, "posts").collect() if r["text"] is not None]
    import re
    from collections import Counter

    counts = Counter(w for t in texts for w in re.split(r"[ \t\n\r\f]+", t) if w)
    n = sum(counts.values())
    got = {r["word"]: r["n_est"] for r in corpus.approx_frequent_words(spark, odd).collect()}
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in got
    for w, est in got.items():
        assert counts[w] >= (0.001 - 0.0002) * n
        assert counts[w] - 0.0002 * n <= est <= counts[w]


def test_vocabulary_estimates_within_bound(spark, odd):
    toks = corpus.tokenize_runs(spark, odd)
    exact = {r["file"]: r["n"] for r in toks.groupBy("file").agg(F.count_distinct("token").alias("n")).collect()}
    got = {r["file"]: r["tokens_est"] for r in corpus.approx_vocabulary_per_file(spark, odd).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[f] - exact[f]) <= 0.03 * exact[f] for f in exact)

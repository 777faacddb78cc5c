import re

import numpy as np
from pyspark.sql import functions as F

from quarry.plans import corpus, credit, posts
from quarry.session import table

from . import reference_corpus as ref


def test_tokenize_runs_and_expand_lemmas_match_rules(spark, odd):
    lines = table(spark, odd, "corpus_lines").collect()
    want = []
    for r in lines:
        t = ref.runs_line(r["value"])
        if t is not None:
            want += [(r["file"], r["line_no"], t[0], i, tok) for i, tok in enumerate(t[1])]
    got = [tuple(x) for x in corpus.tokenize_runs(spark, odd).collect()]
    assert sorted(got) == sorted(want)
    assert all(re.fullmatch(r"[a-z0-9]+", w[4]) and "j" not in w[4] and "v" not in w[4] for w in got)
    d = ref.dictionary([(r["line_no"], r["value"]) for r in table(spark, odd, "lemma_entries").collect()])
    exp = {r["token"]: (r["known"], r["lemmas"]) for r in corpus.expand_lemmas(spark, odd).collect()}
    assert exp == {w: (w in d, d.get(w, [w])) for w in {x[4] for x in want}}


def test_authors_per_hashtag_within_two_percent(spark, odd):
    p = table(spark, odd, "posts").select("screen_name", "text").collect()
    exact = {}
    for r in p:
        if r["text"] is None or r["screen_name"] is None:
            continue
        for h in {t.lower() for t in re.findall(r"#[A-Za-z0-9_]+", r["text"])}:
            exact.setdefault(h, set()).add(r["screen_name"])
    got = {r["hashtag"]: r["authors_est"] for r in posts.approx_authors_per_hashtag(spark, odd).collect()}
    for h, names in exact.items():
        assert abs(got[h] - len(names)) <= 0.02 * len(names)


def test_fit_line_matches_numpy(spark, medium):
    a = table(spark, medium, "loan_applicants").select("duration", "credit_amount").na.drop().toPandas()
    x, y = a["duration"].to_numpy(float), a["credit_amount"].to_numpy(float)
    slope, intercept = np.polyfit(x, y, 1)
    r = credit.fit_line(spark, medium).first()
    assert abs(r["slope"] - slope) < 1e-9 * abs(slope) and abs(r["intercept"] - intercept) < 1e-6 * max(1, abs(intercept))
    resid = y - (intercept + slope * x)
    assert abs(r["r2"] - (1 - (resid ** 2).sum() / ((y - y.mean()) ** 2).sum())) < 1e-9


def test_fitted_values_lie_on_their_lines(spark, medium):
    fits = {r["model"]: r for r in credit.fit_diagnostics(spark, medium).collect()}
    for r in credit.fitted_values(spark, medium).limit(500).collect():
        f = fits[r["model"]]
        assert abs(r["fitted"] - (f["intercept"] + f["slope"] * r["x"])) < 1e-6 * max(1.0, abs(r["fitted"]))
        assert abs(r["residual"] - (r["y"] - r["fitted"])) < 1e-6 * max(1.0, abs(r["y"]))


def test_word_count_law(spark, odd):
    texts = [r["text"] for r in table(spark, odd, "posts").collect() if r["text"] is not None]
    total = sum(len([w for w in re.split(r"[ \t\n\r\f]+", t) if w]) for t in texts)
    assert corpus.word_count_job(spark, odd).agg(F.sum("n")).first()[0] == total

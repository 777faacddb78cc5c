"""Tests of association and risk scores against plain computations on small tables."""

import random
from collections import Counter

import numpy as np
import pytest

from quarry.operators.association import chi_squared_tail, pairwise_associations
from quarry.plans import credit


@pytest.mark.parametrize("df", [1, 2, 3, 4, 7, 40])
@pytest.mark.parametrize("x", [0.3, 4.0, 60.0])
def test_chi_squared_tail_is_the_area_under_the_density(x, df):
    # With s = sqrt(t) the density is smooth at 0 for every df.
    s = np.linspace(0, 40, 400_001)
    density = s ** (df - 1) * np.exp(-s * s / 2)
    area = lambda at: np.trapezoid(density[at], s[at])
    start = np.linspace(np.sqrt(x), 40, 400_001)
    tail = np.trapezoid(start ** (df - 1) * np.exp(-start * start / 2), start)
    assert chi_squared_tail(x, df) == pytest.approx(tail / area(slice(None)), rel=1e-6)


def test_associations_equal_sums_over_all_cells(spark):
    draw = random.Random(4)
    rows = []
    for _ in range(300):
        a = draw.choice([1, 1, 2, 3, None])
        rows.append((a, a if draw.random() < 0.4 else draw.choice([1, 2, 9]), draw.choice([5, 6, None]), 7, None))
    got = pairwise_associations(spark.createDataFrame(rows, "a int, b int, c int, same int, none int"), ["a", "b", "c", "same", "none"]).collect()
    assert len(got) == 10
    at = dict(zip(["a", "b", "c", "same", "none"], range(5)))
    for r in got:
        both = [(x[at[r["item1"]]], x[at[r["item2"]]]) for x in rows]
        both = [x for x in both if None not in x]
        left, right, cells = Counter(a for a, _ in both), Counter(b for _, b in both), Counter(both)
        assert r["n"] == len(both)
        if min(len(left), len(right)) < 2:
            assert (r["df"], r["chi2"], r["p_value"], r["cramers_v"]) == (0, None, None, None)
            continue
        expected = {(a, b): left[a] * right[b] / len(both) for a in left for b in right}
        chi2 = sum((cells[k] - e) ** 2 / e for k, e in expected.items())
        assert r["df"] == (len(left) - 1) * (len(right) - 1) and r["chi2"] == pytest.approx(chi2)
        assert r["cramers_v"] == pytest.approx((chi2 / len(both) / (min(len(left), len(right)) - 1)) ** 0.5)
        assert r["p_value"] == pytest.approx(chi_squared_tail(chi2, r["df"]))


APPLICANT = (
    "applicant_id long, age int, sex string, job int, housing string, saving_accounts string, checking_account string, "
    "credit_amount int, duration int, purpose string, risk string"
)


def _applicants(n, label):
    draw = random.Random(6)
    pick = lambda *of: draw.choice(of)
    return [
        (i, 20 + draw.randrange(40), pick("f", "m"), pick(0, 1, 2, 3), pick("own", "rent"), pick("-", "little", None), pick("little", None),
         draw.randrange(9000), draw.randrange(6, 60), "boat" if i == n - 1 else pick("car", "tv"), label(draw))
        for i in range(n)
    ]


def _exact(rows, ridge=0.01):
    numbers = np.array([[r[1], r[3], r[7], r[8]] for r in rows], float)
    numbers = (numbers - numbers.min(0)) / (numbers.max(0) - numbers.min(0))
    kinds = [np.array([[r[c] == v for v in sorted({x[c] for x in rows}, key=str)] for r in rows], float) for c in (2, 4, 5, 6, 9)]
    x = np.hstack([np.ones((len(rows), 1)), numbers, *kinds])
    n = len(rows) * 70 // 100
    y = np.array([r[-1] == "bad" for r in rows[:n]], float)
    w, pull = np.zeros(x.shape[1]), np.r_[0.0, np.full(x.shape[1] - 1, ridge)]
    for _ in range(50):
        p = 1 / (1 + np.exp(-x[:n] @ w))
        slope = x[:n].T @ (p - y) / n + pull * w
        w -= np.linalg.solve((x[:n].T * (p * (1 - p))) @ x[:n] / n + np.diag(pull), slope)
    return {r[0]: p for r, p in zip(rows[n:], 1 / (1 + np.exp(-x[n:] @ w)))}


def test_risk_scores_equal_the_exact_minimum(spark, tmp_path):
    rows = _applicants(120, lambda draw: draw.choice(["good", "good", "bad"]))
    spark.createDataFrame(rows, APPLICANT).write.parquet(f"{tmp_path}/loan_applicants.parquet")
    got = {r["applicant_id"]: r["p_bad"] for r in credit.credit_risk_scores(spark, str(tmp_path)).collect()}
    want = _exact(rows)
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], rel=1e-4) for k in want)


@pytest.mark.parametrize("n, label, chance", [(10, "good", 0.0), (10, "bad", 1.0), (1, "bad", None)])
def test_risk_scores_without_two_labels(spark, tmp_path, n, label, chance):
    rows = _applicants(n, lambda draw: label)
    rows.append((99, 30, "f", 1, "own", None, None, 10, 6, "tv", "good"))
    if chance is None:
        # One complete applicant; the others, each without one number, keep every range wider than a point.
        rows = [rows[-1], (100, None, "f", 2, "own", None, None, 20, 12, "tv", "good"), (101, 40, "f", None, "own", None, None, 20, 12, "tv", "good")]
    spark.createDataFrame(rows, APPLICANT).write.parquet(f"{tmp_path}/loan_applicants.parquet")
    got = credit.credit_risk_scores(spark, str(tmp_path)).collect()
    complete = sum(None not in (r[1], r[3], r[7], r[8]) for r in rows)
    assert len(got) == complete - complete * 70 // 100
    assert all(r["p_bad"] == chance for r in got)

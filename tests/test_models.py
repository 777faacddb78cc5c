import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.operators import regression as LM
from quarry.operators.neighbours import block_neighbours, grid_neighbours
from quarry.plans import credit, places, survey


@pytest.fixture(scope="module")
def xy(spark):
    return spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0)], "x double, y double")


def _close(a, b, tol=1e-5):
    return abs(a - b) <= tol * max(1.0, abs(b))


def test_fit_line_golden(xy):
    r = LM.fit_line(xy, "x", "y").first()
    assert _close(r["slope"], 0.6) and _close(r["intercept"], 2.2) and _close(r["r2"], 0.6)
    assert abs(r["p_slope"] - 0.124027) < 1e-6 and r["df"] == 3


def test_fit_through_point_and_origin_and_both_goldens(xy):
    r = LM.fit_through_point(xy, "x", "y", 5.0, 5.0).first()
    assert _close(r["slope"], 0.533333) and _close(r["intercept"], 2.333333) and _close(r["r2"], 0.775758)
    assert abs(r["p_slope"] - 0.020476) < 1e-6 and r["df"] == 4
    o = LM.fit_through_point(xy, "x", "y", 0.0, 0.0).first()
    assert _close(o["slope"], 1.2) and _close(o["r2"], 0.920930) and abs(o["p_slope"] - 0.002409) < 1e-6
    b = LM.fit_through_both(xy, "x", "y", 5.0, 5.0).first()
    assert _close(b["factor"], 1.875) and b["slope"] == 1.0 and b["intercept"] == 0.0
    assert _close(b["r2"], 0.775758) and abs(b["p_slope"] - 0.020476) < 1e-6


def test_t_distribution_tail():
    assert abs(LM.t_two_sided_p(2.0, 10) - 0.0733880) < 1e-6
    assert abs(LM.t_two_sided_p(0.0, 5) - 1.0) < 1e-12
    for t in (0.01, 0.7, 1.0, 3.0, 50.0, 1e6):
        # Closed forms for one and two degrees of freedom, and the normal distribution in the limit.
        assert LM.t_two_sided_p(-t, 1) == pytest.approx(2 / math.pi * math.atan(1 / t), rel=1e-9)
        assert LM.t_two_sided_p(t, 2) == pytest.approx(2 / (math.hypot(t, math.sqrt(2)) * (math.hypot(t, math.sqrt(2)) + t)), rel=1e-9)
        assert LM.t_two_sided_p(t, 1e12) == pytest.approx(math.erfc(t / math.sqrt(2)), rel=1e-6)


def test_knn_golden_ties_all_vote(spark):
    train = spark.createDataFrame([(-1.0, "B", 1), (1.0, "A", 1), (1.0, "B", 1)], "x double, risk string, w long")
    test = spark.createDataFrame([(1, 0.0)], "id long, x double")
    cands = grid_neighbours(test, train, "id", ["x"], 1, ["risk"], start_cell=0.25, extent=4.0, weight="w")
    votes = {}
    for r in cands.collect():
        votes[r["risk"]] = votes.get(r["risk"], 0) + r["w"]
    assert votes == {"A": 1, "B": 2}


def test_grid_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    pts = np.round(rng.random((400, 2)) * 8) / 8
    qs = rng.random((60, 2))
    refs = spark.createDataFrame([(float(a), float(b), i) for i, (a, b) in enumerate(pts)], "x double, y double, rid long")
    queries = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(qs)], "qid long, x double, y double")
    got = {}
    for r in grid_neighbours(queries, refs, "qid", ["x", "y"], 7, ["rid"], start_cell=1 / 32, extent=1.0).collect():
        got.setdefault(r["qid"], set()).add(r["rid"])
    for i, q in enumerate(qs):
        d = np.sqrt(((pts - q) ** 2).sum(axis=1))
        kth = np.sort(d)[6]
        assert got[i] == set(np.where(d <= kth)[0].tolist())


@pytest.mark.parametrize("k", [1, 7, 500])
def test_block_neighbours_equal_brute_force(spark, k):
    # Points made up so that most are crowded, many are equally far apart, and some weigh more.
    rng = np.random.default_rng(5)
    pts = np.unique(np.round(rng.random((900, 2)) ** 6 * 64) / 64, axis=0)
    qs = np.concatenate([rng.random((40, 2)), pts[:40], [[3.0, -2.0]]])
    refs = [(g, float(a), float(b), i, 1 + i % 3) for g in (1, 2) for i, (a, b) in enumerate(pts) if g == 1 or i % 2]
    refs = spark.createDataFrame(refs, "g int, x double, y double, rid long, w long")
    queries = spark.createDataFrame([(g, i, float(a), float(b)) for g in (1, 2, 3) for i, (a, b) in enumerate(qs)], "g int, qid long, x double, y double")
    got = {}
    for r in block_neighbours(queries, refs, "qid", ["x", "y"], k, ["rid"], weight="w", groups=["g"], block_rows=16).collect():
        assert r["w"] == 1 + r["rid"] % 3
        got.setdefault((r["g"], r["qid"]), []).append(r["rid"])
    want = {}
    for g in (1, 2):
        own = np.array([i for i in range(len(pts)) if g == 1 or i % 2])
        for i, q in enumerate(qs):
            d = np.sqrt(((pts[own] - q) ** 2).sum(axis=1))
            every = np.sort(np.repeat(d, 1 + own % 3))
            want[g, i] = own[d <= every[min(k, len(every)) - 1]].tolist()
    assert {key: sorted(rids) for key, rids in got.items()} == want


@pytest.mark.parametrize("job", [credit.knn_error_rate, lambda spark, folder: credit._grid_rates(spark, folder, [1, 2], [60])])
def test_predictions_are_not_broadcast(spark, tmp_path, job):
    rows = [(i, 20 + i, i % 4, 100 * i, 40 - i, "good" if i % 3 else "bad") for i in range(20)]
    kinds = "applicant_id long, age int, job int, credit_amount int, duration int, risk string"
    spark.createDataFrame(rows, kinds).write.parquet(f"{tmp_path}/loan_applicants.parquet")
    rates = job(spark, str(tmp_path))
    assert rates.collect()
    assert "BroadcastHashJoin" not in rates._jdf.queryExecution().executedPlan().toString()


def test_knn_grid_matches_single_runs(spark, medium):
    grid = {r["k"]: r for r in credit.knn_grid(spark, medium, ks=(1, 5, 20), percents=(60, 80)).collect()}
    for k, p in [(5, 60), (20, 80), (1, 80)]:
        one = credit.knn_error_rate(spark, medium, k, p).first()["error_rate"]
        assert abs(grid[k][f"err_{p}"] - one) < 1e-12


def test_kmeans_fixed_point_and_summary(spark, medium):
    a = credit.kmeans_assign(spark, medium, k=4, seed=7)
    pts = credit.applicants(spark, medium).select("applicant_id", *[F.col(c).cast("double") for c in credit.CLUSTER_FEATURES])
    joined = pts.join(a, "applicant_id").toPandas()
    x = joined[credit.CLUSTER_FEATURES].to_numpy()
    labels = joined["cluster"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centres = np.stack([x[labels == j].mean(axis=0) for j in range(4)])
    d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert np.all(d2[np.arange(len(x)), labels] <= d2.min(axis=1) + 1e-6)
    s = {r["cluster"]: r for r in credit.cluster_summary(spark, medium, k=4, seed=7).collect()}
    w = sum(((x[labels == j] - centres[j]) ** 2).sum() for j in range(4))
    assert abs(sum(r["withinss"] for r in s.values()) - w) <= 1e-6 * w
    r0 = next(iter(s.values()))
    assert abs(r0["totss"] - ((x - x.mean(axis=0)) ** 2).sum()) <= 1e-6 * r0["totss"]
    assert abs(r0["betweenss"] - (r0["totss"] - r0["tot_withinss"])) <= 1e-6 * r0["totss"]


def test_trimmed_elbow_keeps_every_k(spark, medium):
    curve = credit.trimmed_elbow(spark, medium, ks=(2, 5, 10**6), trials=3).orderBy("k").collect()
    assert [(r["k"], r["trials"]) for r in curve] == [(2, 3), (5, 3), (10**6, 0)]
    assert curve[0]["mean_tot_withinss"] > curve[1]["mean_tot_withinss"] and curve[2]["mean_tot_withinss"] is None


def test_segments_cover_clean_rows(spark, medium):
    seg = survey.segment_respondents(spark, medium).collect()
    assert sorted(r["cluster"] for r in seg) == [0, 1, 2, 3, 4]
    assert sum(r["size"] for r in seg) == survey.clean_yes_no_answers(spark, medium).count()


def test_elbow_decreases_overall(spark, medium):
    curve = survey.survey_elbow_curve(spark, medium, ks=(2, 3, 8), trials=5).orderBy("k").collect()
    assert curve[0]["mean_tot_withinss"] > curve[-1]["mean_tot_withinss"]


def test_nearest_location_ties_to_smaller_id(spark):
    # Places and trend locations made up so that one point is equally far from two trends.
    pts = spark.createDataFrame([(1, 0.0, 10.0), (2, 30.0, -5.0)], "pid long, lon double, lat double")
    trends = spark.createDataFrame([(20, 5.0, 10.0, True), (10, -5.0, 10.0, True), (30, 31.0, -5.0, True)], "place_id long, lon double, lat double, t boolean")
    got = {r["pid"]: r["trend_place_id"] for r in places.nearest_location(pts, "pid", trends).collect()}
    assert got == {1: 10, 2: 30}

"""Influence, as-of joins and rows by position against plain computations on small tables."""

import random

import numpy as np
import pytest

from quarry.operators.influence import influence
from quarry.operators.latest import latest_before
from quarry.plans import posts


def solve(n, links):
    out = np.bincount([a for a, _ in links], minlength=n) if links else np.zeros(n)
    move = np.zeros((n, n))
    for a, b in links:
        move[b, a] = 1 / out[a]
    move[:, out == 0] = 1 / n
    return np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))


rng = random.Random(8)
GRAPHS = {
    "dead ends": (40, sorted({(a, b) for a, b in [(rng.randrange(25), rng.randrange(40)) for _ in range(120)] if a != b})),
    "a star whose links alternate": (6, [(0, i) for i in range(1, 6)] + [(i, 0) for i in range(1, 6)]),
    "no links": (3, []),
}


@pytest.mark.parametrize("name", ["dead ends", "no links"])
def test_influence_equals_the_exact_solution(spark, name):
    n, links = GRAPHS[name]
    got = influence(spark.range(n), spark.createDataFrame(links, "source long, target long")).collect()
    exact = solve(n, links)
    assert len(got) == n and all(abs(r["influence"] / exact[r["id"]] - 1) < 1e-4 for r in got)
    assert all(r["followers"] == sum(b == r["id"] for _, b in links) and r["following"] == sum(a == r["id"] for a, _ in links) for r in got)


def test_influence_ends_on_an_alternating_graph(spark):
    n, links = GRAPHS["a star whose links alternate"]
    got = influence(spark.range(n), spark.createDataFrame(links, "source long, target long"), tolerance=1e-2).collect()
    assert all(abs(r["influence"] / solve(n, links)[r["id"]] - 1) < 1e-2 for r in got)


def test_account_influence_ignores_repeats_and_own_links(spark, tmp_path):
    # Accounts made up for the test.
    rows = [("a", ["b", "c", None, "a"]), ("a", ["c", "b"]), ("b", ["c"]), ("c", None), ("d", [])]
    spark.createDataFrame(rows, "screen_name string, friends array<string>").write.parquet(f"{tmp_path}/accounts.parquet")
    got = {r["screen_name"]: r for r in posts.account_influence(spark, str(tmp_path)).collect()}
    exact = solve(4, [(0, 1), (0, 2), (1, 2)])
    assert [got[k]["followers"] for k in "abcd"] == [0, 1, 2, 0] and [got[k]["following"] for k in "abcd"] == [2, 1, 0, 0]
    assert np.allclose([got[k]["influence"] for k in "abcd"], exact, rtol=1e-4)


def test_latest_record_equals_a_search(spark):
    draw = random.Random(2)
    day = lambda: f"{draw.choice([2019, 2020, 2023])}-{draw.choice(['01', '12'])}-{draw.randrange(1, 29):02d}"
    records = [(draw.randrange(4), i, day(), draw.choice([None, 10 + i])) for i in range(60)]
    asks = [(draw.choice([0, 1, 2, 3, 9, None]), day(), n) for n in range(80)] + [(1, "2018-01-01", -1), (2, None, -2)]
    left = spark.createDataFrame(asks, "k int, day string, n int").selectExpr("k", "to_timestamp(day) AS day", "n")
    right = spark.createDataFrame(records, "k int, id int, day string, v int").selectExpr("k", "id", "to_timestamp(day) AS day", "v")
    got = {r["n"]: r["v"] for r in latest_before(left, right, "k", "day", "v", "id").collect()}
    for k, at, n in asks:
        earlier = [(d, i, v) for rk, i, d, v in records if rk == k and v is not None and at is not None and d <= at]
        assert got[n] == (max(earlier)[2] if earlier else None)

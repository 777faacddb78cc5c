import numpy as np
import pytest

from quarry.operators import relational as R
from quarry.operators.quantiles import exact_quantiles
from quarry.plans import survey


def test_max_of_sums_skips_rows_with_a_null_term(spark):
    df = spark.createDataFrame([(1, 90, 90, None), (1, 1, 2, 3)], "t int, a int, b int, c int")
    assert R.max_of_sums(df, ["t"], {"s": ["a", "b", "c"]}).first()["s"] == 6


def test_keep_group_max_null_removes_group(spark):
    df = spark.createDataFrame([(1, 90), (1, None), (2, 80), (2, 70), (2, 80)], "p int, r int")
    got = sorted(tuple(r) for r in R.keep_group_max(df, ["p"], "r").collect())
    assert got == [(2, 80), (2, 80)]
    got = sorted(tuple(r) for r in R.keep_group_max(df, ["p"], "r", skip_nulls=True).collect())
    assert got == [(1, 90), (2, 80), (2, 80)]


def test_share_rounds_half_to_even(spark):
    df = spark.createDataFrame([("a", 1), ("b", 7)], "k string, n long")
    assert sorted(r["pct"] for r in R.share_of_total(df, "n").collect()) == [12.0, 88.0]


def test_summarize_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x int")
    r = R.summarize(df, ["x"]).first()
    assert (r["min"], r["q1"], r["median"], r["q3"], r["max"], r["mean"], r["nulls"]) == (1.0, 1.75, 2.5, 4.75, 10.0, 4.0, 1)


def test_minmax_scale_and_constant_column(spark):
    df = spark.createDataFrame([(1,), (3,), (5,)], "x int")
    assert [r["s_x"] for r in R.minmax_scale(df, ["x"], upper=20).orderBy("x").collect()] == [0.0, 10.0, 20.0]
    const = spark.createDataFrame([(4,), (4,)], "x int")
    assert [r["s_x"] for r in R.minmax_scale(const, ["x"]).collect()] == [None, None]


def test_ordered_split_seven_rows(spark):
    df = spark.createDataFrame([(i,) for i in [7, 3, 1, 5, 2, 6, 4]], "id long").repartition(3)
    got = {r["id"]: (r["pos"], r["part"]) for r in R.ordered_split(df, "id", 60).collect()}
    assert [got[i][0] for i in range(1, 8)] == list(range(1, 8))
    assert [got[i][1] for i in range(1, 8)] == ["train"] * 4 + ["test"] * 3


def test_crosstab_has_zero_cells(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (None, "c")], "r int, c string")
    got = {(x["r"], x["c"]): x["n"] for x in R.crosstab(df, "r", "c").collect()}
    assert got == {(1, "a"): 1, (1, "b"): 1, (2, "a"): 1, (2, "b"): 0}
    got = {(x["r"], x["c"]): x["n"] for x in R.crosstab(df, "r", "c", whole_columns=True).collect()}
    assert got == {(1, "a"): 1, (1, "b"): 1, (1, "c"): 0, (2, "a"): 1, (2, "b"): 0, (2, "c"): 0}


def test_share_of_an_empty_total_is_null(spark):
    df = spark.createDataFrame([("a", 0), ("b", 2)], "k string, n long")
    assert {r["k"]: r["pct"] for r in R.share_of_total(df, within=["k"]).collect()} == {"a": None, "b": 100.0}


def test_levels_beside_a_null_count_for_party_but_not_for_income(spark, tmp_path):
    # Respondents made up for the test: income 5 and party 4 occur only beside a missing answer.
    rows = [(1, 1, 1, 1, 1), (2, 2, 2, 1, 2), (3, None, 4, None, 5), (4, 3, None, 2, None)]
    spark.createDataFrame(rows, "respid long, race int, party int, sex int, inc int").write.parquet(f"{tmp_path}/survey_responses.parquet")
    income = {(r["sex"], r["inc"]): (r["n"], r["pct"]) for r in survey.income_by_sex(spark, str(tmp_path)).collect()}
    assert income == {(1, 1): (1, 50.0), (1, 2): (1, 50.0)}
    party = {(r["race"], r["party"]): r["n"] for r in survey.party_by_race(spark, str(tmp_path)).collect()}
    assert party == {(r, p): int((r, p) in [(1, 1), (2, 2)]) for r in (1, 2, 3) for p in (1, 2, 4)}


def test_top_k_cuts_ties_and_orders_by_id(spark):
    df = spark.createDataFrame([(i, 10 - i // 2) for i in range(1, 20)] + [(1, 10)], "id int, v int")
    got = [(r["rank"], r["id"]) for r in R.top_k(df, "v", "id", k=3).collect()]
    assert got == [(1, 1), (2, 2), (3, 3)]


def test_top_n_per_column_first_column(spark):
    df = spark.createDataFrame([(1, 9, 1), (2, 8, 9), (3, None, 8)], "id long, a int, b int")
    got = {r["applicant_id"]: r["first_column"] for r in R.top_n_per_column(df.withColumnRenamed("id", "applicant_id"), ["a", "b"], "applicant_id", 1).collect()}
    assert got == {1: "a", 2: "b"}


def test_merge_batches_is_distinct_union_with_null_keys(spark):
    a = spark.createDataFrame([(1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (3, "y")], "k int, v string")
    assert sorted(tuple(r) for r in R.merge_batches(a, b).collect()) == [(1, None), (2, "x"), (3, "y")]


def test_quantiles_equal_sorted_values(spark):
    rng = np.random.default_rng(5)
    values = {"many": rng.normal(size=5000), "ties": rng.integers(0, 3, 999).astype(float), "one": np.array([7.0]), None: np.array([1.0, 2, 3, 10])}
    rows = [(g, float(x)) for g, xs in values.items() for x in xs] + [("ties", None), ("empty", None)]
    probs = {"least": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "most": 1.0}
    found = exact_quantiles(spark.createDataFrame(rows, "g string, x double"), "g", "x", probs).collect()
    assert {r.g for r in found} == values.keys()
    for r in found:
        assert r[1:] == pytest.approx(np.quantile(values[r.g], list(probs.values())))

"""Credit applicant models: scaling, ordered splits, exact nearest-neighbour risk prediction,
summaries, outlier trimming, least-squares fits and k-means clustering.
"""

from __future__ import annotations

from math import isnan

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import kmeans as KM
from quarry.operators import relational as R
from quarry.operators import regression as LM
from quarry.operators.neighbours import block_neighbours
from quarry.operators.positions import with_positions
from quarry.session import materialize, table

FEATURES = ["age", "job", "credit_amount", "duration"]
SCALED = [f"s_{c}" for c in FEATURES]
CATEGORIES = ["sex", "housing", "saving_accounts", "checking_account", "purpose"]


def applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "loan_applicants")


def scale_credit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four numeric features min-max scaled to 0-1 over all applicants."""
    a = applicants(spark, data_dir)
    return R.minmax_scale(a, FEATURES, upper=1.0).select("applicant_id", *SCALED, "risk")


def ordered_split(spark: SparkSession, data_dir: str, percent: int = 70) -> DataFrame:
    """The first ``percent`` of applicants in id order train, the rest test."""
    a = applicants(spark, data_dir).select("applicant_id")
    return R.ordered_split(a, "applicant_id", percent).select("applicant_id", "pos", "part")


def _positions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Scaled complete applicants numbered in id order, and their count."""
    scaled = scale_credit_features(spark, data_dir).na.drop(subset=SCALED)
    numbered = materialize(with_positions(scaled, ["applicant_id"], "pos"))
    return numbered, numbered.count()


def _neighbours(numbered: DataFrame, n: int, k: int, percents: list[int]) -> tuple[DataFrame, DataFrame]:
    """Exact voters of every test row of every split: training points within its k-th distance.

    All train shares run as one search, keyed by ``percent``.  Identical
    training points (same features and label) are collapsed into weights.
    """
    cuts = F.create_map(*[x for p in percents for x in (F.lit(p), F.lit(n * p // 100))])
    tagged = numbered.select("*", F.explode(F.array(*[F.lit(p) for p in percents])).alias("percent"))
    tagged = tagged.withColumn("_train", F.col("pos") <= cuts[F.col("percent")])
    train = tagged.where("_train").groupBy("percent", *SCALED, "risk").agg(F.count(F.lit(1)).alias("w"))
    test = tagged.where(~F.col("_train")).select("percent", "applicant_id", *SCALED, "risk")
    return block_neighbours(test, train, "applicant_id", SCALED, k, ["risk"], weight="w", groups=["percent"]), test


def _votes(cands: DataFrame, keys: list[str]) -> DataFrame:
    votes = cands.groupBy(*keys, "risk").agg(F.sum("w").alias("votes"))
    w = Window.partitionBy(*keys).orderBy(F.col("votes").desc(), F.col("risk").asc())
    return votes.withColumn("_r", F.row_number().over(w)).withColumn("voters", F.sum("votes").over(Window.partitionBy(*keys)))


def knn_classify(spark: SparkSession, data_dir: str, k: int = 5, percent: int = 70) -> DataFrame:
    """Risk of each test applicant by majority vote of its k nearest training applicants.

    Every training point tied with the k-th distance votes; a tied vote goes to
    the smallest label.
    """
    numbered, n = _positions(spark, data_dir)
    cands, test = _neighbours(numbered, n, k, [percent])
    best = _votes(cands, ["percent", "applicant_id"]).where("_r = 1").select(
        "applicant_id", F.col("risk").alias("predicted"), F.col("voters").cast("long")
    )
    actual = test.select("applicant_id", F.col("risk").alias("actual"))
    # Predictions are few bytes but as many as the test rows, so they aren't for a broadcast.
    return actual.join(best.hint("merge"), "applicant_id", "left").select("applicant_id", "predicted", "actual", "voters")


def credit_risk_scores(spark: SparkSession, data_dir: str, percent: int = 70, ridge: float = 0.01) -> DataFrame:
    """How likely each test applicant is a bad risk, by a logistic regression on the training applicants.

    It uses the scaled features and an indicator for every value of each category, a missing one included.  A value
    that no training row has adds nothing.  Without training rows the chance is null; if all have one label, it is certain.
    """
    numbered, n = _positions(spark, data_dir)
    # A leading sign tells missing values from any text.
    named = [F.coalesce(F.concat(F.lit("="), c), F.lit("-")).alias(f"_{c}") for c in CATEGORIES]
    kinds = applicants(spark, data_dir).select("applicant_id", *named)
    rows = materialize(numbered.join(kinds, "applicant_id").withColumn("label", (F.col("risk") == "bad").cast("double")))
    train, test = rows.where(F.col("pos") <= n * percent // 100), rows.where(F.col("pos") > n * percent // 100)
    bad = train.agg(F.avg("label")).first()[0]
    if bad in (None, 0.0, 1.0):
        return test.select("applicant_id", F.lit(bad).cast("double").alias("p_bad"), F.col("risk").alias("actual"))
    names = [f"_{c}" for c in CATEGORIES]
    steps = [
        StringIndexer(inputCols=names, outputCols=[f"{c}_index" for c in names], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_index" for c in names], outputCols=[f"{c}_is" for c in names], dropLast=False),
        VectorAssembler(inputCols=[*SCALED, *[f"{c}_is" for c in names]], outputCol="features"),
        LogisticRegression(regParam=ridge, standardization=False, tol=1e-12, maxIter=1000),
    ]
    scored = Pipeline(stages=steps).fit(train).transform(test)
    return scored.select("applicant_id", vector_to_array("probability")[1].alias("p_bad"), F.col("risk").alias("actual"))


def knn_error_rate(spark: SparkSession, data_dir: str, k: int = 5, percent: int = 70) -> DataFrame:
    """Share of test applicants whose predicted risk is wrong."""
    c = knn_classify(spark, data_dir, k, percent)
    return c.agg(
        F.lit(k).alias("k"),
        F.lit(percent).alias("percent"),
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(~F.col("predicted").eqNullSafe(F.col("actual"))).alias("wrong"),
    ).withColumn("error_rate", F.try_divide(F.col("wrong").cast("double"), F.col("test_rows").cast("double")))


def _grid_rates(spark: SparkSession, data_dir: str, ks: list[int], percents: list[int]) -> DataFrame:
    """Error rate for every ``k`` and share from one neighbour search at the largest ``k``."""
    numbered, n = _positions(spark, data_dir)
    cands, test = _neighbours(numbered, n, max(ks), percents)
    keys = ["percent", "applicant_id"]
    # One row for each distance and label, nearest first, with the votes up to that distance.
    votes = materialize(cands.groupBy(*keys, "dist", "risk").agg(F.sum("w").alias("w")))
    upto = Window.partitionBy(*keys).orderBy("dist").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = votes.withColumn("_upto", F.sum("w").over(upto)).withColumn("_before", F.col("_upto") - F.sum("w").over(Window.partitionBy(*keys, "dist")))
    # A distance is within the k-th one if fewer than k voters are nearer.
    voters = counted.select(*keys, "risk", "w", F.explode(F.filter(F.lit(ks), lambda k: k > F.col("_before"))).alias("k"))
    best = _votes(voters, [*keys, "k"]).where("_r = 1").select(*keys, "k", F.col("risk").alias("predicted"))
    grid = test.select(*keys, F.col("risk").alias("actual"), F.explode(F.array(*[F.lit(x) for x in ks])).alias("k"))
    joined = grid.join(best.hint("merge"), [*keys, "k"], "left")  # too many for a broadcast, if small when compressed
    return joined.groupBy("percent", "k").agg(
        F.try_divide(
            F.count_if(~F.col("predicted").eqNullSafe(F.col("actual"))).cast("double"), F.count(F.lit(1)).cast("double")
        ).alias("error_rate")
    )


def knn_grid(spark: SparkSession, data_dir: str, ks=tuple(range(1, 21)), percents=(60, 70, 80)) -> DataFrame:
    """Error rate for every ``k`` and train share, one column per share."""
    ks, percents = list(ks), list(percents)
    rates = _grid_rates(spark, data_dir, ks, percents)
    wide = rates.groupBy("k").pivot("percent", percents).agg(F.first("error_rate"))
    out = wide.select(F.col("k").cast("int"), *[F.col(str(p)).alias(f"err_{p}") for p in percents])
    ks_df = spark.createDataFrame([(k,) for k in ks], "k int")
    return ks_df.join(out, "k", "left")


def knn_band_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variance of grid error rates for k 1-5 against k 15-20, per train share."""
    grid = knn_grid(spark, data_dir)
    long = grid.unpivot(["k"], ["err_60", "err_70", "err_80"], "share", "error_rate").withColumn(
        "percent", F.regexp_extract("share", "(\\d+)", 1).cast("int")
    )
    out = R.band_variance(long, "error_rate", "k", {"low": (1, 5), "high": (15, 20)}, extra_keys=["percent"])
    return out.select("band", "percent", "rates", "variance")


def summarize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, quartiles, mean, maximum and missing count of each numeric feature."""
    return R.summarize(applicants(spark, data_dir), FEATURES)


def top_n_per_column(spark: SparkSession, data_dir: str, cols=("credit_amount", "duration", "age"), n: int = 5) -> DataFrame:
    """Applicants in the top ``n`` of any listed column, with the first column that picked them."""
    return R.top_n_per_column(applicants(spark, data_dir), list(cols), "applicant_id", n)


# ------------------------------------------------------------------ regressions


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    a = applicants(spark, data_dir)
    return a.select("applicant_id", F.col("duration").cast("double").alias("x"), F.col("credit_amount").cast("double").alias("y")).na.drop(
        subset=["x", "y"]
    )


ANCHOR = (60.0, 15000.0)


def fit_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of credit amount on duration, with R-squared and slope p-value."""
    return LM.fit_line(_points(spark, data_dir), "x", "y")


def fit_through_point(spark: SparkSession, data_dir: str, x0: float = ANCHOR[0], y0: float = ANCHOR[1]) -> DataFrame:
    """Least-squares line forced through the anchor ``(x0, y0)``."""
    return LM.fit_through_point(_points(spark, data_dir), "x", "y", x0, y0)


def fit_through_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line with no intercept."""
    return LM.fit_through_point(_points(spark, data_dir), "x", "y", 0.0, 0.0).drop("x0", "y0")


def fit_through_both(spark: SparkSession, data_dir: str, x0: float = ANCHOR[0], y0: float = ANCHOR[1]) -> DataFrame:
    """Rescale the response so the anchored line also meets the origin; report the factor."""
    return LM.fit_through_both(_points(spark, data_dir), "x", "y", x0, y0)


def fit_diagnostics(spark: SparkSession, data_dir: str, x0: float = ANCHOR[0], y0: float = ANCHOR[1]) -> DataFrame:
    """Slope, intercept, R-squared and slope p-value of the four fits side by side."""
    pts = materialize(_points(spark, data_dir))
    cols = ["slope", "intercept", "r2", "p_slope", "df"]
    line = LM.fit_line(pts, "x", "y").select(F.lit("line").alias("model"), *cols, F.lit(True).alias("centred"))
    point = LM.fit_through_point(pts, "x", "y", x0, y0).select(F.lit("through_point").alias("model"), *cols, F.lit(False).alias("centred"))
    origin = LM.fit_through_point(pts, "x", "y", 0.0, 0.0).select(F.lit("through_origin").alias("model"), *cols, F.lit(False).alias("centred"))
    both = LM.fit_through_both(pts, "x", "y", x0, y0).select(F.lit("through_both").alias("model"), *cols, F.lit(False).alias("centred"))
    return line.unionByName(point).unionByName(origin).unionByName(both)


def fitted_values(spark: SparkSession, data_dir: str, x0: float = ANCHOR[0], y0: float = ANCHOR[1]) -> DataFrame:
    """Each applicant point with its fitted value and residual on the three lines."""
    pts = materialize(_points(spark, data_dir))
    models = {
        "line": LM.fit_line(pts, "x", "y").first(),
        "through_point": LM.fit_through_point(pts, "x", "y", x0, y0).first(),
        "through_origin": LM.fit_through_point(pts, "x", "y", 0.0, 0.0).first(),
    }
    coef = F.create_map(
        *[x for name, m in models.items() for x in (F.lit(name), F.struct(F.lit(m["intercept"]).cast("double").alias("a"), F.lit(m["slope"]).cast("double").alias("b")))]
    )
    out = pts.select("applicant_id", "x", "y", F.explode(F.array(*[F.lit(n) for n in models])).alias("model"))
    out = out.withColumn("_c", coef[F.col("model")])
    fitted = F.col("_c.a") + F.col("_c.b") * F.col("x")
    return out.select("applicant_id", "model", "x", "y", fitted.alias("fitted"), (F.col("y") - fitted).alias("residual"))


# ---------------------------------------------------------------------- k-means

CLUSTER_FEATURES = ["age", "credit_amount", "duration"]


def _assigned(spark: SparkSession, data_dir: str, k: int, seed: int) -> DataFrame:
    a = applicants(spark, data_dir).select("applicant_id", *[F.col(c).cast("double").alias(c) for c in CLUSTER_FEATURES]).na.drop()
    a = materialize(a)
    centres = KM.kmeans(a, CLUSTER_FEATURES, k, seed=seed)
    return a.withColumn("cluster", KM.assign_expr(centres, CLUSTER_FEATURES).cast("int"))


def kmeans_assign(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """The k-means cluster of every applicant on age, credit amount and duration."""
    return _assigned(spark, data_dir, k, seed).select("applicant_id", "cluster")


def cluster_summary(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Centres, sizes and sums of squares of the applicant clustering."""
    return KM.cluster_summary(_assigned(spark, data_dir, k, seed), CLUSTER_FEATURES)


def cluster_vs_label(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 7) -> DataFrame:
    """Cluster applicants on the numeric features without the label, then tabulate housing by cluster."""
    a = applicants(spark, data_dir).select("applicant_id", "housing", *[F.col(c).cast("double").alias(c) for c in FEATURES]).na.drop(
        subset=FEATURES
    )
    a = materialize(a)
    centres = KM.kmeans(a, FEATURES, k, seed=seed)
    assigned = a.withColumn("cluster", KM.assign_expr(centres, FEATURES).cast("int"))
    return R.crosstab(assigned, "housing", "cluster").select("housing", "cluster", "n")


def trimmed_elbow(
    spark: SparkSession, data_dir: str, cols=("credit_amount", "duration", "age"), n: int = 5, ks=tuple(range(2, 21)), trials: int = 100, seed: int = 7
) -> DataFrame:
    """Drop the top ``n`` applicants of each listed column, then the elbow curve on all numeric columns."""
    a = applicants(spark, data_dir)
    trim = R.top_n_per_column(a, list(cols), "applicant_id", n)
    kept = R.rows_without_ids(a, trim, "applicant_id")
    curve = KM.elbow(kept, FEATURES, ks=ks, trials=trials, seed=seed)
    rows = [(int(r.k), None if isnan(r.mean_tot_withinss) else float(r.mean_tot_withinss), int(r.trials)) for r in curve.itertuples()]
    return spark.createDataFrame(rows, "k int, mean_tot_withinss double, trials long")



# ------------------------------------------------------------------ reference SQL
# DuckDB statements of what the jobs above return, over views named like the tables.

SCALE_CREDIT_FEATURES_SQL = """
SELECT applicant_id,
       (age - min(age) OVER ()) * 1.0 / nullif(max(age) OVER () - min(age) OVER (), 0) AS s_age,
       (job - min(job) OVER ()) * 1.0 / nullif(max(job) OVER () - min(job) OVER (), 0) AS s_job,
       (credit_amount - min(credit_amount) OVER ()) * 1.0
         / nullif(max(credit_amount) OVER () - min(credit_amount) OVER (), 0) AS s_credit_amount,
       (duration - min(duration) OVER ()) * 1.0 / nullif(max(duration) OVER () - min(duration) OVER (), 0) AS s_duration,
       risk
FROM loan_applicants
"""

ORDERED_SPLIT_SQL = """
SELECT applicant_id, row_number() OVER (ORDER BY applicant_id) AS pos,
       CASE WHEN row_number() OVER (ORDER BY applicant_id) <= (count(*) OVER ()) * 70 // 100 THEN 'train' ELSE 'test' END AS part
FROM loan_applicants
"""

SUMMARIZE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, "
    f"quantile_cont({c}, 0.5) AS median, avg({c}) AS mean, quantile_cont({c}, 0.75) AS q3, "
    f"CAST(max({c}) AS DOUBLE) AS max, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM loan_applicants"
    for c in FEATURES
)

TOP_N_PER_COLUMN_SQL = """
WITH r AS (
  SELECT applicant_id, 'credit_amount' AS first_column, 0 AS o FROM loan_applicants WHERE credit_amount IS NOT NULL
    QUALIFY row_number() OVER (ORDER BY credit_amount DESC, applicant_id) <= 5
  UNION ALL
  SELECT applicant_id, 'duration', 1 FROM loan_applicants WHERE duration IS NOT NULL
    QUALIFY row_number() OVER (ORDER BY duration DESC, applicant_id) <= 5
  UNION ALL
  SELECT applicant_id, 'age', 2 FROM loan_applicants WHERE age IS NOT NULL
    QUALIFY row_number() OVER (ORDER BY age DESC, applicant_id) <= 5)
SELECT applicant_id, arg_min(first_column, o) AS first_column FROM r GROUP BY applicant_id
"""

KNN_CLASSIFY_SQL = f"""
WITH s AS ({SCALE_CREDIT_FEATURES_SQL}),
c AS (SELECT * FROM s WHERE s_age IS NOT NULL AND s_job IS NOT NULL AND s_credit_amount IS NOT NULL AND s_duration IS NOT NULL),
sp AS (SELECT *, row_number() OVER (ORDER BY applicant_id) AS pos, count(*) OVER () AS n FROM c),
tr AS (SELECT * FROM sp WHERE pos <= n * 70 // 100),
te AS (SELECT * FROM sp WHERE pos > n * 70 // 100),
d AS (SELECT te.applicant_id, tr.risk,
             sqrt((te.s_age - tr.s_age) * (te.s_age - tr.s_age) + (te.s_job - tr.s_job) * (te.s_job - tr.s_job)
                  + (te.s_credit_amount - tr.s_credit_amount) * (te.s_credit_amount - tr.s_credit_amount)
                  + (te.s_duration - tr.s_duration) * (te.s_duration - tr.s_duration)) AS dist
      FROM te, tr),
k AS (SELECT applicant_id, max(dist) AS kth FROM (
        SELECT applicant_id, dist FROM d QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY dist) <= 5)
      GROUP BY applicant_id),
v AS (SELECT d.applicant_id, d.risk, count(*) AS votes FROM d JOIN k USING (applicant_id) WHERE d.dist <= k.kth
      GROUP BY d.applicant_id, d.risk),
b AS (SELECT applicant_id, risk AS predicted, sum(votes) OVER (PARTITION BY applicant_id) AS voters FROM v
      QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY votes DESC, risk) = 1)
SELECT te.applicant_id, b.predicted, te.risk AS actual, b.voters FROM te LEFT JOIN b USING (applicant_id)
"""

KNN_ERROR_RATE_SQL = f"""
SELECT 5 AS k, 70 AS percent, count(*) AS test_rows, count(*) FILTER (WHERE predicted IS DISTINCT FROM actual) AS wrong,
       count(*) FILTER (WHERE predicted IS DISTINCT FROM actual) * 1.0 / nullif(count(*), 0) AS error_rate
FROM ({KNN_CLASSIFY_SQL})
"""

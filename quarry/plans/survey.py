"""Survey analysis: crosstabs, shares within groups and conditional rates over answer codes.

Codes 8/9 (98/99 for wider questions) are "don't know" and "refused".  Labels
are attached by code, never by position, so an absent or extra code cannot
shift them.
"""

from __future__ import annotations

from math import isnan

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import relational as R
from quarry.operators.association import pairwise_associations
from quarry.session import table

# Employer types (question emptype1), by answer code.
EMPLOYER_LABELS = {
    1: "large corporation",
    2: "medium size company",
    3: "small business",
    4: "government",
    5: "school",
    6: "NPO",
    7: "Other",
    8: "Self employed",
    98: "Don't know",
    99: "Refused",
}

# Household income bands (question inc), by answer code.
INCOME_LABELS = {
    1: "Less than $10,000",
    2: "10 to under $20,000",
    3: "20 to under $30,000",
    4: "30 to under $40,000",
    5: "40 to under $50,000",
    6: "50 to under $75,000",
    7: "75 to under $100,000",
    8: "100 to under $150,000",
    9: "$150,000 or more",
    98: "Don't know",
    99: "Refused",
}

YES_NO = ["eminuse", "intmob", "home4nw", "smart1", "cable1"]

# Every question with the code from which on an answer is "don't know" or "refused".
NO_ANSWER_FROM = {"party": 8, "race": 8, "q1": 8, "emptype1": 98, "sex": 8, "inc": 98, "marital": 8} | dict.fromkeys(YES_NO, 8)


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "survey_responses")


def party_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party-by-race counts with zero cells, shares within race and the plurality party."""
    counts = R.crosstab(responses(spark, data_dir), "race", "party", whole_columns=True)
    w = Window.partitionBy("race")
    return counts.select(
        "race",
        "party",
        "n",
        F.bround(F.try_divide(F.col("n") * 100.0, F.sum("n").over(w)), 1).alias("share"),
        ((F.col("n") == F.max("n").over(w)) & (F.max("n").over(w) > 0)).alias("is_plurality"),
    )


def employer_type_shares(spark: SparkSession, data_dir: str, q1_code: int = 1) -> DataFrame:
    """Employer types of respondents who rated their community ``q1_code``, with captions.

    Missing answers form their own group and stay in the denominator.
    """
    sub = responses(spark, data_dir).where(F.col("q1") == q1_code)
    counts = R.count_by(sub, ["emptype1"])
    pct = R.share_of_total(counts, "n", digits=0).withColumn("pct", F.col("pct").cast("int"))
    labelled = R.label_codes(pct, "emptype1", EMPLOYER_LABELS, default="Missing")
    return labelled.select(
        "emptype1", "n", "pct", "label", F.concat_ws(" ", "label", F.concat(F.col("pct").cast("string"), F.lit("%"))).alias("caption")
    )


def internet_use_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Internet-use answers within each sex, missing values as their own groups."""
    counts = R.count_by(responses(spark, data_dir), ["sex", "eminuse"])
    return R.share_of_total(counts, "n", within=["sex"], digits=1).select("sex", "eminuse", "n", "pct")


def income_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income bands within each sex, zero cells included, with band labels."""
    counts = R.crosstab(responses(spark, data_dir), "sex", "inc")
    out = R.share_of_total(counts, "n", within=["sex"], digits=1)
    return R.label_codes(out, "inc", INCOME_LABELS).select("sex", "inc", "n", "pct", "label")


def employer_rate_by_race(spark: SparkSession, data_dir: str, code: int = 1) -> DataFrame:
    """Percent of each race group whose employer type is ``code``; groups without a match dropped."""
    out = R.conditional_rate(responses(spark, data_dir), "race", F.col("emptype1") == code, keep_zero=False)
    return out.select("race", "matches", "total", "percent")


def divorce_rate_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent divorced (marital code 3) in each race group, zero where none."""
    out = R.conditional_rate(responses(spark, data_dir), "race", F.col("marital") == 3, keep_zero=True, hits="divorced")
    return out.select("race", "divorced", "total", "percent")


def clean_yes_no_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents whose five technology answers are all present and real (below 8)."""
    return R.keep_valid_codes(responses(spark, data_dir).select("respid", *YES_NO), YES_NO, below=8)


def yes_no_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each yes/no answer before and after cleaning."""
    raw = R.value_counts(responses(spark, data_dir), YES_NO).withColumn("stage", F.lit("raw"))
    clean = R.value_counts(clean_yes_no_answers(spark, data_dir), YES_NO).withColumn("stage", F.lit("clean"))
    return raw.unionByName(clean).select("stage", "question", F.col("answer").cast("int"), "n")


def answer_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pairs of questions have answers that go together beyond chance, and how strongly."""
    answered = [F.when(F.col(c) < limit, F.col(c)).alias(c) for c, limit in NO_ANSWER_FROM.items()]
    return pairwise_associations(responses(spark, data_dir).select(*answered), list(NO_ANSWER_FROM))


def _yes_no_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_yes_no_answers(spark, data_dir).select(*[F.col(c).cast("double").alias(c) for c in YES_NO])


def segment_respondents(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 11) -> DataFrame:
    """Five segments of cleaned respondents by k-means on their yes/no answers, with profiles.

    At most 32 distinct answer vectors exist, so the points collapse to weighted
    distinct vectors before clustering.
    """
    from quarry.operators import kmeans as KM

    pts = _yes_no_points(spark, data_dir)
    centres = KM.kmeans(pts, YES_NO, k, seed=seed)
    assigned = pts.withColumn("cluster", KM.assign_expr(centres, YES_NO).cast("int"))
    summary = KM.cluster_summary(assigned, YES_NO)
    return summary.select("cluster", "size", *[f"c_{c}" for c in YES_NO], "withinss")


def survey_elbow_curve(spark: SparkSession, data_dir: str, ks=tuple(range(2, 21)), trials: int = 100, seed: int = 11) -> DataFrame:
    """Mean total within-cluster sum of squares per k over repeated random starts.

    A k above the number of distinct answer vectors has no valid start: its mean is null and its trials are 0.
    """
    from quarry.operators import kmeans as KM

    curve = KM.elbow(_yes_no_points(spark, data_dir), YES_NO, ks=ks, trials=trials, seed=seed)
    rows = [(int(r.k), None if isnan(r.mean_tot_withinss) else float(r.mean_tot_withinss), int(r.trials)) for r in curve.itertuples()]
    return spark.createDataFrame(rows, "k int, mean_tot_withinss double, trials long")


# ------------------------------------------------------------------ reference SQL
# DuckDB statements of what the jobs above return, over views named like the tables.

PARTY_BY_RACE_SQL = """
WITH c AS (SELECT race, party, count(*) AS n FROM survey_responses
           WHERE race IS NOT NULL AND party IS NOT NULL GROUP BY race, party),
     g AS (SELECT r.race, p.party, coalesce(c.n, 0) AS n
           FROM (SELECT DISTINCT race FROM survey_responses WHERE race IS NOT NULL) r
           CROSS JOIN (SELECT DISTINCT party FROM survey_responses WHERE party IS NOT NULL) p
           LEFT JOIN c ON c.race = r.race AND c.party = p.party)
SELECT race, party, n, round_even(n * 100.0 / nullif(sum(n) OVER (PARTITION BY race), 0), 1) AS share,
       n = max(n) OVER (PARTITION BY race) AND max(n) OVER (PARTITION BY race) > 0 AS is_plurality
FROM g
"""

_EMPLOYER_CASE = "CASE emptype1 " + " ".join(
    "WHEN {} THEN '{}'".format(k, v.replace("'", "''")) for k, v in EMPLOYER_LABELS.items()
) + " ELSE 'Missing' END"

EMPLOYER_TYPE_SHARES_SQL = f"""
WITH c AS (SELECT emptype1, count(*) AS n FROM survey_responses WHERE q1 = 1 GROUP BY emptype1),
     p AS (SELECT emptype1, n, CAST(round_even(n * 100.0 / sum(n) OVER (), 0) AS INTEGER) AS pct FROM c)
SELECT emptype1, n, pct, {_EMPLOYER_CASE} AS label, {_EMPLOYER_CASE} || ' ' || pct || '%' AS caption FROM p
"""

INTERNET_USE_BY_SEX_SQL = """
SELECT sex, eminuse, count(*) AS n,
       round_even(count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY sex), 1) AS pct
FROM survey_responses GROUP BY sex, eminuse
"""

_INCOME_CASE = "CASE inc " + " ".join(
    "WHEN {} THEN '{}'".format(k, v.replace("'", "''")) for k, v in INCOME_LABELS.items()
) + " END"

INCOME_BY_SEX_SQL = f"""
WITH c AS (SELECT sex, inc, count(*) AS n FROM survey_responses
           WHERE sex IS NOT NULL AND inc IS NOT NULL GROUP BY sex, inc),
     g AS (SELECT s.sex, i.inc, coalesce(c.n, 0) AS n
           FROM (SELECT DISTINCT sex FROM c) s CROSS JOIN (SELECT DISTINCT inc FROM c) i
           LEFT JOIN c ON c.sex = s.sex AND c.inc = i.inc)
SELECT sex, inc, n, round_even(n * 100.0 / sum(n) OVER (PARTITION BY sex), 1) AS pct, {_INCOME_CASE} AS label FROM g
"""

EMPLOYER_RATE_BY_RACE_SQL = """
SELECT race, count(*) FILTER (WHERE emptype1 = 1) AS matches, count(*) AS total,
       100.0 * count(*) FILTER (WHERE emptype1 = 1) / count(*) AS percent
FROM survey_responses GROUP BY race HAVING count(*) FILTER (WHERE emptype1 = 1) > 0
"""

DIVORCE_RATE_BY_RACE_SQL = """
SELECT race, count(*) FILTER (WHERE marital = 3) AS divorced, count(*) AS total,
       100.0 * count(*) FILTER (WHERE marital = 3) / count(*) AS percent
FROM survey_responses GROUP BY race
"""

CLEAN_YES_NO_ANSWERS_SQL = """
SELECT respid, eminuse, intmob, home4nw, smart1, cable1 FROM survey_responses
WHERE eminuse < 8 AND intmob < 8 AND home4nw < 8 AND smart1 < 8 AND cable1 < 8
"""

YES_NO_VALUE_COUNTS_SQL = """
WITH raw AS (UNPIVOT (SELECT eminuse, intmob, home4nw, smart1, cable1 FROM survey_responses)
             ON eminuse, intmob, home4nw, smart1, cable1 INTO NAME question VALUE answer),
     clean AS (UNPIVOT (SELECT eminuse, intmob, home4nw, smart1, cable1 FROM survey_responses
                        WHERE eminuse < 8 AND intmob < 8 AND home4nw < 8 AND smart1 < 8 AND cable1 < 8)
               ON eminuse, intmob, home4nw, smart1, cable1 INTO NAME question VALUE answer)
SELECT 'raw' AS stage, question, answer, count(*) AS n FROM raw WHERE answer IS NOT NULL GROUP BY question, answer
UNION ALL
SELECT 'clean', question, answer, count(*) FROM clean WHERE answer IS NOT NULL GROUP BY question, answer
"""

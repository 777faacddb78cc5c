"""Association between categorical columns: Pearson's chi-squared test for every pair of columns at once."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSOCIATION_SCHEMA = "item1 string, item2 string, n long, df long, chi2 double, p_value double, cramers_v double"


def chi_squared_tail(x: float, df: int) -> float:
    """The chance that a chi-squared variable with ``df`` degrees of freedom is at least ``x``.

    For whole ``df`` it is a finite sum of terms ``h^s exp(-h) / gamma(s + 1)`` with ``h = x/2``: ``s`` runs over 0, 1, 2, ... below ``df/2``,
    or over 1/2, 3/2, ... with the normal distribution's two tails added.
    """
    if x <= 0:
        return 1.0
    half, odd = x / 2, df % 2
    terms = (math.exp(s * math.log(half) - half - math.lgamma(s + 1)) for s in (i + odd / 2 for i in range(df // 2)))
    return min(1.0, math.fsum(terms) + (math.erfc(math.sqrt(half)) if odd else 0.0))


def pairwise_associations(answers: DataFrame, items: list[str]) -> DataFrame:
    """``item1, item2, n, df, chi2, p_value, cramers_v`` for every pair of ``items``, in their order.

    Each pair is tested over the rows where neither is null.  All tables of counts come from one pass over the rows;
    only one row for each pair reaches the driver.
    """
    given = F.filter(F.array(*[F.struct(F.lit(i).alias("item"), F.col(c).cast("long").alias("code")) for i, c in enumerate(items)]), lambda x: x["code"].isNotNull())
    first = answers.select(given.alias("given")).select("given", F.explode("given").alias("a"))
    pairs = first.select("a", F.explode("given").alias("b")).where("a.item < b.item")
    cells = pairs.groupBy(F.col("a.item").alias("i"), F.col("b.item").alias("j"), F.col("a.code").alias("a"), F.col("b.code").alias("b")).agg(F.count("*").alias("o"))
    levels = cells.groupBy("i", "j").agg(F.sum("o").alias("n"), F.count_distinct("a").alias("r"), F.count_distinct("b").alias("c"), F.count("*").alias("filled"))
    total = lambda code: cells.groupBy("i", "j", code).agg(F.sum("o").alias(f"{code}_total"))
    cells = cells.join(levels, ["i", "j"]).join(total("a"), ["i", "j", "a"]).join(total("b"), ["i", "j", "b"])
    cells = cells.withColumn("e", F.col("a_total") * F.col("b_total").cast("double") / F.col("n"))
    # An empty cell adds what it was expected to hold; together that is what the others weren't.
    empty = F.when(F.col("filled") < F.col("r") * F.col("c"), F.col("n") - F.sum("e")).otherwise(0.0)
    tested = cells.groupBy("i", "j", "n", "r", "c", "filled").agg((F.sum(F.pow(F.col("o") - F.col("e"), 2) / F.col("e")) + empty).alias("chi2"))
    found = {(x["i"], x["j"]): x for x in tested.collect()}
    rows = []
    for i, j in itertools.combinations(range(len(items)), 2):
        x = found.get((i, j))
        if x is None or min(x["r"], x["c"]) < 2:
            rows.append((items[i], items[j], x["n"] if x else 0, 0, None, None, None))
            continue
        df = (x["r"] - 1) * (x["c"] - 1)
        v = math.sqrt(x["chi2"] / (x["n"] * (min(x["r"], x["c"]) - 1)))
        rows.append((items[i], items[j], x["n"], df, x["chi2"], chi_squared_tail(x["chi2"], df), v))
    return answers.sparkSession.createDataFrame(rows, ASSOCIATION_SCHEMA)

"""Bounded-memory summaries: frequent items and distinct counts.

Frequent items use Misra-Gries summaries (mergeable; Agarwal et al., 2012).
Each task folds its Arrow batches into at most ``k`` counters, the partial
summaries are summed per item by one small shuffle, and the merged summary is
pruned once more.  Every counter underestimates its item by at most
``N / (k + 1)`` and never overestimates it.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize, ship_package


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest value and drop non-positives."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summaries(k: int, item: str):
    def run(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            col = pdf[item].dropna()
            total += len(col)
            batch = col.value_counts()
            summary = _prune(summary.add(batch, fill_value=0).astype("int64"), k)
        out = pd.DataFrame({"item": summary.index.astype(str), "c": summary.values.astype("int64"), "total": 0})
        yield pd.concat([out, pd.DataFrame({"item": [None], "c": [0], "total": [total]})], ignore_index=True)

    return run


def frequent_items(items: DataFrame, item: str, support: float, error: float) -> DataFrame:
    """Items whose count may reach ``support * N``: ``item, n_est``.

    Every item with ``n >= support*N`` is reported, none with
    ``n < (support - error) * N``, and ``n - error*N <= n_est <= n``.
    """
    ship_package(items.sparkSession)
    k = int(math.ceil(1.0 / error))
    parts = items.select(item).mapInPandas(_summaries(k, item), "item string, c long, total long")
    merged = materialize(parts.groupBy("item").agg(F.sum("c").alias("c"), F.sum("total").alias("total")))
    stats = merged.agg(
        F.sum("total").alias("N"),
        F.count_if(F.col("item").isNotNull()).alias("m"),
    ).first()
    N = int(stats["N"] or 0)
    counters = merged.where(F.col("item").isNotNull())
    cut = 0
    if stats["m"] > k:
        cut = counters.orderBy(F.col("c").desc()).offset(k).limit(1).first()["c"]
    threshold = (support - error) * N
    return (
        counters.select(F.col("item"), (F.col("c") - F.lit(cut)).alias("n_est"))
        .where((F.col("n_est") > 0) & (F.col("n_est") >= F.lit(threshold)))
    )


def distinct_estimate(col: str, max_relative_error: float):
    """HyperLogLog distinct count whose 3-sigma error stays well within ``max_relative_error``.

    Small groups are counted exactly, so a few colliding hashes can't exceed the error there.
    """
    registers = math.ceil(2 * math.log2(2 * 3 * 1.04 / max_relative_error))
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, min(21, registers)))

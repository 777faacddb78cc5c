"""Exact interpolated quantiles per group.

Values are first reduced to ``(group, value, count)`` with partial aggregation.  Each group's distinct values
are cut into ranges at approximate quantiles, and the ranges are counted.  Only those that hold a wanted order
statistic are sorted, each by itself, so no task sees all distinct values of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Ranges that the distinct values of a group are cut into.
RANGES = 200


def exact_quantiles(long: DataFrame, group: str, value: str, probs: dict[str, float]) -> DataFrame:
    """``group, <name>...``: for sorted values ``x_1..x_n`` the p-quantile is ``x`` at
    position ``1 + (n - 1) p``, interpolated linearly (1, 2, 3, 10 give 1.75, 2.5, 4.75).

    Groups are few, like the columns of a table: a small row for each is broadcast."""
    counts = long.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("g"), F.col(value).alias("x")).agg(F.count("*").alias("c"))
    cuts = counts.groupBy(F.col("g").alias("of")).agg(F.percentile_approx("x", [i / RANGES for i in range(1, RANGES)], 10 * RANGES).alias("cuts"))
    ranged = counts.join(F.broadcast(cuts), F.col("g").eqNullSafe(F.col("of"))).select(
        "g", "x", "c", F.size(F.filter("cuts", lambda cut: cut < F.col("x"))).alias("range")
    )
    # One row for each range of each group.
    by_group = Window.partitionBy("g")
    sizes = ranged.groupBy("g", "range").agg(F.sum("c").alias("size")).withColumns(
        {"before": F.sum("size").over(by_group.orderBy("range")) - F.col("size"), "n": F.sum("size").over(by_group)}
    )
    place = {name: F.lit(1.0) + (F.col("n") - 1) * F.lit(float(p)) for name, p in probs.items()}
    wanted = F.array_distinct(F.flatten(F.array(*[F.array(F.floor(p), F.ceil(p)) for p in place.values()])))
    inside = lambda k, before, size: (k > before) & (k <= before + size)
    held = sizes.withColumn("wanted", F.filter(wanted, lambda k: inside(k, F.col("before"), F.col("size")))).where(F.size("wanted") > 0)
    found = (
        ranged.withColumnRenamed("g", "of").withColumnRenamed("range", "at")
        .join(F.broadcast(held), F.col("of").eqNullSafe(F.col("g")) & (F.col("at") == F.col("range")))
        .withColumn("up_to", F.col("before") + F.sum("c").over(Window.partitionBy("g", "range").orderBy("x")))
        .select("g", "n", "x", F.explode(F.filter("wanted", lambda k: inside(k, F.col("up_to") - F.col("c"), F.col("c")))).alias("k"))
    )
    at = lambda k: F.max(F.when(F.col("k") == k, F.col("x"))).cast("double")
    ends = found.groupBy("g", "n").agg(
        *[f(p).alias(f"{name}_{end}") for name, p in place.items() for end, f in (("low", lambda p: at(F.floor(p))), ("high", lambda p: at(F.ceil(p))))]
    )
    between = lambda name, p: F.col(f"{name}_low") + (p - F.floor(p)) * (F.col(f"{name}_high") - F.col(f"{name}_low"))
    return ends.select(F.col("g").alias(group), *[between(name, p).alias(name) for name, p in place.items()])

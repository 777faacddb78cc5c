"""Influence of the nodes of a large directed graph (PageRank), to a stated accuracy.

A node's influence is the sum of what reaches it over paths of every length.  Each pass moves one more length
through the links: a join with them and a sum by target.  Nothing but a few totals reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize


def influence(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``id, followers, following, influence`` for every node; each within ``tolerance`` of the exact value, relatively.

    ``nodes`` has distinct ``id``, ``links`` distinct ``source, target`` between different nodes.  What a node without
    links would pass on is shared out among all nodes, so influence sums to 1.

    Passes end when a bound on all that is still to come is small enough.  If every node's share in one pass is
    between ``low`` and ``high`` times that in the pass before, all later passes keep to these factors too, and their
    sum lies between two geometric series.  Their middle is added; half their distance bounds the error.  Where the
    factors don't settle, as in a graph that alternates, the total still on its way gives the bound.
    """
    links = materialize(links)
    following = links.groupBy(F.col("source").alias("id")).agg(F.count("*").alias("following"))
    followers = links.groupBy(F.col("target").alias("id")).agg(F.count("*").alias("followers"))
    known = materialize(nodes.join(following, "id", "left").join(followers, "id", "left").na.fill(0, ["following", "followers"]))
    n = known.count()
    if not n:
        return known.select("id", "followers", "following", F.lit(0.0).alias("influence"))
    base = (1 - damping) / n
    state = known.withColumns({"sum": F.lit(0.0), "last": F.lit(0.0), "share": F.lit(base)})
    idle = base * known.where("following = 0").count()
    while True:
        passed = state.where("following > 0").select(F.col("id").alias("source"), (F.col("share") / F.col("following")).alias("part"))
        gained = links.join(passed, "source").groupBy(F.col("target").alias("id")).agg(F.sum("part").alias("gain"))
        state = materialize(
            state.join(gained, "id", "left").select(
                "id", "followers", "following",
                (F.col("sum") + F.col("share")).alias("sum"),
                F.col("share").alias("last"),
                (damping * (F.coalesce("gain", F.lit(0.0)) + F.lit(idle / n))).alias("share"),
            )
        )
        factor = F.when(F.col("last") > 0, F.col("share") / F.col("last")).when(F.col("share") > 0, float("inf"))
        at = state.agg(
            F.coalesce(F.min(factor), F.lit(0.0)).alias("low"),
            F.coalesce(F.max(factor), F.lit(0.0)).alias("high"),
            F.max(F.col("share") / F.col("sum")).alias("weight"),
            F.sum("share").alias("moving"),
            F.coalesce(F.sum(F.when(F.col("following") == 0, F.col("share"))), F.lit(0.0)).alias("idle"),
        ).first()
        idle = at["idle"]
        if at["high"] < 1:
            least, most = 1 / (1 - at["low"]), 1 / (1 - at["high"])
            if (most - least) / 2 * at["weight"] <= tolerance:
                rest = (least + most) / 2
                break
        if at["moving"] / (1 - damping) <= tolerance * base:
            rest = 1.0
            break
    return state.select("id", "followers", "following", (F.col("sum") + F.col("share") * rest).alias("influence"))

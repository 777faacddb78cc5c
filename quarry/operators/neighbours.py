"""Exact nearest-neighbour search by a multi-level grid equi-join.

Points are bucketed into cubic cells of side ``h``.  A query looks at its own
cell and the adjacent ones (``3^d`` cells); any reference point within
distance ``h`` of the query lies among them.  If a query's ``k``-th nearest
candidate is within ``h`` the answer is exact, ties included, and the query is
done; otherwise it is retried at the next level with cells twice as large.  At
the last level the cells cover the whole extent, so every query resolves.

Each level is an equi-join on the cell key, so the work per query depends on
the local density of reference points, not on the size of the reference
table, and no cartesian product is planned.  Identical reference points are
collapsed into one weighted point first, so a hot spot of duplicates costs one
candidate, not thousands.

Cells of one size suit points that are spread evenly.  For others
``block_neighbours`` cuts the space into blocks that hold about as many
reference points each.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize, ship_package

#: At most this many reference points are drawn to place the cuts between blocks.
SAMPLE = 1 << 17


def _cell(coords: list[str], h: float):
    return F.struct(*[F.floor(F.col(c) / F.lit(h)).cast("long").alias(f"c{i}") for i, c in enumerate(coords)])


def _neighbour_cells(coords: list[str], h: float):
    d = len(coords)
    offsets = list(itertools.product((-1, 0, 1), repeat=d))
    base = [F.floor(F.col(c) / F.lit(h)).cast("long") for c in coords]
    cells = [F.struct(*[(base[i] + F.lit(o[i])).alias(f"c{i}") for i in range(d)]) for o in offsets]
    return F.explode(F.array(*cells))


def grid_neighbours(
    queries: DataFrame,
    refs: DataFrame,
    qid: str,
    coords: list[str],
    k: int,
    payload: list[str],
    start_cell: float,
    extent: float,
    weight: str | None = None,
    slack: float = 0.0,
    groups: list[str] = (),
) -> DataFrame:
    """All reference points within the ``k``-th smallest distance of each query.

    ``queries`` has ``qid`` and ``coords``; ``refs`` has ``coords``,
    ``payload`` and optionally an integer ``weight`` (copies of the point).
    Returns ``qid, *payload, dist, w``: every reference point whose distance is
    at most the query's ``k``-th smallest distance counted with weights (all of
    them when fewer than ``k`` exist).  ``slack`` widens the cut relatively,
    for callers that re-rank candidates by another, monotone distance.
    ``groups`` are columns of both sides that must also match: several
    independent searches (say, one per train/test split) run as one.
    """
    w_col = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    rq = [f"_r{i}" for i in range(len(coords))]
    groups = list(groups)
    keys = groups + [qid]
    r = refs.select(*groups, *[F.col(c).cast("double").alias(rq[i]) for i, c in enumerate(coords)], *payload, w_col.alias("w"))
    q = queries.select(*keys, *[F.col(c).cast("double").alias(c) for c in coords])
    pending = materialize(q)
    sc = queries.sparkSession.sparkContext
    parts = max(sc.defaultParallelism, int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))
    results = []
    h = start_cell
    levels = max(1, int(math.ceil(math.log2(max(extent / start_cell, 1.0)))) + 1)
    for level in range(levels):
        last = level == levels - 1
        qx = pending.select(*keys, *coords, _neighbour_cells(coords, h).alias("cell"))
        # Hash-partitioning the reference side by the join key, into a fixed number of
        # partitions that adaptive execution will not merge, spreads the candidate work
        # over all cores even when Spark broadcasts the query side.
        rx = r.withColumn("cell", _cell(rq, h)).repartition(parts, "cell", *groups)
        cand = qx.join(rx, ["cell", *groups]).drop("cell")
        d2 = sum((F.col(c) - F.col(rq[i])) * (F.col(c) - F.col(rq[i])) for i, c in enumerate(coords))
        cand = cand.select(*keys, *payload, F.sqrt(d2).alias("dist"), "w")
        # Every point within the k-th weighted distance has rank <= k (weights are >= 1),
        # so a rank filter keeps the answer; Spark applies it per partition before the
        # shuffle, which then carries at most k rows (plus ties) per query and partition.
        # With a slack, near ties beyond rank k are kept too, so no rank filter then.
        if slack == 0.0:
            cand = cand.withColumn("_rk", F.rank().over(Window.partitionBy(*keys).orderBy("dist"))).where(F.col("_rk") <= k)
        wq = Window.partitionBy(*keys).orderBy("dist").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        whole = Window.partitionBy(*keys)
        ranked = cand.withColumn("_cum", F.sum("w").over(wq)).withColumn("_tot", F.sum("w").over(whole))
        kth = F.min(F.when(F.col("_cum") >= k, F.col("dist"))).over(whole)
        ranked = ranked.withColumn("_kth", F.coalesce(kth, F.max("dist").over(whole)))
        ok = (F.col("_tot") >= k) & (F.col("_kth") * F.lit(1.0 + slack) <= F.lit(h))
        if last:
            ok = F.lit(True)
        # Only the answers of resolved queries are kept; the others are searched again.
        done = materialize(
            ranked.where(ok & (F.col("dist") <= F.col("_kth") * F.lit(1.0 + slack))).select(*keys, *payload, "dist", "w")
        )
        results.append(done)
        if last:
            break
        pending = materialize(pending.join(done.select(*keys).distinct(), keys, "left_anti"))
        if pending.isEmpty():
            break
        h *= 2.0
    out = results[0]
    for extra in results[1:]:
        out = out.unionByName(extra)
    return out


class Blocks:
    """A binary tree of cuts that deals points into blocks of about equal numbers."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.dims, self.cuts = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
        parts = {0: sample}
        for node in range(2**depth - 1):
            x = parts.pop(node)
            if len(x):
                dim = int(x.std(axis=0).argmax())
                values = np.sort(x[:, dim])
                below = values[values < values[-1]]
                if len(below):  # else all points are equal and stay on the left
                    self.dims[node], self.cuts[node] = dim, min(values[(len(values) - 1) // 2], below[-1])
            right = x[:, self.dims[node]] > self.cuts[node]
            parts[2 * node + 1], parts[2 * node + 2] = x[~right], x[right]

    def of(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[np.arange(len(x)), self.dims[node]] > self.cuts[node])
        return node - (2**self.depth - 1)


def _matrix(t: pa.Table, names: list[str]) -> np.ndarray:
    return np.stack([t.column(c).to_numpy() for c in names], axis=1)


def _distances(x: np.ndarray, y: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """The distance of every row of ``x`` to every row of ``y``, some rows of ``x`` at a time."""
    step = max(1, (1 << 21) // max(1, len(y)))
    for at in range(0, len(x), step):
        part = slice(at, at + step)
        yield part, np.sqrt(sum((x[part, i, None] - y[None, :, i]) * (x[part, i, None] - y[None, :, i]) for i in range(x.shape[1])))


def _kth(d: np.ndarray, k: int) -> np.ndarray:
    return np.partition(d, k - 1, axis=1)[:, k - 1] if d.shape[1] >= k else np.full(len(d), np.inf)


def block_neighbours(
    queries: DataFrame,
    refs: DataFrame,
    qid: str,
    coords: list[str],
    k: int,
    payload: list[str],
    weight: str | None = None,
    groups: list[str] = (),
    block_rows: int = 1024,
) -> DataFrame:
    """All reference points within the ``k``-th smallest distance of each query, as :func:`grid_neighbours` finds them.

    The space is cut into blocks of about ``block_rows`` reference points.  The ``k``-th distance within a query's own
    block bounds the search: only blocks whose points may lie as near are searched too.  Coordinates must not be null.
    A sample of at most ``SAMPLE`` points places the cuts, which decide about speed, not about results.
    """
    spark = refs.sparkSession
    ship_package(spark)
    groups, names = list(groups), [f"_x{i}" for i in range(len(coords))]
    points = [F.col(c).cast("double").alias(x) for c, x in zip(coords, names)]
    copies = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    r = materialize(refs.select(*groups, *points, *payload, copies.alias("w")))
    total = r.count()
    searches = r.select(*groups).distinct().count() if groups else 1
    depth = max(0, math.ceil(math.log2(max(1, total) / max(1, searches) / block_rows)))
    depth = min(depth, int(math.log2(SAMPLE)) - 4)
    drawn = r.select(*names).sample(min(1.0, 64 * 2**depth / max(1, total)), seed=1).limit(SAMPLE).toPandas()
    blocks = Blocks(drawn.to_numpy("float64"), depth)

    @F.pandas_udf("long")
    def block(*x: pd.Series) -> pd.Series:
        return pd.Series(blocks.of(np.stack([c.to_numpy("float64") for c in x], axis=1)))

    r = materialize(r.withColumn("_block", block(*names)))
    ends = r.groupBy(*groups, "_block").agg(*[F.min(x).alias(f"{x}_low") for x in names], *[F.max(x).alias(f"{x}_high") for x in names])
    boxes = {}
    for row in ends.collect():  # one row for each block
        boxes.setdefault(tuple(row[: len(groups)]), []).append(tuple(row[len(groups) :]))
    boxes = {g: np.array(b, "float64") for g, b in boxes.items()}
    d = len(names)

    def route(key: tuple, q: pa.Table, near: pa.Table) -> pa.Table:
        """Send each query to all blocks that its ``k``-th distance in this one reaches."""
        group = boxes.get(tuple(v.as_py() for v in key[:-1]), np.zeros((0, 1 + 2 * d)))
        x, y = _matrix(q, names), _matrix(near, names)
        within = np.full(len(x), np.inf)
        for part, dist in _distances(x, y):
            within[part] = _kth(dist, k)
        rows, to = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(x):
            gap = np.maximum(0, np.maximum(group[:, 1 : d + 1] - x.max(0), x.min(0) - group[:, d + 1 :]))
            group = group[np.sqrt((gap**2).sum(1)) <= within.max() * (1 + 1e-9)]
        for b in group:
            gap = np.maximum(0, np.maximum(b[1 : d + 1] - x, x - b[d + 1 :]))
            hit = np.flatnonzero(np.sqrt((gap**2).sum(1)) <= within * (1 + 1e-9))
            rows.append(hit)
            to.append(np.full(len(hit), b[0], np.int64))
        rows = np.concatenate(rows)
        sent = q.drop_columns("_block").take(pa.array(rows))
        return sent.append_column("_within", pa.array(within[rows])).append_column("_block", pa.array(np.concatenate(to)))

    def search(q: pa.Table, near: pa.Table) -> pa.Table:
        x, y, within = _matrix(q, names), _matrix(near, names), q.column("_within").to_numpy()
        left, right, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        for part, dist in _distances(x, y):
            i, j = np.nonzero(dist <= np.minimum(within[part], _kth(dist, k))[:, None])
            left.append(i + part.start)
            right.append(j)
            found.append(dist[i, j])
        out = q.select([*groups, qid]).take(pa.array(np.concatenate(left)))
        there = near.select([*payload, "w"]).take(pa.array(np.concatenate(right)))
        for c in payload:
            out = out.append_column(c, there.column(c))
        return out.append_column("dist", pa.array(np.concatenate(found))).append_column("w", there.column("w"))

    keys = [*groups, qid]
    q = queries.select(*keys, *points).withColumn("_block", block(*names))
    kinds = {f.name: f.dataType.simpleString() for f in [*q.schema, *r.schema]}
    typed = lambda cols: ", ".join(f"`{c}` {kinds[c]}" for c in cols)
    by = [*groups, "_block"]
    # Blocks are small but costly, so they keep a fixed number of partitions, which adaptive execution won't merge.
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = lambda df: df.repartition(parts, *by).groupBy(*by)
    sent = dealt(q).cogroup(dealt(r)).applyInArrow(route, f"{typed([*keys, *names])}, _within double, _block long")
    near = dealt(sent).cogroup(dealt(r)).applyInArrow(search, f"{typed([*keys, *payload])}, dist double, w long")
    whole = Window.partitionBy(*keys)
    upto = whole.orderBy("dist").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    near = near.withColumn("_sum", F.sum("w").over(upto))
    # A point is within the k-th distance if fewer than k points are nearer.
    return near.withColumn("_kth", F.min(F.when(F.col("_sum") >= k, F.col("dist"))).over(whole)).where(
        F.col("_kth").isNull() | (F.col("dist") <= F.col("_kth"))
    ).drop("_sum", "_kth")

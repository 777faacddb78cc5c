"""Table operators: projections, filters, joins, aggregates, group-relative windows, top-k.

Each is a thin, named composition of DataFrame calls whose semantics (nulls,
ties, rounding) are fixed here once so every job gets them the same way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# --------------------------------------------------------------------- projections


def select_columns(df: DataFrame, keep=None, drop=None, rename: dict | None = None) -> DataFrame:
    """Keep (by name or 0-based position) or drop columns, then rename."""
    out = df
    if keep is not None:
        out = out.select(*[df.columns[k] if isinstance(k, int) else k for k in keep])
    if drop is not None:
        out = out.drop(*[df.columns[k] if isinstance(k, int) else k for k in drop])
    if rename:
        out = out.withColumnsRenamed(rename)
    return out


def row_sum(*cols) -> Column:
    """Sum of columns that is null when any term is null (never filled with 0)."""
    return reduce(lambda a, b: a + b, [F.col(c) if isinstance(c, str) else c for c in cols])


def derive_columns(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add row-wise derived columns; use :func:`row_sum` and ``try_divide`` for null-safe math."""
    return df.withColumns(exprs)


def drop_incomplete(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows with any missing value among ``cols`` (all columns by default)."""
    return df.na.drop("any", subset=cols)


def keep_valid_codes(df: DataFrame, cols: list[str], below: int = 8) -> DataFrame:
    """Rows where every answer is present and below the non-answer codes."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() & (F.col(c) < below) for c in cols])
    return df.where(cond)


def fill_missing(df: DataFrame, value=0, cols: list[str] | None = None) -> DataFrame:
    """Replace missing values, typically after an outer join."""
    return df.na.fill(value, subset=cols)


def within_box(df: DataFrame, lon=(-130.0, -75.0), lat=(22.0, 50.0), lon_col="lon", lat_col="lat") -> DataFrame:
    """Rows strictly inside a longitude/latitude box; edges and nulls are outside."""
    return df.where(
        (F.col(lon_col) > lon[0]) & (F.col(lon_col) < lon[1]) & (F.col(lat_col) > lat[0]) & (F.col(lat_col) < lat[1])
    )


# --------------------------------------------------------------------------- joins


def unpivot_slots(facts: DataFrame, slot_cols: list[str], keep: list[str], value: str = "slot_value", name: str = "slot") -> DataFrame:
    """One row per non-null slot value: a single scan expanded, instead of one join per column."""
    return facts.unpivot(keep, slot_cols, name, value).where(F.col(value).isNotNull())


def join_slots(facts: DataFrame, slot_cols: list[str], dim: DataFrame, key: str, keep: list[str]) -> DataFrame:
    """Match each ``dim`` row against every slot column; one row per matching slot."""
    slots = unpivot_slots(facts, slot_cols, keep, value=key)
    return slots.join(dim, key, "inner")


def rows_with_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is in ``ids`` (semi-join; no duplication)."""
    return df.join(ids.select(key), key, "left_semi")


def rows_without_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not in ``ids`` (anti-join)."""
    return df.join(ids.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def merge_batches(*dfs: DataFrame) -> DataFrame:
    """Full outer join of batches on all their columns, nulls matching nulls.

    Equivalent to the distinct union of the batches' rows, which is how it is
    computed: one shuffle on the whole row instead of a chain of outer joins.
    """
    return reduce(lambda a, b: a.unionByName(b), dfs).distinct()


def label_codes(df: DataFrame, col: str, codebook: dict, label: str = "label", default=None) -> DataFrame:
    """Attach labels to answer codes; codes not in the book (and nulls) get ``default``.

    The codebook is a handful of literals, so it is applied as a ``CASE``
    expression rather than a join.
    """
    expr = F.lit(default).cast("string")
    for code, text in codebook.items():
        expr = F.when(F.col(col) == F.lit(code), F.lit(text)).otherwise(expr)
    return df.withColumn(label, expr)


# ---------------------------------------------------------------------- aggregates


def row_counts(**dfs: DataFrame) -> DataFrame:
    """``stage, n``: the row count of each named frame, in argument order."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("stage"), "n") for name, df in dfs.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def count_by(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Rows per key combination; a missing key value is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def value_counts(df: DataFrame, cols: list[str], more_than: int = 0, name: str = "question", value: str = "answer") -> DataFrame:
    """Frequency table per column (missing values not counted), counts strictly above ``more_than``."""
    long = df.select(*cols).unpivot([], cols, name, value).where(F.col(value).isNotNull())
    return long.groupBy(name, value).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > more_than)


def crosstab(df: DataFrame, row: str, col: str, wide: bool = False, whole_columns: bool = False) -> DataFrame:
    """Two-way counts including zero cells; rows with a missing value are not counted.

    Levels are the distinct values of the rows that are counted.  With
    ``whole_columns`` they are those of each whole column instead, so a level that
    occurs only beside a missing value has zero cells too.

    Counts are aggregated first; only the two small sets of levels are crossed,
    and that grid is the result's own size.
    """
    counts = df.where(F.col(row).isNotNull() & F.col(col).isNotNull()).groupBy(row, col).agg(F.count(F.lit(1)).alias("n"))
    source = df if whole_columns else counts
    rows, cols = (source.select(c).where(F.col(c).isNotNull()).distinct() for c in (row, col))
    full = rows.crossJoin(cols).join(counts, [row, col], "left").withColumn("n", F.coalesce("n", F.lit(0).cast("long")))
    return full.groupBy(row).pivot(col).agg(F.first("n")) if wide else full


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Distinct rows of the given columns."""
    return (df.select(*cols) if cols else df).distinct()


def max_of_sums(df: DataFrame, keys: list[str], groups: dict[str, list[str]]) -> DataFrame:
    """Per key, the maximum of each row-wise sum, each taken independently.

    A row with a null term has a null sum, which ``max`` skips.
    """
    return df.groupBy(*keys).agg(*[F.max(row_sum(*cs)).alias(name) for name, cs in groups.items()])


def sum_over_roles(facts: DataFrame, roles: dict[str, str], key: str, value_name: str = "goals") -> DataFrame:
    """Long ``key, role, value`` rows from role columns (e.g. home/away team and goals).

    ``roles`` maps a role name to ``"key_col:value_col"``.
    """
    parts = []
    for role, spec in roles.items():
        k, v = spec.split(":")
        parts.append(F.struct(F.col(k).alias(key), F.lit(role).alias("role"), F.col(v).alias(value_name)))
    return facts.select(F.inline(F.array(*parts)))


def summarize(df: DataFrame, cols: list[str]) -> DataFrame:
    """``column, min, q1, median, mean, q3, max, nulls`` for numeric columns.

    Quartiles interpolate between order statistics (position ``1 + (n-1)p``).
    See :func:`quarry.operators.quantiles.exact_quantiles` for how they are
    found without holding a column's values in one task.
    """
    from quarry.operators.quantiles import exact_quantiles

    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "column", "value")
    basic = long.groupBy("column").agg(
        F.min("value").alias("min"),
        F.avg("value").alias("mean"),
        F.max("value").alias("max"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
    )
    qs = exact_quantiles(long, "column", "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return (
        names.join(basic, "column", "left")
        .join(qs, "column", "left")
        .select("column", "min", "q1", "median", "mean", "q3", "max", F.coalesce("nulls", F.lit(0).cast("long")).alias("nulls"))
    )


def conditional_rate(df: DataFrame, key: str, predicate: Column, keep_zero: bool, hits: str = "matches", total: str = "total") -> DataFrame:
    """Per group: matching rows, all rows and ``percent = 100 * matches / total`` in one pass."""
    out = df.groupBy(key).agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias(hits), F.count(F.lit(1)).alias(total))
    out = out.withColumn("percent", F.lit(100.0) * F.col(hits) / F.col(total))
    return out if keep_zero else out.where(F.col(hits) > 0)


def band_variance(df: DataFrame, value: str, by: str, bands: dict[str, tuple[int, int]], extra_keys: list[str] = ()) -> DataFrame:
    """Sample variance of ``value`` within inclusive ranges of ``by``."""
    band = F.lit(None).cast("string")
    for name, (lo, hi) in bands.items():
        band = F.when(F.col(by).between(lo, hi), F.lit(name)).otherwise(band)
    return (
        df.withColumn("band", band)
        .where(F.col("band").isNotNull())
        .groupBy("band", *extra_keys)
        .agg(F.count(value).alias("rates"), F.var_samp(value).alias("variance"))
    )


# ------------------------------------------------------------ group-relative rows


def keep_group_max(df: DataFrame, keys: list[str], col: str, skip_nulls: bool = False) -> DataFrame:
    """Rows equal to their group's maximum of ``col``, ties kept.

    Without ``skip_nulls`` a single null in the group removes the whole group,
    as a maximum that does not skip missing values would be missing.
    """
    w = Window.partitionBy(*keys)
    out = df.withColumn("_max", F.max(col).over(w))
    if not skip_nulls:
        out = out.withColumn("_nulls", F.count_if(F.col(col).isNull()).over(w)).where(F.col("_nulls") == 0).drop("_nulls")
    return out.where(F.col(col) == F.col("_max")).drop("_max")


def share_of_total(df: DataFrame, n: str = "n", within: list[str] = (), digits: int = 0, name: str = "pct") -> DataFrame:
    """``100 * n / total`` of all rows or of each group, rounded half to even; null where the total is 0."""
    w = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    return df.withColumn(name, F.bround(F.try_divide(F.col(n) * 100.0, F.sum(n).over(w)), digits))


def minmax_scale(df: DataFrame, cols: list[str], upper: float = 1.0, prefix: str = "s_") -> DataFrame:
    """``(x - min) * upper / (max - min)`` per column over all rows; null for a constant column.

    The minima and maxima are one aggregated row; they are read back and
    applied as literals, so the scaling is a plain projection.
    """
    stats = df.agg(*[F.min(c).alias(f"min_{c}") for c in cols], *[F.max(c).alias(f"max_{c}") for c in cols]).first()
    exprs = {}
    for c in cols:
        lo, hi = stats[f"min_{c}"], stats[f"max_{c}"]
        if lo is None or hi is None or hi == lo:
            exprs[f"{prefix}{c}"] = F.lit(None).cast("double")
        else:
            exprs[f"{prefix}{c}"] = (F.col(c).cast("double") - F.lit(float(lo))) * F.lit(float(upper)) / F.lit(float(hi - lo))
    return df.withColumns(exprs)


def ordered_split(df: DataFrame, order_by: str, percent: int = 70) -> DataFrame:
    """Adds ``pos`` and ``part``: the first ``floor(n * percent / 100)`` rows are train."""
    from quarry.operators.positions import with_positions

    n = df.count()
    cut = n * percent // 100
    return with_positions(df, [order_by], "pos").withColumn(
        "part", F.when(F.col("pos") <= cut, F.lit("train")).otherwise(F.lit("test"))
    )


def user_timelines(posts: DataFrame, user: str, n: int, ts: str = "created_at", tie: str = "id") -> DataFrame:
    """Latest ``n`` rows per user (``rank`` 1..n), newest first, ties by id descending."""
    w = Window.partitionBy(user).orderBy(F.col(ts).desc(), F.col(tie).desc())
    return posts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


# ---------------------------------------------------------------- sorts and top-k


def sort_rows(df: DataFrame, col: str, tie_break: str) -> DataFrame:
    """Descending by ``col`` with missing values last, ties by ``tie_break`` ascending."""
    return df.orderBy(F.col(col).desc_nulls_last(), F.col(tie_break).asc())


def top_k(df: DataFrame, col: str, tie_break: str, k: int = 10, rank: str = "rank") -> DataFrame:
    """Distinct rows, sorted by ``col`` descending then ``tie_break`` ascending, first ``k``.

    Ties at the cut are cut.  Spark plans the sort-and-limit as a per-partition
    top-k followed by a merge of ``k`` rows per partition.
    """
    d = df.distinct().where(F.col(col).isNotNull())
    top = d.orderBy(F.col(col).desc(), F.col(tie_break).asc()).limit(k)
    w = Window.orderBy(F.col(col).desc(), F.col(tie_break).asc())
    return top.withColumn(rank, F.row_number().over(w))


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """First ``n`` rows of each group in the given order (``rank`` 1..n).

    Spark inserts a per-partition group limit before the shuffle, so each task
    ships at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def top_n_per_column(df: DataFrame, cols: list[str], id_col: str, n: int = 5) -> DataFrame:
    """Ids in the top ``n`` of any listed column: ``id_col, first_column``.

    Each column ranks by value descending (nulls excluded), ties by id.
    ``first_column`` is the first listed column that selected the id.
    """
    order = {c: i for i, c in enumerate(cols)}
    long = df.select(id_col, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot([id_col], cols, "column", "value")
    long = long.where(F.col("value").isNotNull())
    top = top_n_per_group(long, ["column"], [F.col("value").desc(), F.col(id_col).asc()], n)
    idx = F.lit(None).cast("int")
    for c, i in order.items():
        idx = F.when(F.col("column") == c, F.lit(i)).otherwise(idx)
    return top.groupBy(id_col).agg(F.min_by("column", idx).alias("first_column"))


# ------------------------------------------------------------------ set operations


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by position."""
    return reduce(lambda a, b: a.union(b), dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Set union."""
    return union_all(*dfs).distinct()


def assemble_features(cols: list[str]) -> Column:
    """Numeric columns as one ``array<double>`` feature column."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def format_label(template: str, *cols) -> Column:
    """``printf``-style captions, such as ``'%s %d%%'`` for ``label 17%``."""
    return F.format_string(template, *[F.col(c) if isinstance(c, str) else c for c in cols])

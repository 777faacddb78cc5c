"""The latest record of a key that isn't after a given time (an as-of join)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(asks: DataFrame, records: DataFrame, key: str, at: str, value: str, tie: str, period: str = "year") -> DataFrame:
    """Add ``value`` to every row of ``asks``: that of the key's latest record not after ``at``, null if there is none.

    Records without a value are passed over; of equally late ones the greatest ``tie`` wins.  Both tables are laid
    into one sorted sequence per key, in which each row takes the last value before it, so no two times are compared
    beyond the sort.  Sequences are cut by calendar ``period``, each opening with the value that the earlier ones left,
    so a key with a long history is many short tasks.
    """
    span = F.date_trunc(period, at)
    known = records.where(F.col(value).isNotNull()).select(key, span.alias("_span"), F.col(at).alias("_at"), F.col(tie).alias("_tie"), F.col(value).alias("_value"))
    asked = asks.select(key, span.alias("_span"), F.col(at).alias("_at"), F.struct(*asks.columns).alias("_row"))
    latest = F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct("_at", "_tie")))
    spans = known.unionByName(asked.select(key, "_span").distinct(), allowMissingColumns=True).groupBy(key, "_span").agg(latest.alias("_value"))
    before = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    opening = spans.select(key, "_span", F.last("_value", ignorenulls=True).over(before).alias("_value")).where("_value IS NOT NULL")
    rows = known.unionByName(opening, allowMissingColumns=True).unionByName(asked, allowMissingColumns=True)
    so_far = (
        Window.partitionBy(key, "_span")
        .orderBy(F.col("_at").asc_nulls_first(), F.col("_row").isNotNull(), F.col("_tie").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumn("_value", F.last("_value", ignorenulls=True).over(so_far)).where("_row IS NOT NULL").select("_row.*", F.col("_value").alias(value))

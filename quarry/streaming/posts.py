"""Incremental post collection as Structured Streaming queries.

Collected batches land as files in a folder.  Both queries keep their progress
in a checkpoint folder, so a restart resumes after the last committed batch;
their writes are idempotent per batch, so a batch replayed after a failure
writes the same rows again instead of adding duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import hashtags
from quarry.plans.posts import first_seen
from quarry.sources.files import utc_date

ARCHIVE_COLUMNS = ["id", "created_at", "screen_name", "text", "lang", "source", "is_retweet", "retweet_count", "collected_at"]

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def collect_incrementally(
    spark: SparkSession,
    source_dir: str,
    archive_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every new post id once to a Parquet archive, batch by batch.

    Each micro-batch keeps, per id, its row with the earliest ``collected_at``
    and drops ids already archived by earlier batches (an anti-join on the
    archive's ids).  Batch ``b`` is written to its own ``batch_id=b`` folder in
    overwrite mode and compares only against batches before it, so replaying a
    batch rewrites the same rows.  Runs until the folder's current files are
    consumed (``availableNow``) and returns the archive.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = first_seen(batch.select(*ARCHIVE_COLUMNS))
        if _exists(spark, archive_dir):
            # A crash may leave the folder without data, so its columns are stated.
            archived = spark.read.schema(rows.schema.add("batch_id", "long")).parquet(archive_dir)
            seen = archived.where(F.col("batch_id") < batch_id).select("id")
            rows = rows.join(seen, "id", "left_anti")
        rows.write.mode("overwrite").parquet(f"{archive_dir}/batch_id={batch_id}")

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_collected(spark, archive_dir)


def read_collected(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The archive of :func:`collect_incrementally`, one row per id."""
    return spark.read.parquet(archive_dir).select(*ARCHIVE_COLUMNS)


def _keep_state_on_disk(spark: SparkSession) -> None:
    """Use RocksDB for streaming state unless another provider is set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def hashtag_trend_windows(
    spark: SparkSession,
    source_dir: str,
    counts_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
    hours: int = 6,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``window_start, hashtag, posts`` in windows of ``hours`` that start at every full UTC hour.

    Each post counts once, with its earliest collected row; the state store knows the ids seen so far.  A batch adds
    the counts of its new posts by hour of writing, in a folder of its own, and windows are sums over hours.  So a post
    that arrives days late changes the windows of its time, nothing is rewritten, and a batch that is repeated after a
    failure replaces its own counts.  Runs until the files in ``source_dir`` are read.
    """
    _keep_state_on_disk(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source_dir).where("id IS NOT NULL AND created_at IS NOT NULL")
    created = F.unix_micros("created_at")
    rows = rows.select(
        "id", F.unix_micros("collected_at").alias("collected"), (created - F.pmod(created, F.lit(3_600_000_000))).alias("hour"),
        hashtags("text").alias("tags"), F.current_timestamp().alias("batch"),
    )
    # All rows of a batch have one time, which a repeated batch keeps.  So a post is new if its rows know a single time.
    seen = rows.groupBy("id").agg(F.min(F.struct("collected", "hour", "tags")).alias("post"), F.min("batch").alias("first"), F.max("batch").alias("last"))
    once = seen.where("first = last").select("post.hour", "post.tags")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tags = batch.select("hour", F.explode("tags").alias("hashtag"))
        counts = tags.groupBy("hour", "hashtag").agg(F.count(F.lit(1)).alias("posts"))
        counts.write.mode("overwrite").parquet(f"{counts_dir}/batch_id={batch_id}")

    query = (
        once.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    by_hour = spark.read.schema("hour long, hashtag string, posts long").parquet(counts_dir).groupBy("hour", "hashtag").agg(F.sum("posts").alias("posts"))
    starts = F.transform(F.sequence(F.lit(0), F.lit(hours - 1)), lambda h: F.timestamp_micros(F.col("hour") - h * F.lit(3_600_000_000)))
    windows = by_hour.select(F.explode(starts).alias("window_start"), "hashtag", "posts")
    return windows.groupBy("window_start", "hashtag").agg(F.sum("posts").alias("posts"))


def current_counts(
    spark: SparkSession,
    source_dir: str,
    updates_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``id, screen_name, first_seen, last_seen, retweet_count, favorite_count, retweet_growth`` of every post so far.

    The state store holds each post's earliest and latest collected row, without end, so a late row still counts.  A
    batch writes the new rows of the posts it changed to a folder of its own, which a repeated batch replaces; the
    current row of a post is the one of its last batch.  Runs until the files in ``source_dir`` are read.
    """
    _keep_state_on_disk(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = reader.parquet(source_dir).where("id IS NOT NULL").groupBy("id").agg(
        F.min(F.struct("collected_at", "retweet_count")).alias("first"),
        F.max(F.struct("collected_at", "screen_name", "retweet_count", "favorite_count")).alias("last"),
    )
    rows = counts.select(
        "id", "last.screen_name", F.col("first.collected_at").alias("first_seen"), F.col("last.collected_at").alias("last_seen"),
        "last.retweet_count", "last.favorite_count", (F.col("last.retweet_count") - F.col("first.retweet_count")).alias("retweet_growth"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_dir}/batch_id={batch_id}")

    query = (
        rows.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    fields = rows.schema.fields
    written = spark.read.schema(T.StructType([*fields, T.StructField("batch_id", T.LongType())])).parquet(updates_dir)
    return written.groupBy("id").agg(F.max_by(F.struct(*[f.name for f in fields[1:]]), "batch_id").alias("row")).select("id", "row.*")


def hashtag_counts_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily posts per hashtag from the post stream, each id counted once however late.

    Ids are de-duplicated by the streaming state store (no watermark, so a late
    post still updates its own day); the per-day counts are kept as streaming
    aggregation state and the complete table is rewritten after every batch.
    The state lives in the checkpoint, so a restart neither loses nor double
    counts posts.  RocksDB state is used unless another provider is set.
    """
    _keep_state_on_disk(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    posts = reader.parquet(source_dir).where(F.col("id").isNotNull())
    once = posts.select("id", "created_at", "text").dropDuplicates(["id"])
    tags = once.select(utc_date("created_at").alias("day"), F.explode(hashtags("text")).alias("hashtag"))
    counts = tags.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("posts"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out_dir)

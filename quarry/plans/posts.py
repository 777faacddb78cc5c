"""Post jobs: de-duplication of overlapping batches, repost stripping, search, client shares,
timelines, author profiles, hashtags and an append-only archive.

Collected batches overlap, so most jobs first take each post once per id (its
row with the earliest ``collected_at``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import client_name, has_token, hashtags
from quarry.operators import relational as R
from quarry.operators.influence import influence
from quarry.operators.positions import rows_at
from quarry.operators.sketches import distinct_estimate
from quarry.session import materialize, table, work_path
from quarry.sources.files import append_archive, flatten_records, read_archive, read_json_records

POST_COLUMNS = [
    "id", "created_at", "screen_name", "text", "lang", "source", "is_retweet",
    "retweet_count", "favorite_count", "in_reply_to_screen_name", "collected_at",
]


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "posts")


def first_seen(df: DataFrame, key: str = "id", order: str = "collected_at") -> DataFrame:
    """One row per ``key``: the row with the smallest ``order``.

    ``min_by`` over a struct is a partial aggregate, so each task ships one row
    per id it saw rather than every repeat.  Rows with a null key are dropped.
    """
    cols = df.columns
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min_by(F.struct(*cols), F.col(order)).alias("_row")
    )
    return picked.select("_row.*")


def posts_once(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    """Each post once (its earliest collected row), carrying only ``cols`` through the shuffle."""
    p = posts(spark, data_dir)
    if cols is not None:
        p = p.select(*dict.fromkeys(["id", "collected_at", *cols]))
    return first_seen(p)


# Cut a hand-written repost from its marker on: 'RT' or 'MT' as a whole word.
_REPOST_MARKER = "(?s)(?:^|(?<=\\s))(?:RT|MT)(?=\\s|$).*"


def strip_repost_text(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(c, _REPOST_MARKER, ""), "^\\s+|\\s+$", "")


def strip_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop flagged reposts, cut hand-quoted ones at their ``RT``/``MT`` marker, drop empties."""
    p = posts(spark, data_dir).where((~F.col("is_retweet")) & F.col("text").isNotNull())
    return p.select("id", "screen_name", strip_repost_text("text").alias("text")).where(F.col("text") != "")


def search_posts(
    spark: SparkSession, data_dir: str, term: str = "#lumenfest", n: int = 100, lang: str | None = "en", since_id: int | None = None
) -> DataFrame:
    """The newest ``n`` distinct posts with ``term`` as a whole token (ASCII case ignored)."""
    p = posts_once(spark, data_dir, ["created_at", "screen_name", "text", "lang"]).where(has_token("text", term))
    if lang is not None:
        p = p.where(F.col("lang") == lang)
    if since_id is not None:
        p = p.where(F.col("id") > since_id)
    order = [F.col("created_at").desc(), F.col("id").desc()]
    top = p.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "id", "created_at", "screen_name", "text"
    )


def client_share(spark: SparkSession, data_dir: str, more_than: int = 10) -> DataFrame:
    """Posts per posting application, and its percent of all posts with a known client."""
    c = posts_once(spark, data_dir, ["source"]).select(client_name("source").alias("client")).where(F.col("client").isNotNull())
    counts = R.count_by(c, ["client"])
    total = counts.agg(F.sum("n").alias("total"))
    shares = counts.crossJoin(F.broadcast(total)).withColumn("share", F.col("n") * 100.0 / F.col("total"))
    return shares.where(F.col("n") > more_than).select("client", "n", "share")


def user_timelines(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The latest ``n`` posts of every author."""
    p = posts_once(spark, data_dir, ["screen_name", "created_at", "text"]).where(F.col("screen_name").isNotNull())
    top = R.user_timelines(p, "screen_name", n)
    return top.select("screen_name", F.col("rank").cast("int"), "id", "created_at", "text")


def topic_authors(spark: SparkSession, data_dir: str, term: str) -> DataFrame:
    return posts(spark, data_dir).where(has_token("text", term)).select("screen_name").where(F.col("screen_name").isNotNull()).distinct()


def lookup_authors(spark: SparkSession, data_dir: str, term: str = "#lumenfest") -> DataFrame:
    """Distinct ``(screen_name, location, created_at)`` profiles of a topic's authors."""
    acc = table(spark, data_dir, "accounts")
    return R.rows_with_ids(acc, topic_authors(spark, data_dir, term), "screen_name").select(
        "screen_name", "location", "created_at"
    ).distinct()


def followed_accounts(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` accounts each user follows, in profile order."""
    acc = table(spark, data_dir, "accounts")
    out = acc.select("screen_name", F.posexplode(F.slice("friends", 1, n)).alias("p", "followed"))
    return out.where(F.col("followed").isNotNull()).select(
        "screen_name", (F.col("p") + 1).cast("int").alias("pos"), "followed"
    ).distinct()


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The influence of every account in the graph of who follows whom, listed accounts without a profile included."""
    lists = table(spark, data_dir, "accounts").select("screen_name", F.explode_outer("friends").alias("friend"))
    names = lists.select("screen_name").union(lists.select("friend")).where("screen_name IS NOT NULL").distinct()
    nodes = materialize(names.withColumn("id", F.monotonically_increasing_id()))
    number = lambda name, as_name: nodes.select(F.col("screen_name").alias(name), F.col("id").alias(as_name))
    links = lists.where("screen_name <> friend").distinct().join(number("screen_name", "source"), "screen_name").join(number("friend", "target"), "friend")
    ranked = influence(nodes.select("id"), links.select("source", "target"))
    return nodes.join(ranked, "id").select("screen_name", "followers", "following", "influence")


def follow_suggestions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` accounts that most of the accounts someone follows follow, without those they follow already.

    An account that many follow is a hot key of the first join, which adaptive execution splits.  Candidates are
    counted within tasks before they move, and only each task's best ``n`` reach the final ranking.
    """
    lists = table(spark, data_dir, "accounts").select("screen_name", F.explode("friends").alias("friend"))
    links = materialize(lists.where("screen_name <> friend").distinct())
    onward = links.toDF("friend", "suggested")
    common = links.join(onward, "friend").where("screen_name <> suggested").groupBy("screen_name", "suggested").agg(F.count("*").alias("common"))
    new = common.join(links.withColumnRenamed("friend", "suggested"), ["screen_name", "suggested"], "left_anti")
    best = F.row_number().over(Window.partitionBy("screen_name").orderBy(F.desc("common"), "suggested"))
    return new.withColumn("rank", best).where(F.col("rank") <= n).select("screen_name", "rank", "suggested", "common")


def posts_by_position(spark: SparkSession, data_dir: str, first: int = 101, last: int = 150) -> DataFrame:
    """The posts at positions ``first`` to ``last`` of the whole collection, newest first, for paging through it.

    Positions are found from ids and times alone; texts are read for the wanted posts only.
    """
    keys = materialize(
        posts(spark, data_dir).where("id IS NOT NULL").groupBy("id").agg(F.min_by("created_at", "collected_at").alias("at"))
        .select((-F.unix_micros("at")).alias("at"), (-F.col("id")).alias("minus_id"))
    )
    page = rows_at(keys, ["at", "minus_id"], first, last).select("position", (-F.col("minus_id")).alias("id"))
    wanted = R.rows_with_ids(posts(spark, data_dir), page.select("id"), "id")
    rows = first_seen(wanted.select("id", "created_at", "screen_name", "text", "collected_at"))
    return page.join(rows, "id").select("position", "id", "created_at", "screen_name", "text")


def account_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many account rows and distinct accounts give each location text."""
    return table(spark, data_dir, "accounts").groupBy("location").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("screen_name").alias("distinct_accounts")
    )


def intake_reason(df: DataFrame) -> Column:
    """The first failing intake check of a post row, or null when it passes."""
    return (
        F.when(F.col("id").isNull(), "null_id")
        .when(F.col("created_at").isNull(), "null_created")
        .when(F.col("screen_name").isNull() | (F.regexp_replace("screen_name", "\\s", "") == ""), "no_author")
        .when(F.col("text").isNull(), "null_text")
        .when(F.col("created_at") > F.col("collected_at"), "future_post")
    )


def post_intake_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every post row; write good rows to ``clean`` and bad ones with a reason to ``quarantine``."""
    out_dir = out_dir or work_path(spark, "post_intake")
    checked = posts(spark, data_dir).withColumn("reason", intake_reason(posts(spark, data_dir)))
    checked.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{out_dir}/clean")
    checked.where(F.col("reason").isNotNull()).write.parquet(f"{out_dir}/quarantine")
    clean = spark.read.parquet(f"{out_dir}/clean").select("id", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(f"{out_dir}/quarantine").select("id", F.lit(False).alias("valid"), "reason")
    return clean.unionByName(bad)


def archive_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append every post row to an archive partitioned by collection day and read it back."""
    out_dir = out_dir or work_path(spark, "post_archive")
    append_archive(posts(spark, data_dir), out_dir)
    back = read_archive(spark, out_dir)
    return back.select(*POST_COLUMNS, "collect_date")


def merge_post_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct full post row once, as merging the collection batches on all columns gives."""
    p = posts(spark, data_dir)
    return R.merge_batches(p).select(*POST_COLUMNS)


def approx_authors_per_hashtag(spark: SparkSession, data_dir: str, max_relative_error: float = 0.02) -> DataFrame:
    """Estimated distinct authors of every hashtag."""
    tags = posts(spark, data_dir).select("screen_name", F.explode(hashtags("text")).alias("hashtag"))
    return tags.groupBy("hashtag").agg(distinct_estimate("screen_name", max_relative_error).alias("authors_est"))


# Post records as a search client dumps them: nested user and count objects.
POST_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("user", T.StructType([T.StructField("screen_name", T.StringType())])),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("retweeted", T.BooleanType()),
        T.StructField("counts", T.StructType([T.StructField("retweet", T.IntegerType()), T.StructField("favorite", T.IntegerType())])),
    ]
)


def read_post_records(spark: SparkSession, path: str) -> DataFrame:
    """Nested JSON post records flattened into typed post columns (ids keep all 64 bits)."""
    flat = flatten_records(read_json_records(spark, path, POST_RECORD_SCHEMA))
    return flat.select(
        "id",
        "created_at",
        F.col("user_screen_name").alias("screen_name"),
        "text",
        "lang",
        "source",
        F.col("retweeted").alias("is_retweet"),
        F.col("counts_retweet").alias("retweet_count"),
        F.col("counts_favorite").alias("favorite_count"),
    )


# ------------------------------------------------------------------ reference SQL
# DuckDB statements of what the jobs above return, over views named like the tables.

_WS = "[ \\t\\n\\v\\f\\r]"
_LOWER_ASCII = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
POSTS_ONCE_SQL = "SELECT * FROM posts WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at) = 1"


def _token_match_sql(term: str) -> str:
    lowered = _LOWER_ASCII.format("text")
    return f"list_contains(string_split_regex({lowered}, '[ \\t\\n\\r\\f]+'), '{term.lower()}')"


STRIP_REPOSTS_SQL = f"""
SELECT id, screen_name, t AS text FROM (
  SELECT id, screen_name,
         regexp_replace(regexp_replace(text, '(?s)(^|{_WS})(RT|MT)({_WS}.*)?$', '\\1'), '^{_WS}+|{_WS}+$', '', 'g') AS t
  FROM posts WHERE NOT is_retweet AND text IS NOT NULL) WHERE t <> ''
"""

SEARCH_POSTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank, id, created_at, screen_name, text
FROM ({POSTS_ONCE_SQL}) WHERE {_token_match_sql('#lumenfest')} AND lang = 'en'
ORDER BY created_at DESC, id DESC LIMIT 100
"""

CLIENT_SHARE_SQL = f"""
WITH c AS (
  SELECT coalesce(string_split(p, '>')[2], string_split(p, '>')[1]) AS client FROM (
    SELECT regexp_replace(regexp_replace(source, '</a>', '', 'g'), '>$', '') AS p FROM ({POSTS_ONCE_SQL})
    WHERE source IS NOT NULL)),
n AS (SELECT client, count(*) AS n FROM c GROUP BY client)
SELECT client, n, n * 100.0 / sum(n) OVER () AS share FROM n QUALIFY n > 10
"""

USER_TIMELINES_SQL = f"""
SELECT screen_name, CAST(rank AS INTEGER) AS rank, id, created_at, text FROM (
  SELECT *, row_number() OVER (PARTITION BY screen_name ORDER BY created_at DESC, id DESC) AS rank
  FROM ({POSTS_ONCE_SQL}) WHERE screen_name IS NOT NULL) WHERE rank <= 5
"""

LOOKUP_AUTHORS_SQL = f"""
SELECT DISTINCT screen_name, location, created_at FROM accounts
WHERE screen_name IN (SELECT screen_name FROM posts WHERE {_token_match_sql('#lumenfest')})
"""

FOLLOWED_ACCOUNTS_SQL = """
SELECT DISTINCT screen_name, CAST(i AS INTEGER) AS pos, friends[i] AS followed
FROM accounts, range(1, 6) t(i) WHERE friends[i] IS NOT NULL
"""

ACCOUNT_LOCATION_COUNTS_SQL = """
SELECT location, count(*) AS n, count(DISTINCT screen_name) AS distinct_accounts FROM accounts GROUP BY location
"""

MERGE_POST_BATCHES_SQL = "SELECT DISTINCT * FROM posts"

POST_INTAKE_VALIDATION_SQL = f"""
SELECT id, reason IS NULL AS valid, reason FROM (
  SELECT id, CASE WHEN id IS NULL THEN 'null_id'
                  WHEN created_at IS NULL THEN 'null_created'
                  WHEN screen_name IS NULL OR regexp_replace(screen_name, '{_WS}', '', 'g') = '' THEN 'no_author'
                  WHEN text IS NULL THEN 'null_text'
                  WHEN created_at > collected_at THEN 'future_post' END AS reason
  FROM posts)
"""

ARCHIVE_POSTS_SQL = "SELECT *, CAST(collected_at AS DATE) AS collect_date FROM posts"

COLLECTED_POSTS_SQL = f"""
SELECT id, created_at, screen_name, text, lang, source, is_retweet, retweet_count, collected_at FROM ({POSTS_ONCE_SQL})
"""

HASHTAG_DAILY_COUNTS_SQL = f"""
SELECT CAST(created_at AS DATE) AS day, hashtag, count(DISTINCT id) AS posts FROM (
  SELECT id, created_at, unnest(list_distinct(list_transform(regexp_extract_all(text, '#[A-Za-z0-9_]+'),
                                                               lambda x: {_LOWER_ASCII.format('x')}))) AS hashtag
  FROM ({POSTS_ONCE_SQL}))
GROUP BY 1, 2
"""

POSTS_BY_POSITION_SQL = f"""
SELECT * FROM (SELECT row_number() OVER (ORDER BY created_at DESC, id DESC) AS position, id, created_at, screen_name, text
               FROM ({POSTS_ONCE_SQL})) WHERE position BETWEEN 101 AND 150
"""

HASHTAG_TREND_WINDOWS_SQL = f"""
SELECT date_trunc('hour', created_at) - to_hours(h) AS window_start, hashtag, count(*) AS posts FROM (
  SELECT created_at, unnest(list_distinct(list_transform(regexp_extract_all(text, '#[A-Za-z0-9_]+'),
                                                           lambda x: {_LOWER_ASCII.format('x')}))) AS hashtag
  FROM ({POSTS_ONCE_SQL})), range(6) t(h)
GROUP BY 1, 2
"""

FOLLOW_SUGGESTIONS_SQL = """
WITH l AS (SELECT DISTINCT screen_name AS a, b FROM (SELECT screen_name, unnest(friends) AS b FROM accounts) WHERE screen_name <> b),
c AS (SELECT x.a, y.b, count(*) AS common FROM l x JOIN l y ON x.b = y.a WHERE x.a <> y.b GROUP BY ALL)
SELECT a AS screen_name, row_number() OVER (PARTITION BY a ORDER BY common DESC, b) AS rank, b AS suggested, common
FROM c WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.a = c.a AND l.b = c.b) QUALIFY rank <= 10
"""

CURRENT_POST_COUNTS_SQL = """
SELECT id, arg_max(screen_name, collected_at) AS screen_name, min(collected_at) AS first_seen, max(collected_at) AS last_seen,
       arg_max(retweet_count, collected_at) AS retweet_count, arg_max(favorite_count, collected_at) AS favorite_count,
       arg_max(retweet_count, collected_at) - arg_min(retweet_count, collected_at) AS retweet_growth
FROM posts WHERE id IS NOT NULL GROUP BY id
"""

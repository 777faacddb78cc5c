"""Corpus jobs: word counts and co-occurrence over post texts, lemma indexes over tagged lines.

Each job takes a session and the folder holding its Parquet tables and returns
a DataFrame.  Jobs that publish text files write them to ``out_dir`` (a fresh
folder under the shared work folder when not given) from a stored
result, so the work is done once for both the files and the returned frame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import render_stripe, split_location, tokenize
from quarry.operators import cooccurrence as co
from quarry.operators.passages import similar_lines
from quarry.operators.sketches import distinct_estimate, frequent_items
from quarry.session import materialize, table, work_path
from quarry.sources.files import read_lines, write_keyed_text
from quarry.sources.lemmas import read_lemma_lines, read_lemmas


def post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post texts as lines (``value``); a null text adds nothing, repeated rows count."""
    return table(spark, data_dir, "posts").select(F.col("text").alias("value")).where(F.col("value").isNotNull())


def lemma_dictionary(spark: SparkSession, data_dir: str, lowercase: bool = False) -> DataFrame:
    return read_lemmas(table(spark, data_dir, "lemma_entries"), lowercase=lowercase)


def _publish(df: DataFrame, out_dir: str, keys: list[str], value: str, orders: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Write keyed lines and return the same rows, both from one computation.

    Locations repeat much text, so rows that hold them are kept as Parquet, and their lines are compressed by gzip.
    Pairs may come in one order only; then ``orders`` adds the other one whenever they are read.
    """
    if value != "locs":
        done = materialize(df)
        write_keyed_text(done, out_dir, keys, value)
        return done
    spark = df.sparkSession
    rows = work_path(spark, "locations")
    df.write.option("compression", "zstd").parquet(rows)
    done = orders(spark.read.schema(df.schema).parquet(rows))
    write_keyed_text(done, out_dir, keys, value, compression="gzip")
    return done


# --------------------------------------------------------------- post word counts


def word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Occurrences of every whitespace word of the post texts; writes ``word<TAB>n`` lines."""
    counts = co.word_count(post_lines(spark, data_dir), mode="whitespace")
    return _publish(counts, out_dir or work_path(spark, "word_count"), ["word"], "n")


def pair_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ordered co-occurring pairs of alphanumeric words per post; writes ``w1 w2<TAB>n`` lines."""
    pairs = co.pair_counts(post_lines(spark, data_dir), mode="alnum")
    return _publish(pairs, out_dir or work_path(spark, "pair_count"), ["w1", "w2"], "n")


def stripes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The pair counts as one neighbour map per word; writes ``word<TAB>stripe`` lines."""
    s = materialize(co.stripes(post_lines(spark, data_dir), mode="alnum"))
    write_keyed_text(s.select("word", render_stripe("neighbours").alias("stripe")), out_dir or work_path(spark, "stripes"), ["word"], "stripe")
    return s


def stripes_long(spark: SparkSession, data_dir: str, out_dir: str | None = None, page_size: int = 100) -> DataFrame:
    """The neighbours of every word as rows in pages, for words too common for one map; writes them as Parquet."""
    out_dir = out_dir or work_path(spark, "stripes_long")
    pairs = materialize(co.pair_counts(post_lines(spark, data_dir), mode="alnum"))
    co.paged_neighbours(pairs, page_size).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def render_stripes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word's neighbour map rendered as back-to-back ``<w , n>`` entries."""
    s = co.stripes(post_lines(spark, data_dir), mode="alnum")
    return s.select("word", render_stripe("neighbours").alias("stripe"))


def approx_frequent_words(spark: SparkSession, data_dir: str, support: float = 0.001, error: float = 0.0002) -> DataFrame:
    """Frequent whitespace words in one bounded-memory pass (Misra-Gries summaries)."""
    words = post_lines(spark, data_dir).select(F.explode(tokenize("value", "whitespace")).alias("word"))
    return frequent_items(words, "word", support, error).withColumnRenamed("item", "word")


# ---------------------------------------------------------------- tagged corpus


def split_location_tags(spark: SparkSession, data_dir: str, greedy: bool = False) -> DataFrame:
    """Raw corpus lines without the empty ones, each split into ``loc`` and ``body``."""
    lines = table(spark, data_dir, "corpus_lines").where(F.col("value").isNotNull() & (F.col("value") != ""))
    tag = split_location("value", greedy=greedy)
    return lines.select("file", "line_no", tag["loc"].alias("loc"), tag["body"].alias("body"))


def _run_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable tagged line (repeats kept) with its ``runs`` tokens."""
    raw = table(spark, data_dir, "corpus_lines").where(F.col("value").startswith("<"))
    tl = co.tagged_lines(raw, greedy=True)
    tl = tl.withColumn("body", F.regexp_replace("body", "^\\s+|\\s+$", "")).where(F.col("body") != "")
    return tl.withColumn("tokens", tokenize(F.col("body"), "runs"))


def tokenize_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence of every tagged line: ``file, line_no, loc, pos, token``."""
    rows = _run_rows(spark, data_dir)
    return rows.select("file", "line_no", "loc", F.posexplode("tokens").alias("pos", "token"))


def read_lemma_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ``form,lemma,...`` lines as one row per form with its lemma list."""
    return lemma_dictionary(spark, data_dir)


def expand_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct corpus token with ``known`` and the lemmas it stands for."""
    toks = tokenize_runs(spark, data_dir).select("token")
    return co.token_lemmas(toks, lemma_dictionary(spark, data_dir))


def concordance_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Where each lemma occurs, one row per lemma and written form; writes keyed lines."""
    corpus = table(spark, data_dir, "corpus_lines")
    out = co.concordance(corpus, lemma_dictionary(spark, data_dir, lowercase=True))
    return _publish(out, out_dir or work_path(spark, "concordance"), ["lemma", "form"], "locs")


def pair_concordance_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Locations of every ordered pair of written forms sharing a line, with their lemmas."""
    corpus = table(spark, data_dir, "corpus_lines")
    out = co.pair_concordance_once(corpus, lemma_dictionary(spark, data_dir))
    return _publish(out, out_dir or work_path(spark, "pair_concordance"), ["w1", "w2", "form1", "form2"], "locs", co.both_form_orders)


def lemma_pairs_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Locations of every ordered pair of different lemmas in one tagged line."""
    corpus = table(spark, data_dir, "corpus_lines")
    out = co.lemma_pairs_once(corpus, lemma_dictionary(spark, data_dir))
    return _publish(out, out_dir or work_path(spark, "lemma_pairs"), ["w1", "w2"], "locs", co.both_orders)


def lemma_pairs_from_text(spark: SparkSession, corpus_dir: str, dictionary_file: str, out_dir: str | None = None) -> DataFrame:
    """Locations of every ordered lemma pair in a folder of tagged text files; writes keyed lines.

    Text files have no line numbers, so a line is known by a digest of its text, and equal lines count together.  In
    the dictionary, a later line for the same form wins.
    """
    lines = read_lines(spark, corpus_dir).select(F.unhex(F.md5("value")).alias("file"), F.lit(0).alias("line_no"), "value")
    out = co.lemma_pairs_once(lines, read_lemmas(read_lemma_lines(spark, dictionary_file)))
    return _publish(out, out_dir or work_path(spark, "text_lemma_pairs"), ["w1", "w2"], "locs", co.both_orders)


def lemma_cooccurrence_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemma pair counts of every corpus file, to compare authors or books."""
    return co.lemma_pairs_by_file(table(spark, data_dir, "corpus_lines"), lemma_dictionary(spark, data_dir))


def lemma_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly lemmas attract each other within lines."""
    return co.lemma_associations(table(spark, data_dir, "corpus_lines"), lemma_dictionary(spark, data_dir))


def shared_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of four words that several corpus files share, with their locations: quotations and set phrases."""
    return co.shared_phrases(table(spark, data_dir, "corpus_lines"))


def parallel_passages(spark: SparkSession, data_dir: str, similarity: float = 0.6, least: int = 3) -> DataFrame:
    """Lines of different files that share telling lemmas in any order: likely quotations and borrowings."""
    lines = co.run_lines(table(spark, data_dir, "corpus_lines"))
    tokens = lines.select("file", "line_no", "loc", F.explode(F.array_distinct("tokens")).alias("token"))
    lemmas = co.lemmatize(tokens, "token", lemma_dictionary(spark, data_dir))
    words = lemmas.select("file", "line_no", "loc", F.explode("lemmas").alias("word"))
    return similar_lines(words, ["file", "line_no", "loc"], "file", similarity, least).select(
        "file1", "line_no1", "file2", "line_no2", "loc1", "loc2", "shared", "similarity"
    )


def style_distances(spark: SparkSession, data_dir: str, words: int = 100) -> DataFrame:
    """How far apart the files are in style, by their use of the commonest words (Burrows's Delta).

    The result has a row for every pair of files, so the last join compares each with each.  Until then a file is one
    array of at most ``words`` numbers.
    """
    tokens = co.run_lines(table(spark, data_dir, "corpus_lines")).select("file", F.explode("tokens").alias("token"))
    counts = materialize(tokens.groupBy("file", "token").agg(F.count("*").alias("n")))
    files = counts.groupBy("file").agg(F.sum("n").alias("total"))
    top = counts.groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token").limit(words).select("token")
    shares = files.crossJoin(F.broadcast(top)).join(counts, ["file", "token"], "left").select(
        "file", "token", (F.coalesce("n", F.lit(0)) / F.col("total")).alias("share")
    )
    shares = materialize(shares)
    spread = shares.groupBy("token").agg(
        F.avg("share").alias("mean"), F.stddev_samp("share").alias("sd"), F.min("share").alias("least"), F.max("share").alias("most")
    )
    z = shares.join(spread.where("least < most"), "token").select("file", "token", ((F.col("share") - F.col("mean")) / F.col("sd")).alias("z"))
    style = z.groupBy("file").agg(F.transform(F.sort_array(F.collect_list(F.struct("token", "z"))), lambda x: x["z"]).alias("z"))
    style = materialize(files.select("file").join(style, "file", "left"))
    apart = F.aggregate(F.zip_with("z1", "z2", lambda a, b: F.abs(a - b)), F.lit(0.0), lambda s, x: s + x)
    return style.toDF("file1", "z1").join(style.toDF("file2", "z2"), F.col("file1") < F.col("file2")).select(
        "file1", "file2", (apart / F.size("z1")).alias("distance")
    )


def lemma_triples_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Locations of every reading-order triple of different lemmas in one tagged line."""
    corpus = table(spark, data_dir, "corpus_lines")
    out = co.lemma_triples(corpus, lemma_dictionary(spark, data_dir))
    return _publish(out, out_dir or work_path(spark, "lemma_triples"), ["w1", "w2", "w3"], "locs")


def lemma_pair_locations_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per lemma pair and location with its count: the spill-friendly form."""
    corpus = table(spark, data_dir, "corpus_lines")
    return co.lemma_pair_locations(corpus, lemma_dictionary(spark, data_dir))


def lemma_triple_locations_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per lemma triple and location with its count: the triple job without giant lists."""
    corpus = table(spark, data_dir, "corpus_lines")
    return co.lemma_triple_locations(corpus, lemma_dictionary(spark, data_dir))


def pair_concordance_locations_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per lemma pair, written-form pair and location with its count."""
    corpus = table(spark, data_dir, "corpus_lines")
    return co.pair_concordance_locations(corpus, lemma_dictionary(spark, data_dir))


def top_lemma_pairs(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` lemma pairs that occur together most often, with their locations.

    Pairs are counted first; locations are then assembled only for the ``k`` winners.
    """
    corpus_df, dictionary = table(spark, data_dir, "corpus_lines"), lemma_dictionary(spark, data_dir)
    totals = co.both_orders(co._lemma_pair_rows(corpus_df, dictionary).groupBy("w1", "w2").agg(F.sum("n").alias("n")))
    order = [F.col("n").desc(), F.col("w1").asc(), F.col("w2").asc()]
    top = totals.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return co.locations_of_pairs(corpus_df, dictionary, top).select("rank", "w1", "w2", "n", "locs")


def approx_vocabulary_per_file(spark: SparkSession, data_dir: str, max_relative_error: float = 0.03) -> DataFrame:
    """Estimated distinct tokens and distinct lemmas of every corpus file."""
    toks = tokenize_runs(spark, data_dir).select("file", "token")
    lex = co.token_lemmas(toks, lemma_dictionary(spark, data_dir))
    rows = toks.join(lex, "token", "left").select("file", "token", F.explode_outer("lemmas").alias("lemma"))
    return rows.groupBy("file").agg(
        distinct_estimate("token", max_relative_error).alias("tokens_est"),
        distinct_estimate("lemma", max_relative_error).alias("lemmas_est"),
    )


# ------------------------------------------------------------------ reference SQL
# DuckDB statements of what the jobs above return, over views named like the tables.

WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (
  SELECT unnest(string_split_regex(text, '[ \\t\\n\\r\\f]+')) AS word FROM posts WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY word
"""

READ_LEMMA_DICTIONARY_SQL = """
SELECT form, lemmas FROM (
  SELECT string_split(value, ',')[1] AS form,
         list_filter(string_split(value, ',')[2:], lambda x: x <> '') AS lemmas, line_no
  FROM lemma_entries WHERE value IS NOT NULL)
WHERE form <> '' QUALIFY row_number() OVER (PARTITION BY form ORDER BY line_no DESC) = 1
"""

SPLIT_LOCATION_TAGS_SQL = """
SELECT file, line_no,
       CASE WHEN regexp_matches(value, '(?s)^[^<]*<[^>]*>') THEN regexp_extract(value, '(?s)^[^<]*<([^>]*)>(.*)$', 1) END AS loc,
       CASE WHEN regexp_matches(value, '(?s)^[^<]*<[^>]*>') THEN regexp_extract(value, '(?s)^[^<]*<([^>]*)>(.*)$', 2) END AS body
FROM corpus_lines WHERE value IS NOT NULL AND value <> ''
"""

SHARED_PHRASES_SQL = """
WITH l AS (SELECT DISTINCT file, line_no, value FROM corpus_lines WHERE starts_with(value, '<') AND regexp_matches(value, '(?s)^<.*>')),
t AS (SELECT file, line_no, regexp_extract(value, '(?s)^<(.*)>', 1) AS loc,
             regexp_extract_all(translate(regexp_extract(value, '(?s)^<.*>(.*)$', 1),
                                          'ABCDEFGHIJKLMNOPQRSTUVWXYZjv', 'abcdefghiiklmnopqrstuuwxyziu'), '[a-z0-9]+') AS w FROM l),
p AS (SELECT file, loc, array_to_string(w[i:i + 3], ' ') AS phrase FROM (SELECT *, unnest(range(1, len(w) - 2)) AS i FROM t))
SELECT phrase, count(DISTINCT file) AS files, count(*) AS n, list(loc ORDER BY loc) AS locs FROM p GROUP BY phrase HAVING count(DISTINCT file) > 1
"""

STYLE_DISTANCES_SQL = """
WITH l AS (SELECT DISTINCT file, line_no, value FROM corpus_lines WHERE starts_with(value, '<') AND regexp_matches(value, '(?s)^<.*>')),
t AS (SELECT file, unnest(regexp_extract_all(translate(regexp_extract(value, '(?s)^<.*>(.*)$', 1),
                                             'ABCDEFGHIJKLMNOPQRSTUVWXYZjv', 'abcdefghiiklmnopqrstuuwxyziu'), '[a-z0-9]+')) AS token FROM l),
top AS (SELECT token FROM t GROUP BY token ORDER BY count(*) DESC, token LIMIT 100),
f AS (SELECT file, count(*) AS total FROM t GROUP BY file),
c AS (SELECT file, token, count(*) AS n FROM t GROUP BY file, token),
s AS (SELECT f.file, top.token, coalesce(n, 0) / total AS share FROM f CROSS JOIN top LEFT JOIN c ON c.file = f.file AND c.token = top.token),
z AS (SELECT file, token, (share - avg(share) OVER w) / stddev_samp(share) OVER w AS z FROM s
      WINDOW w AS (PARTITION BY token) QUALIFY min(share) OVER w < max(share) OVER w)
SELECT a.file AS file1, b.file AS file2, avg(abs(x.z - y.z)) AS distance
FROM f a JOIN f b ON a.file < b.file LEFT JOIN z x ON x.file = a.file LEFT JOIN z y ON y.file = b.file AND y.token = x.token GROUP BY ALL
"""

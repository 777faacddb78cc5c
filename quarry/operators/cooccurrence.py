"""Word counts and within-line co-occurrence over text lines.

A line is one co-occurrence context with no distance limit.  Work is done per
line inside the row (array functions and ``explode``), then aggregated by key
with Spark's partial (map-side) aggregation, so the shuffle carries one row per
key and partition instead of one per occurrence.  Location lists are built from
weighted ``(key, loc, n)`` rows in a single grouping by key; the long form
(summed per location) is offered for keys too hot to hold as one value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import fold_jv, split_location, tokenize
from quarry.session import materialize

#: About as many pairs or triples are made in one partition.
PARTITION_ROWS = 1_000_000
#: A location or file with more of them isn't left to one task.
MOST_ROWS = 8_000_000
#: Locations of a very common pair are gathered in parts of about this size first.
CHUNK_LOCATIONS = 100_000
#: A vocabulary up to this size is sent to every executor, so that words needn't move to be looked up.
MOST_WORDS = 2_000_000


def token_counts(tokens) -> Column:
    """``array<struct<token, cnt>>``: each distinct token of an array with its count."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.transform(
        F.array_distinct(t),
        lambda w: F.struct(w.alias("token"), F.size(F.filter(t, lambda x: x == w)).cast("long").alias("cnt")),
    )


def word_count(lines: DataFrame, col: str = "value", mode: str = "whitespace") -> DataFrame:
    """Occurrences of every token: ``word, n``.  Case and punctuation are kept."""
    return (
        lines.select(F.explode(tokenize(F.col(col), mode)).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )


def pair_counts(lines: DataFrame, col: str = "value", mode: str = "alnum") -> DataFrame:
    """Every ordered pair of different positions of a line: ``w1, w2, n``.

    A word seen ``c`` times with another seen ``d`` times adds ``c*d`` to both
    directions, and ``c*(c-1)`` to ``(w, w)``.  Only per-line distinct tokens
    are paired, so the work is quadratic in the line's vocabulary, not its length.
    """
    per_line = lines.select(token_counts(tokenize(F.col(col), mode)).alias("tc")).where(F.size("tc") > 0)
    a = per_line.select("tc", F.explode("tc").alias("a"))
    ab = a.select("a", F.explode("tc").alias("b"))
    w = F.when(F.col("a.token") == F.col("b.token"), F.col("a.cnt") * (F.col("a.cnt") - 1)).otherwise(
        F.col("a.cnt") * F.col("b.cnt")
    )
    return (
        ab.select(F.col("a.token").alias("w1"), F.col("b.token").alias("w2"), w.alias("n"))
        .where(F.col("n") > 0)
        .groupBy("w1", "w2")
        .agg(F.sum("n").alias("n"))
    )


def paged_neighbours(pairs: DataFrame, page_size: int = 100) -> DataFrame:
    """``word, page, w2, n``: the neighbours of every word in binary order, ``page_size`` to a page, pages from 1.

    ``pairs`` are pair counts of ASCII words.  A word's neighbours are counted by their first two letters; each such
    range is numbered by itself, after the rows of the ranges before it.  So a common word is the work of many tasks.
    """
    rows = pairs.select(F.col("w1").alias("word"), "w2", "n", F.substring("w2", 1, 2).alias("range"))
    earlier = Window.partitionBy("word").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("word", "range").agg(F.count("*").alias("rows")).select(
        "word", "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")
    )
    place = F.col("before") + F.row_number().over(Window.partitionBy("word", "range").orderBy("w2")) - 1
    return rows.join(starts, ["word", "range"]).select("word", (F.floor(place / page_size) + 1).alias("page"), "w2", "n")


def stripes(lines: DataFrame, col: str = "value", mode: str = "alnum") -> DataFrame:
    """The pair counts as one map per word: ``word, neighbours``.

    Every token of the input has a row; a word that never shares a line with
    another token nor repeats within one gets an empty map.  Maps are built
    after the pair counts are aggregated, so they never cross the shuffle.
    """
    pairs = pair_counts(lines, col, mode)
    vocab = lines.select(F.explode(tokenize(F.col(col), mode)).alias("word")).distinct()
    maps = pairs.groupBy(F.col("w1").alias("word")).agg(
        F.map_from_entries(F.collect_list(F.struct("w2", "n"))).alias("neighbours")
    )
    return vocab.join(maps, "word", "left").select(
        "word",
        F.coalesce("neighbours", F.create_map().cast("map<string,bigint>")).alias("neighbours"),
    )


def explode_stripes(stripes_df: DataFrame) -> DataFrame:
    """Back from maps to ``w1, w2, n`` rows."""
    return stripes_df.select(F.col("word").alias("w1"), F.explode("neighbours").alias("w2", "n"))


def collect_locations(long: DataFrame, keys: list[str], loc: str = "loc", n: str = "n") -> DataFrame:
    """Per key, every location once per occurrence, sorted: ``*keys, locs, n``.

    ``long`` holds ``(*keys, loc, n)`` rows meaning ``n`` occurrences at
    ``loc``; rows need not be summed per location first.
    """
    grouped = long.groupBy(*keys).agg(F.collect_list(F.struct(F.col(loc).alias("loc"), F.col(n).alias("n"))).alias("e"))
    locs = F.sort_array(F.flatten(F.transform("e", lambda x: F.array_repeat(x["loc"], x["n"].cast("int")))))
    return grouped.select(*keys, locs.alias("locs"), F.aggregate("e", F.lit(0).cast("long"), lambda acc, x: acc + x["n"]).alias("n"))


# ---------------------------------------------------------------------------
# Tagged corpus lines

def distinct_lines(corpus: DataFrame) -> DataFrame:
    """One row per line identity with its multiplicity.

    ``(file, line_no)`` identifies a line's content, so exact repeats collapse
    into ``mult`` and are counted by weight instead of being recomputed.  The
    text is part of the key, so Spark can hash the rows rather than sort them, and
    filters on it apply before the grouping.
    """
    return corpus.groupBy("file", "line_no", "value").agg(F.count("*").alias("mult"))


def tagged_lines(lines: DataFrame, greedy: bool, col: str = "value") -> DataFrame:
    """Lines with a complete location tag: adds ``loc`` and ``body``."""
    tag = split_location(F.col(col), greedy=greedy)
    return lines.withColumn("tag", tag).where(F.col("tag.loc").isNotNull()).select(
        "*", F.col("tag.loc").alias("loc"), F.col("tag.body").alias("body")
    ).drop("tag")


def run_lines(corpus: DataFrame) -> DataFrame:
    """Lines as the lemma pair and triple jobs take them.

    The line must start with ``<``; ``loc`` runs to the last ``>``; the body is
    the rest, trimmed, and must not be empty.  Tokens follow the ``runs`` rule.
    """
    lines = distinct_lines(corpus).where(F.col("value").startswith("<"))
    tl = tagged_lines(lines, greedy=True)
    tl = tl.withColumn("body", F.regexp_replace("body", "^\\s+|\\s+$", "")).where(F.col("body") != "")
    return tl.withColumn("tokens", tokenize(F.col("body"), "runs"))


def shared_phrases(corpus: DataFrame, size: int = 4) -> DataFrame:
    """``phrase, files, n, locs``: runs of ``size`` consecutive tokens of a line that occur in several files.

    Repeated rows of a line count once.  Most phrases occur in one file only; a first count of hashes drops them
    before any location is moved.
    """
    tokens = run_lines(corpus).where(F.size("tokens") >= size).select("file", "loc", "tokens")
    starts = F.sequence(F.lit(1), F.size("tokens") - size + 1)
    phrases = tokens.select("file", "loc", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("tokens", i, size), " "))).alias("phrase"))
    phrases = phrases.withColumn("key", F.xxhash64("phrase"))
    files = phrases.groupBy("key").agg(F.min("file").alias("least"), F.max("file").alias("most"))
    found = phrases.join(files.where("least < most").select("key"), "key", "left_semi").groupBy("phrase", "file", "loc").agg(F.count("*").alias("n"))
    return (
        found.groupBy("phrase")
        .agg(F.count_distinct("file").alias("files"), F.sum("n").alias("n"), F.collect_list(F.struct("loc", "n")).alias("e"))
        .where("files > 1")
        .select("phrase", "files", "n", F.sort_array(F.flatten(F.transform("e", lambda x: F.array_repeat(x["loc"], x["n"].cast("int"))))).alias("locs"))
    )


def token_lemmas(tokens: DataFrame, dictionary: DataFrame, token: str = "token") -> DataFrame:
    """Each distinct token with ``known`` and the lemmas it stands for.

    A token that is a dictionary key takes the key's lemma list (possibly
    empty, and then it yields nothing downstream); any other token stands for
    itself.
    """
    return lemmatize(tokens.select(token).distinct(), token, dictionary, known=True)


def lemmatize(df: DataFrame, token: str, dictionary: DataFrame, known: bool = False) -> DataFrame:
    """Adds ``lemmas`` (and ``known``) for the ``token`` column by a left join on the dictionary.

    The dictionary is a reference table, so the join normally runs as a
    broadcast hash join (Spark decides from its size at run time) and the big
    side is not shuffled.
    """
    d = dictionary.select(F.col("form").alias(token), F.col("lemmas").alias("_lemmas"))
    out = df.join(d, token, "left").withColumn("lemmas", F.coalesce(F.col("_lemmas"), F.array(F.col(token))))
    if known:
        out = out.withColumn("known", F.col("_lemmas").isNotNull())
        return out.select(token, "known", "lemmas")
    return out.drop("_lemmas")


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition per-line rows into a fixed number of partitions before they fan out.

    Lines are small before co-occurrence expands them by orders of magnitude;
    adaptive execution would otherwise merge them into a few partitions sized
    for their input, leaving the expansion to a few tasks.  An explicit count is
    kept as it is.
    """
    spark = df.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    # Partitioning by a hash of the keys (not the keys themselves) keeps Spark from
    # treating this as the same partitioning the line grouping already produced and
    # dropping it, which would leave that grouping's merged partitions in place.
    return df.repartition(parts, F.xxhash64(*keys))


def _partitions(spark, total: float) -> int:
    """Partitions for ``total`` rows that are made after a shuffle."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")), int(total / PARTITION_ROWS))


def _count_together(
    lines: DataFrame, by: str, fan_out: Column, rows: Callable[[DataFrame, int | None], DataFrame], keys: list[str]
) -> DataFrame:
    """``*keys, n``: sums of ``n`` over the rows that ``rows`` makes of lines, where ``by`` is one of the keys.

    Lines with the same ``by`` move to one partition, and their rows, which are many more, are made and counted there.
    ``fan_out`` estimates how many rows a line gives.  Where a value of ``by`` has more than ``MOST_ROWS``, its rows
    are dealt by their other keys instead.  ``rows`` gets the lines and a number of partitions, or None in that case.
    """
    sizes = lines.groupBy(by).agg(F.sum(fan_out.cast("double")).alias("rows"))
    total, most = sizes.agg(F.coalesce(F.sum("rows"), F.lit(0.0)), F.coalesce(F.max("rows"), F.lit(0.0))).first()
    parts = _partitions(lines.sparkSession, total)
    count = lambda df: df.groupBy(*keys).agg(F.sum("n").alias("n"))
    if most <= MOST_ROWS:
        return count(rows(lines, parts))
    large = F.broadcast(materialize(sizes.where(F.col("rows") > MOST_ROWS).select(by)))  # fewer than there are partitions
    return count(rows(lines.join(large, by, "left_anti"), parts)).unionByName(count(rows(lines.join(large, by, "left_semi"), None)))


def _known_words(lines: DataFrame, dictionary: DataFrame, key=None) -> DataFrame:
    """``token, n, lemma, times``: what each word of the lines stands for, and how often it occurs.

    ``times`` is how often the dictionary lists the lemma for the token.  ``key`` maps a token to its dictionary key.
    """
    tokens = lines.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    known = lemmatize(tokens.withColumn("_key", key("token") if key else F.col("token")), "_key", dictionary)
    return materialize(known.select("token", "n", F.explode("lemmas").alias("lemma")).groupBy("token", "n", "lemma").agg(F.count("*").alias("times")))


def _line_partitions(known: DataFrame) -> int:
    """Partitions that suit all pairs of the lines' words."""
    spark = known.sparkSession
    total = known.agg(F.sum("n")).first()[0] or 0
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")), total // 200_000)


def _line_entries(lines: DataFrame, dictionary: DataFrame, key=None, by: str | None = None, parts: int | None = None) -> tuple[DataFrame, int]:
    """Per line: ``file, loc, mult, e``, and a number of partitions that suits all pairs of the lines' words.

    ``e`` has a struct for each lemma of each distinct token, rare lemmas first: ``held, lemma, token, cnt, times``.
    With ``by``, lines are dealt into ``parts`` partitions by that column.
    """
    known = _known_words(lines, dictionary, key)
    held = known.groupBy("lemma").agg(F.sum("n").alias("held"))
    lexicon = known.join(held, "lemma").groupBy("token").agg(F.collect_list(F.struct("held", "lemma", "times")).alias("lemmas"))
    parts = parts or _line_partitions(known)
    words = lines.select("file", "line_no", "loc", "mult", F.explode(token_counts("tokens")).alias("tc")).select("*", "tc.token", "tc.cnt").drop("tc")
    entry = F.transform("lemmas", lambda x: F.struct(x["held"], x["lemma"], F.col("token"), F.col("cnt"), x["times"]))
    words = words.join(materialize(lexicon), "token")
    words = words.repartition(parts, by) if by else words
    per_line = words.groupBy("file", "line_no", "loc", "mult").agg(F.sort_array(F.flatten(F.collect_list(entry))).alias("e"))
    return per_line, parts


def _line_pair_rows(lines: DataFrame, dictionary: DataFrame, by: str = "w1", parts: int | None = None, only: DataFrame | None = None) -> DataFrame:
    """``file, w1, w2, loc, n`` with each pair of different lemmas in one order only, the rarer lemma first.

    A line moves one row for each of its lemmas, with the lemmas that follow it, to the partition of ``w1``.  Groupings
    that include ``w1`` need no other shuffle, and a common lemma doesn't make its partition large.  Or whole lines
    move to the partition of another column, ``by``, for groupings that include that one.  ``only`` is a small table of
    the lemmas (``lemma``) to pair, if not all.

    Lemmas move as numbers, from rare to common, and get their names back where pairs are made.
    """
    known = _known_words(lines, dictionary)
    parts = parts or _line_partitions(known)
    known = known if only is None else known.join(F.broadcast(only), "lemma", "left_semi")
    held = known.groupBy("lemma").agg(F.sum("n").alias("held")).orderBy("held", "lemma")
    names = materialize(held.select("lemma", F.monotonically_increasing_id().alias("id")))
    lexicon = materialize(known.join(names, "lemma").select("token", "id", "times"))
    near = F.broadcast if lexicon.count() <= MOST_WORDS else lambda df: df

    words = lines.select("file", "line_no", "loc", "mult", F.posexplode(token_counts("tokens")).alias("t", "tc"))
    words = words.select("file", "line_no", "loc", "mult", "t", "tc.token", "tc.cnt").join(near(lexicon), "token")
    words = words.select("file", "line_no", "loc", "mult", F.struct("id", "t", (F.col("cnt") * F.col("times")).alias("c")).alias("x"))
    words = words if by == "w1" else words.repartition(parts, by)
    per_line = words.groupBy("file", "line_no", "loc", "mult").agg(F.sort_array(F.collect_list("x")).alias("e"))

    rows = per_line.select("file", "loc", "mult", "e", F.posexplode("e").alias("i", "a"))
    others = F.filter(F.slice("e", F.col("i") + 2, F.size("e")), lambda b: (b["t"] != F.col("a.t")) & (b["id"] != F.col("a.id")))
    rows = rows.select("file", "loc", "mult", "a", F.explode(F.array(others)).alias("b")).where(F.size("b") > 0)  # exploded, so it is computed once
    counts = F.when(F.exists("b", lambda b: b["c"] != 1), F.transform("b", lambda b: b["c"]))  # mostly null
    rows = rows.select("file", "loc", (F.col("mult") * F.col("a.c")).alias("m"), F.col("a.id").alias("id"), F.transform("b", lambda b: b["id"]).alias("b"), counts.alias("c"))
    rows = rows.join(near(names.withColumnRenamed("lemma", "w1")), "id").drop("id")
    rows = rows.repartition(parts, "w1") if by == "w1" else rows
    rows = rows.select("file", "loc", "w1", "m", "c", F.posexplode("b").alias("k", "id"))
    rows = rows.select("file", "loc", "w1", "id", (F.col("m") * F.coalesce(F.get("c", F.col("k")), F.lit(1))).alias("n"))
    return rows.join(near(names.withColumnRenamed("lemma", "w2")), "id").select("file", "w1", "w2", "loc", "n")


def _lemma_pair_rows(corpus: DataFrame, dictionary: DataFrame) -> DataFrame:
    return _line_pair_rows(run_lines(corpus), dictionary)


def _lemma_pair_counts(corpus: DataFrame, dictionary: DataFrame, by: str) -> DataFrame:
    """``w1, w2, <by>, n``: how often each pair, in one order only, occurs at each location or in each file."""
    rows = lambda lines, parts: _line_pair_rows(lines, dictionary, by if parts else "w1", parts)
    return _count_together(run_lines(corpus), by, F.pow(F.size("tokens"), F.lit(2)) / 2, rows, ["w1", "w2", by])


def both_orders(pairs: DataFrame) -> DataFrame:
    """Every row of ``w1, w2, ...`` and the same with the two words exchanged."""
    rest = [c for c in pairs.columns if c not in ("w1", "w2")]
    orders = F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w1").alias("w2")))
    return pairs.select(F.explode(orders).alias("_pair"), *rest).select("_pair.w1", "_pair.w2", *rest)


def lemma_pairs_by_file(corpus: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``file, w1, w2, n``: occurrences of each ordered pair of different lemmas in every file."""
    return both_orders(_lemma_pair_counts(corpus, dictionary, "file")).select("file", "w1", "w2", "n")


def lemma_associations(corpus: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``w1, w2, lines, lift, log_dice`` for lemmas ``w1 < w2`` that different words of a line stand for.

    ``lift`` compares their shared lines with what chance would give; ``log_dice``, at most 14, with the lines that
    either has, so that common words don't crowd out telling pairs.  Repeated rows and repeats in a line change nothing.

    Each line is first reduced to its distinct lemmas.  A lemma that only one word stands for keeps that word if it is
    ambiguous, as two lemmas of one word make no pair.  Lines move once; then few tasks count pairs, so that each sums
    up many equal ones before they move.
    """
    spark = corpus.sparkSession
    tasks = max(8, spark.sparkContext.defaultParallelism)
    parts = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    words = run_lines(corpus).select("file", "line_no", F.explode(F.array_distinct("tokens")).alias("token"))
    ambiguous = F.when(F.size(F.array_distinct("lemmas")) > 1, F.col("token")).otherwise("").alias("token")
    lemmas = lemmatize(words, "token", dictionary).select("file", "line_no", ambiguous, F.explode("lemmas").alias("lemma"))
    only = F.when((F.min("token") == F.max("token")) & (F.min("token") != ""), F.min("token")).alias("only")
    per_line = lemmas.repartition(parts, "file", "line_no").groupBy("file", "line_no", "lemma").agg(only).groupBy("file", "line_no").agg(F.collect_list(F.struct("lemma", "only")).alias("e"))
    per_line = materialize(per_line.select("e"))
    single = per_line.select(F.explode("e.lemma").alias("w")).groupBy("w").agg(F.count("*").alias("n"))
    a = per_line.coalesce(tasks).select("e", F.explode("e").alias("a"))
    pairs = a.select("a", F.explode("e").alias("b")).where(
        (F.col("a.lemma") < F.col("b.lemma")) & F.coalesce(F.col("a.only") != F.col("b.only"), F.lit(True))
    )
    joint = pairs.groupBy(F.col("a.lemma").alias("w1"), F.col("b.lemma").alias("w2")).agg(F.count("*").alias("lines"))
    counted = joint.join(single.toDF("w1", "n1"), "w1").join(single.toDF("w2", "n2"), "w2")
    total = float(per_line.count())
    return counted.select(
        "w1", "w2", "lines",
        (F.col("lines") * F.lit(total) / (F.col("n1") * F.col("n2").cast("double"))).alias("lift"),
        (F.lit(14.0) + F.log2(2.0 * F.col("lines") / (F.col("n1") + F.col("n2")))).alias("log_dice"),
    )


def lemma_pair_locations(corpus: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``w1, w2, loc, n``: occurrences of each ordered pair of different lemmas per location.

    Every ordered pair of positions whose tokens differ contributes each
    combination of their lemmas with ``l1 != l2``.
    """
    return both_orders(_lemma_pair_counts(corpus, dictionary, "loc"))


def lemma_pairs_once(corpus: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``w1, w2, locs, n`` with each pair in one order only, as both have the same locations; see :func:`both_orders`."""
    return collect_locations(_lemma_pair_rows(corpus, dictionary), ["w1", "w2"])


def lemma_pairs(corpus: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``w1, w2, locs, n`` for every ordered pair of different lemmas sharing a line."""
    return both_orders(lemma_pairs_once(corpus, dictionary))


def locations_of_pairs(corpus: DataFrame, dictionary: DataFrame, pairs: DataFrame) -> DataFrame:
    """The few lemma ``pairs`` given (``w1, w2, n`` and other columns), with ``locs``, their ``n`` sorted locations.

    Lines keep only the lemmas of these pairs and are dealt by location.  A pair so common that its list is large is
    gathered in compact parts, and its whole list is made once, in a task for that pair.
    """
    order = [F.least("w1", "w2").alias("a"), F.greatest("w1", "w2").alias("b")]  # both orders of a pair share one list
    wanted = materialize(pairs.groupBy(*order).agg(F.collect_list(F.struct(*pairs.columns)).alias("pair")))
    only = wanted.select(F.explode(F.array("a", "b")).alias("lemma")).distinct()
    parts = wanted.select("a", "b", F.ceil(F.col("pair")[0]["n"] / CHUNK_LOCATIONS).alias("parts"))
    rows = _line_pair_rows(run_lines(corpus), dictionary, "loc", only=only).select(*order, "loc", "n")
    found = rows.join(F.broadcast(parts), ["a", "b"]).groupBy("a", "b", "parts", "loc").agg(F.sum("n").alias("n"))
    found = found.groupBy("a", "b", F.pmod(F.xxhash64("loc"), "parts").alias("part")).agg(F.collect_list(F.struct("loc", "n")).alias("e"))
    found = found.select("a", "b", F.flatten(F.transform("e", lambda x: F.array_repeat(x["loc"], x["n"].cast("int")))).alias("locs"))
    lists = found.groupBy("a", "b").agg(F.sort_array(F.flatten(F.collect_list("locs"))).alias("locs"))
    return lists.join(F.broadcast(wanted), ["a", "b"]).select(F.explode("pair").alias("pair"), "locs").select("pair.*", "locs")


def _lemma_triple_rows(lines: DataFrame, dictionary: DataFrame, parts: int | None = None) -> DataFrame:
    """``w1, w2, w3, loc, n``, dealt by ``loc`` into ``parts`` partitions if those are given.

    Otherwise they are dealt by their first two lemmas: a line moves one row for each of its pairs, with all lemmas that
    follow, and triples are made where they are grouped.
    """
    pos = lines.select("file", "line_no", "loc", "mult", F.posexplode("tokens").alias("pos", "token"))
    pos = lemmatize(pos, "token", dictionary).where(F.size("lemmas") > 0)
    pos = pos.repartition(parts, "loc") if parts else pos
    per_line = pos.groupBy("file", "line_no", "loc", "mult").agg(
        F.sort_array(F.collect_list(F.struct("pos", "token", "lemmas"))).alias("t")
    )
    per_line = per_line if parts else spread(per_line, ["file", "line_no"])
    a = per_line.select("loc", "mult", "t", F.posexplode("t").alias("i", "a"))
    b = a.select("loc", "mult", "t", "i", "a", F.posexplode(F.slice("t", F.col("i") + 2, F.size("t"))).alias("j", "b")).where(
        F.col("a.token") != F.col("b.token")
    )
    w1 = b.select("loc", "mult", "t", (F.col("i") + F.col("j") + 3).alias("next"), "a", "b", F.explode("a.lemmas").alias("w1"))
    w2 = w1.select("*", F.explode("b.lemmas").alias("w2")).where(F.col("w1") != F.col("w2"))
    later = F.filter(F.slice("t", F.col("next"), F.size("t")), lambda c: (c["token"] != F.col("a.token")) & (c["token"] != F.col("b.token")))
    third = F.filter(F.flatten(F.transform(later, lambda c: c["lemmas"])), lambda w: (w != F.col("w1")) & (w != F.col("w2")))
    rows = w2.select("loc", "mult", "w1", "w2", F.explode(F.array(third)).alias("third")).where(F.size("third") > 0)  # exploded, so it is computed once
    if not parts:
        total = lines.agg(F.sum(_triples_of_line())).first()[0] or 0
        rows = rows.repartition(_partitions(lines.sparkSession, total), "w1", "w2")
    return rows.select("w1", "w2", F.explode("third").alias("w3"), "loc", F.col("mult").alias("n"))


def _triples_of_line() -> Column:
    return F.pow(F.size("tokens"), F.lit(3)) / 6


def lemma_triple_locations(corpus: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``w1, w2, w3, loc, n``: triples of pairwise different lemmas in reading order.

    Positions ``i < j < k`` with pairwise different tokens; every lemma
    combination of the three, in that order, with pairwise different lemmas.
    Positions are generated by exploding suffixes (``slice``), so only the
    triples themselves are produced, never the full cube.
    """
    rows = lambda lines, parts: _lemma_triple_rows(lines, dictionary, parts)
    return _count_together(run_lines(corpus), "loc", _triples_of_line(), rows, ["w1", "w2", "w3", "loc"])


def lemma_triples(corpus: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``w1, w2, w3, locs, n`` for triples of different lemmas in reading order."""
    return collect_locations(_lemma_triple_rows(run_lines(corpus), dictionary), ["w1", "w2", "w3"])


def concordance_locations(corpus: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``lemma, form, loc, n``: where each written form occurs, with each of its lemmas.

    Lines need a complete tag (first ``<`` to first ``>``).  Tokens are the
    ``alpha_lower`` words of the body; a form's lookup key folds j/v.  Forms are
    counted per location first and lemmatised after, once per distinct form.
    ``dictionary`` should be read with ``lowercase=True``.
    """
    lines = tagged_lines(distinct_lines(corpus), greedy=False)
    forms = lines.select("loc", "mult", F.explode(tokenize(F.col("body"), "alpha_lower")).alias("form"))
    per_form = forms.groupBy("form", "loc").agg(F.sum("mult").alias("n")).withColumn("token", fold_jv("form"))
    lex = token_lemmas(per_form, dictionary)
    return per_form.join(lex, "token", "left").select(
        F.explode("lemmas").alias("lemma"), "form", "loc", "n"
    ).groupBy("lemma", "form", "loc").agg(F.sum("n").alias("n"))


def concordance(corpus: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``lemma, form, locs, n``: one row per lemma and written form with all locations."""
    return collect_locations(concordance_locations(corpus, dictionary), ["lemma", "form"])


def _word_lines(corpus: DataFrame) -> DataFrame:
    return tagged_lines(distinct_lines(corpus), greedy=False).withColumn("tokens", tokenize(F.col("body"), "alnum_lower"))


def _pair_concordance_rows(lines: DataFrame, dictionary: DataFrame, by: str = "w1", parts: int | None = None) -> DataFrame:
    """``w1, w2, form1, form2, loc, n`` with each pair in one order only, moved as for the lemma pairs."""
    per_line, parts = _line_entries(lines, dictionary, key=fold_jv, by=None if by == "w1" else by, parts=parts)
    rows = per_line.select("loc", "mult", "e", F.posexplode("e").alias("i", "a"))
    count = lambda b: F.col("mult") * F.col("a.times") * b["times"] * F.col("a.cnt") * (b["cnt"] - F.when(b["token"] == F.col("a.token"), 1).otherwise(0))
    others = F.filter(F.slice("e", F.col("i") + 1, F.size("e")), lambda b: (b["token"] != F.col("a.token")) | (b["cnt"] > 1))
    rows = rows.select("loc", "mult", "a", F.explode(F.array(others)).alias("b")).where(F.size("b") > 0)
    rows = rows.select(
        "loc", F.col("a.lemma").alias("w1"), F.col("a.token").alias("form1"),
        F.col("b.lemma").alias("w2"), F.col("b.token").alias("form2"), F.transform("b", count).alias("n"),
    )
    rows = rows.repartition(parts, "w1") if by == "w1" else rows
    rows = rows.select("loc", "w1", "form1", F.explode(F.arrays_zip("w2", "form2", "n")).alias("b"))
    return rows.select("w1", "b.w2", "form1", "b.form2", "loc", "b.n")


def both_form_orders(pairs: DataFrame) -> DataFrame:
    """Every row of ``w1, w2, form1, form2, ...`` and the same with both words exchanged, unless they are equal."""
    names = ["w1", "w2", "form1", "form2"]
    rest = [c for c in pairs.columns if c not in names]
    other = F.struct(*[F.col(c).alias(name) for c, name in zip(["w2", "w1", "form2", "form1"], names)])
    orders = F.array_distinct(F.array(F.struct(*names), other))
    return pairs.select(F.explode(orders).alias("_pair"), *rest).select(*[f"_pair.{c}" for c in names], *rest)


def pair_concordance_locations(corpus: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``w1, w2, form1, form2, loc, n`` for ordered pairs of positions ``i != j``.

    Tokens are the ``alnum_lower`` words of the body; equal tokens pair too.
    Each distinct form of a line is lemmatised (folded j/v, exact key) before
    pairing, and a pair expands to all lemma combinations, equal lemmas allowed.
    """
    rows = lambda lines, parts: _pair_concordance_rows(lines, dictionary, "loc" if parts else "w1", parts)
    fan_out = F.pow(F.size("tokens"), F.lit(2)) / 2
    return both_form_orders(_count_together(_word_lines(corpus), "loc", fan_out, rows, ["w1", "w2", "form1", "form2", "loc"]))


def pair_concordance_once(corpus: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The pair concordance with each pair in one order only; see :func:`both_form_orders`."""
    return collect_locations(_pair_concordance_rows(_word_lines(corpus), dictionary), ["w1", "w2", "form1", "form2"])


def pair_concordance(corpus: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``w1, w2, form1, form2, locs, n``: locations of every ordered pair of written forms."""
    return both_form_orders(pair_concordance_once(corpus, dictionary))

"""Quality rules with cutoffs whose false rejections are bounded by a test on labelled documents.

A document fails when one of its scores passes the cutoff of that rule in its stratum.  One half of the labelled
good documents puts whole sets of cutoffs in order, from lenient to strict.  On the other half an exact binomial
test tells of each set whether it rejects at most ``max_false_rejection`` of good documents, all rules together.
A set is used only if it and all more lenient ones pass.  In such a fixed order the error probability ``delta``
is not divided among the sets, only among the strata, so the bound holds in all strata at once with probability
``1 - delta``.  A stratum with too few labels gets no cutoffs, and keeps its documents.

Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

#: Characters that separate words: space and 0x09 to 0x0D.
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Scores between 0 and 1 are compared with these cutoffs, strictest first.
CUTOFFS = tuple(i / 20 for i in range(1, 20))
#: Sets of cutoffs from lenient to strict: the share of good documents that each rule may reject by itself, as a part
#: of the whole bound, and how far the cutoff stays above the strictest one of that kind.
LEVELS = ((0.0, 0.3), (0.0, 0.2), (0.0, 0.1), (0.0, 0.05), (0.0, 0.0), (0.1, 0.0), (0.2, 0.0), (0.4, 0.0), (0.6, 0.0), (0.8, 0.0), (1.0, 0.0))
RULES = ("symbols", "shouting", "repeats", "repeated_lines")


def _sorted_repeats(windows: Column) -> Column:
    """Windows with their positions, sorted; empty if no window occurs twice, which settles most texts cheaply."""
    at = F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i")))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(at))


def _repeated_words(ordered: Column) -> Column:
    """Words in windows that stand beside an equal one in the sorted windows."""
    same = lambda x, j: F.coalesce(x["w"] == F.get(ordered, j)["w"], F.lit(False))
    repeated = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
    covered = F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    return F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts about ``text`` to every row of ``docs``; a null text has no words.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_repeat_words`` (words in 3-word windows found twice or more), ``n_shouts``
    (exclamation marks).  Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t\\n\\x0B\\f\\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)
    split = docs.withColumns({"_words": words, "_lines": lines, "_marks": F.regexp_replace(text, f"[^{SYMBOLS}!]+", "")})
    w = F.col("_words")
    windows = F.when(F.size(w) < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.slice(w, 1, F.size(w) - 2), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    )
    counted = split.withColumn("_windows", windows).withColumn("_ordered", _sorted_repeats(F.col("_windows")))
    return counted.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.length(F.translate("_marks", "!", "")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": _repeated_words(F.col("_ordered")),
            "n_shouts": (F.length("_marks") - F.length(F.translate("_marks", "!", ""))).cast("long"),
        }
    ).drop("_words", "_lines", "_marks", "_windows", "_ordered")


def rule_scores(counted: DataFrame) -> DataFrame:
    """``score``: for each of RULES, a share between 0 and 1 of which good text has little."""
    per_word = lambda c: F.least(F.coalesce(F.try_divide(F.col(c), F.col("n_words")), F.lit(0.0)), F.lit(1.0))
    return counted.withColumn(
        "score",
        F.create_map(
            F.lit("symbols"), per_word("n_symbols"),
            F.lit("shouting"), per_word("n_shouts"),
            F.lit("repeats"), per_word("n_repeat_words"),
            F.lit("repeated_lines"), per_word("n_dup_lines"),
        ),
    )


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Log of P(X <= k) for X ~ Binomial(n, p), summed term by term in logarithms, so large n don't underflow."""
    step = lambda i: F.log((n - i + 1) / i) + F.log(F.lit(p / (1 - p)))
    start = n * F.log(F.lit(1 - p))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + step(i)
        high, low = F.greatest(state["total"], term), F.least(state["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    first = F.struct(start.alias("term"), start.alias("total"))
    counts = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k.cast("long"))).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(counts, first, add, lambda s: s["total"])


def ordered_cutoffs(good: DataFrame, max_false_rejection: float) -> DataFrame:
    """``stratum, sets``: a map of cutoffs by rule for each of LEVELS, from the scores of good documents."""
    steps = F.array(*[F.lit(c) for c in CUTOFFS])
    # A score beyond the j lowest cutoffs is a false rejection of each of them; counting by j needs one small row each.
    by_step = (
        good.select("stratum", F.explode("score").alias("rule", "value"))
        .groupBy("stratum", "rule", F.size(F.filter(steps, lambda c: F.col("value") > c)).alias("beyond"))
        .count()
    )
    totals = (
        by_step.select("*", F.posexplode(steps).alias("i", "cutoff"))
        .groupBy("stratum", "rule", "cutoff")
        .agg((F.sum(F.when(F.col("beyond") > F.col("i"), F.col("count")).otherwise(0)) / F.sum("count")).alias("rejected"))
    )
    strictest = lambda share: F.coalesce(F.min(F.when(F.col("rejected") <= share * max_false_rejection, F.col("cutoff"))), F.lit(1.0))
    by_rule = totals.groupBy("stratum", "rule").agg(F.array(*[strictest(share) + F.lit(above) for share, above in LEVELS]).alias("cutoffs"))
    by_stratum = by_rule.groupBy("stratum").agg(F.collect_list(F.struct("rule", "cutoffs")).alias("rules"))
    one_set = lambda i: F.map_from_entries(F.transform("rules", lambda r: F.struct(r["rule"], F.get(r["cutoffs"], i))))
    return by_stratum.select("stratum", F.transform(F.sequence(F.lit(0), F.lit(len(LEVELS) - 1)), one_set).alias("sets"))


def rejected_by(score: Column, cutoffs: Column) -> Column:
    """Whether a score lies beyond its cutoff; false without cutoffs."""
    return F.coalesce(F.exists(F.map_entries(score), lambda e: F.coalesce(e["value"] > cutoffs[e["key"]], F.lit(False))), F.lit(False))


def safe_cutoffs(scored: DataFrame, labels: DataFrame, max_false_rejection: float, delta: float) -> DataFrame:
    """``stratum, cutoffs``: the strictest set of cutoffs by rule that passes the test in each stratum.

    ``scored`` has ``doc_id, stratum, score``; ``labels`` has ``doc_id, quality`` (1: good).  A document with
    several labels counts as good if one of them says so.
    """
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    held = scored.select("doc_id", "stratum", "score").join(good, "doc_id").withColumn("half", F.pmod(F.xxhash64("doc_id"), F.lit(2)))
    sets = ordered_cutoffs(held.where("half = 0"), max_false_rejection)
    # Strata are few, like languages, and may be large, so their sets go to the documents.  Each set rejects what the ones before it do, so a document is counted once, by the number of sets that keep it.
    keeping = F.size(F.filter("sets", lambda cutoffs: ~rejected_by(F.col("score"), cutoffs)))
    by_level = held.where("half = 1").join(F.broadcast(sets), "stratum").groupBy("stratum", keeping.alias("keeping")).count()
    totals = (
        by_level.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(LEVELS) - 1))).alias("level"))
        .groupBy("stratum", "level")
        .agg(F.sum("count").alias("n"), F.sum(F.when(F.col("keeping") <= F.col("level"), F.col("count")).otherwise(0)).alias("k"))
    )
    strata = totals.agg(F.count_distinct("stratum").alias("strata"))
    # Beyond the expected count the test can't pass, so long sums are skipped.
    hopeful = totals.where(F.col("k") <= max_false_rejection * F.col("n")).crossJoin(F.broadcast(strata))
    passed = hopeful.where(binomial_tail(F.col("k"), F.col("n"), max_false_rejection) <= F.log(F.lit(delta) / F.col("strata")))
    # The count of rejected documents only grows with the level, so all levels before the last that passes do too.
    return passed.groupBy("stratum").agg(F.max("level").alias("level")).join(sets, "stratum").select("stratum", F.get("sets", F.col("level")).alias("cutoffs"))


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    delta: float = 0.05,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """``doc_id``, the counts of ``text_statistics``, ``base_failed`` and ``kept`` for every row of ``docs``.

    ``base_failed``: fewer than 50 words, or more than half of the words in repeated windows.  ``kept``: neither
    that nor beyond a cutoff.  Null strata form one stratum.  Repeated rows are judged each for itself.  Without
    labels no cutoff passes, and the base rules decide alone.  Columns named in ``carry`` come along.
    """
    n_words, repeats = F.col("n_words"), F.col("n_repeat_words")
    counted = text_statistics(docs.select("doc_id", *carry, F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "text")).drop("text")
    scored = materialize(rule_scores(counted))
    cutoffs = safe_cutoffs(scored, labels, max_false_rejection, delta)
    judged = scored.join(F.broadcast(cutoffs), "stratum", "left").withColumn(
        "base_failed", (n_words < 50) | (100 * repeats > 50 * n_words)
    )
    return judged.select(
        "doc_id", *carry, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~rejected_by(F.col("score"), F.col("cutoffs"))).alias("kept"),
    )

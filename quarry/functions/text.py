"""String column expressions for corpus and post text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as the line tokenisers understand it: space, tab, LF, CR, FF.
WHITESPACE = "[ \\t\\n\\r\\f]+"
# Java's \s class: the above plus the vertical tab.
JAVA_SPACE = "[ \\t\\n\\x0B\\f\\r]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"
# Lower-case ASCII letters and fold the Latin spellings j -> i and v -> u in one pass.
FOLD_FROM = UPPER + "jv"
FOLD_TO = "abcdefghiiklmnopqrstuuwxyz" + "iu"

TOKEN_MODES = ("whitespace", "alnum", "alnum_lower", "alpha_lower", "runs")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c) -> Column:
    """Lower-case A-Z only; every other character is left as it is."""
    return F.translate(_col(c), UPPER, LOWER)


def fold_spelling(c) -> Column:
    """Lower-case A-Z, then write j as i and v as u."""
    return F.translate(_col(c), FOLD_FROM, FOLD_TO)


def fold_jv(c) -> Column:
    """Write j as i and v as u, leaving case alone (for already lower-cased text)."""
    return F.translate(_col(c), "jv", "iu")


def _split_keep(c: Column, sep: str, keep: str | None) -> Column:
    parts = F.split(c, sep)
    if keep is None:
        return F.filter(parts, lambda t: t != "")
    return F.filter(parts, lambda t: t.rlike(keep))


def tokenize(c, mode: str = "whitespace") -> Column:
    """Split a line into an array of tokens under one of five rules.

    ``whitespace``  split on space, tab, LF, CR, FF; case and punctuation kept.
    ``alnum``       split on whitespace, keep tokens wholly ASCII letters/digits.
    ``alnum_lower`` lower-case, then as ``alnum`` with lower-case letters.
    ``alpha_lower`` lower-case, split, keep tokens wholly ``[a-z]``.
    ``runs``        lower-case A-Z, fold j/v, every maximal ``[a-z0-9]`` run.
    """
    c = _col(c)
    if mode == "whitespace":
        return _split_keep(c, WHITESPACE, None)
    if mode == "alnum":
        return _split_keep(c, JAVA_SPACE, "\\A[a-zA-Z0-9]+\\z")
    if mode == "alnum_lower":
        return _split_keep(F.lower(c), JAVA_SPACE, "\\A[a-z0-9]+\\z")
    if mode == "alpha_lower":
        return _split_keep(F.lower(c), JAVA_SPACE, "\\A[a-z]+\\z")
    if mode == "runs":
        return F.regexp_extract_all(fold_spelling(c), F.lit("[a-z0-9]+"), 0)
    raise ValueError(f"unknown tokenizer mode {mode!r}; expected one of {TOKEN_MODES}")


# A location tag: first '<' up to the first '>' after it, or up to the last '>'.
_TAG_FIRST = "(?s)^[^<]*<([^>]*)>(.*)$"
_TAG_LAST = "(?s)^[^<]*<(.*)>(.*)$"


def split_location(c, greedy: bool = False) -> Column:
    """``struct<loc, body>`` from a ``<location> text`` line.

    ``loc`` is the text strictly between the first ``<`` and the first ``>``
    after it (the last ``>`` when ``greedy``); ``body`` is what follows.  Both
    are null when the line has no complete tag.
    """
    c = _col(c)
    pat = _TAG_LAST if greedy else _TAG_FIRST
    ok = c.rlike(pat)
    return F.struct(
        F.when(ok, F.regexp_extract(c, pat, 1)).alias("loc"),
        F.when(ok, F.regexp_extract(c, pat, 2)).alias("body"),
    )


def client_name(c) -> Column:
    """Posting application from an HTML anchor such as ``<a href="u">App</a>``.

    Removes every ``</a>``, then one trailing ``>``, splits on ``>`` and takes
    the second piece when there is one, else the whole value.
    """
    c = _col(c)
    trimmed = F.regexp_replace(F.regexp_replace(c, "</a>", ""), ">$", "")
    parts = F.split(trimmed, ">")
    return F.when(c.isNull(), None).otherwise(
        F.coalesce(F.get(parts, 1), F.get(parts, 0))
    )


def hashtags(c) -> Column:
    """Distinct lower-cased hashtags of a text: '#' plus a run of [A-Za-z0-9_]."""
    return F.array_distinct(
        F.transform(
            F.regexp_extract_all(_col(c), F.lit("#[A-Za-z0-9_]+"), 0), lambda t: ascii_lower(t)
        )
    )


def has_token(text, term: str) -> Column:
    """True when some whitespace token of ``text`` equals ``term`` ignoring ASCII case."""
    t = term.translate(str.maketrans(UPPER, LOWER))
    return F.array_contains(tokenize(ascii_lower(_col(text)), "whitespace"), F.lit(t))


def render_stripe(m) -> Column:
    """Map ``word -> n`` as ``<w , n>`` entries back to back, keys in code-point order."""
    entries = F.array_sort(F.map_entries(_col(m)))
    return F.array_join(
        F.transform(
            entries,
            lambda e: F.concat(F.lit("<"), e["key"], F.lit(" , "), e["value"].cast("string"), F.lit(">")),
        ),
        "",
    )

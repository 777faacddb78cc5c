"""Group documents whose sets of word n-grams have a high Jaccard similarity, without comparing all pairs.

1. Documents with equal sets form a class, and only one of each takes part in what follows.
2. Every document samples the n-grams whose hashes are low.  A similar pair differs in few n-grams, so most
   of the sample must occur elsewhere.  Documents for which that fails have no partner.
3. The others order their n-grams by frequency, rarest first.  A similar pair shares one within a short
   prefix.  The pair's sizes, the positions of that n-gram and the number of n-grams in each of a few hash
   buckets all bound the possible overlap; pairs that can't reach the threshold are dropped.
4. What remains is verified once for each pair, on the whole sets.

A prefix n-gram that thousands share would give millions of pairs.  So first each of its documents is
compared with the most central one alone.  Documents found to be connected need no comparison with each
other; then pairs are formed across groups, only where both sizes and positions allow a link.  The result
is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm import arrays
from quarry.llm.components import connected_components
from quarry.session import materialize, ship_package

BUCKETS = 16
#: Ratio of the largest to the smallest size in a band of document sizes.
SIZE_BAND = 1.02


def shingle_sets(texts: pa.Array, size: int) -> Iterator[list[np.ndarray]]:
    """Sorted distinct hashes of the ``size``-word n-grams of each text; of all its words if it has fewer."""
    for _, _, data, offsets in arrays.chunks(texts):
        data = arrays.lower_ascii(data)
        starts, ends, at = arrays.word_spans(data, offsets)
        hashes = arrays.SpanHashes(arrays.word_hashes(data, starts, ends))
        counts = np.diff(at)
        # A short text has one window, which ends with it.
        windows = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        first = arrays.ranges(at[:-1], windows)
        owner = np.repeat(np.arange(len(counts)), windows)
        grams = hashes.of(first, np.minimum(first + size, at[owner + 1]))
        order = np.lexsort([grams, owner])
        grams, owner = grams[order], owner[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
        yield np.split(grams[new], np.searchsorted(owner[new], np.arange(1, len(counts))))


def _names(sets: list[np.ndarray]) -> list[pa.Array]:
    """Two numbers that tell sets apart."""
    sums = [(s.sum(dtype=np.uint64), arrays.mix(s).sum(dtype=np.uint64)) for s in sets]
    return [pa.array(arrays.signed(column)) for column in np.array(sums, np.uint64).reshape(-1, 2).T]


def _long_lists(lists: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, lists)]).astype(np.int32), pa.array(arrays.signed(np.concatenate([np.zeros(0, np.uint64), *lists])))
    )


def _enough(overlap: Column, sizes: Column, percent: int) -> Column:
    """Whether sets of these sizes together, with this overlap, have a Jaccard similarity of ``percent`` or more."""
    return (100 + percent) * overlap >= percent * sizes


def _may_link(a: str, b: str, percent: int) -> Column:
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    length = (100 * F.least(n, m)) >= percent * F.greatest(n, m)
    position = _enough(F.least(n - F.col(f"{a}.pos"), m - F.col(f"{b}.pos")), n + m, percent)
    apart = F.aggregate(F.zip_with(f"{a}.buckets", f"{b}.buckets", lambda x, y: F.abs(x - y)), F.lit(0), lambda s, x: s + x)
    return length & position & _enough((n + m - apart) / 2, n + m, percent)


def group_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Words are what white space divides, A-Z in lower case.  Two documents link when their n-gram sets have a
    Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the smallest ``doc_id`` that links
    lead to.  A text without words, or null, has no n-grams and links with nothing.  Rows that share a
    ``doc_id`` count as linked.  A row without ``doc_id`` gets the component of rows with an equal set, or null.
    Other columns are ignored, and an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    share = min(1.0, 1.5 * (1 - percent / 100))

    limit = np.uint64(int(share * (2**64 - 1)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.parts(batches):
            sets = [s for part in shingle_sets(batch.column("text"), words) for s in part]
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, *_names(sets)], ["doc_id", "n", "h1", "h2"])

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.parts(batches):
            sets = [s for part in shingle_sets(batch.column("text"), words) for s in part]
            low = [s[: np.searchsorted(s, limit, "right")] for s in sets]
            owner = np.repeat(np.arange(len(sets)), [len(s) for s in low])
            grams = pa.array(arrays.signed(np.concatenate([np.zeros(0, np.uint64), *low])))
            yield pa.RecordBatch.from_arrays([_names(sets)[0].take(pa.array(owner)), grams], ["h1", "gram"])

    described = materialize(docs.mapInArrow(describe, "doc_id long, n long, h1 long, h2 long"))
    classes = described.where("n > 0").groupBy("h1", "h2").agg(
        F.min("doc_id").alias("rep"), F.first("n").alias("n"), F.count("*").alias("copies")
    )
    classes = materialize(classes)
    differ = F.floor(F.col("n") * (100 - percent) / 100)
    sampled = classes.where("rep IS NOT NULL").where((differ > 0) | (F.floor(F.col("n") * 100 / percent) > F.col("n")))
    # Equal sets share a name, so an n-gram under two names occurs in different sets.
    same = Window.partitionBy("gram")
    counted = (
        docs.mapInArrow(sample, "h1 long, gram long")
        .select("h1", (F.min("h1").over(same) < F.max("h1").over(same)).alias("shared"))
        .groupBy("h1")
        .agg(F.count("*").alias("size"), F.count_if("shared").alias("found"))
    )
    hopeful = (
        sampled.join(counted, "h1", "left")
        .where(F.coalesce(F.col("found") >= F.col("size") - F.col("copies") * differ, F.lit(True)))
        .select(F.col("rep").alias("doc_id"))
        .distinct()
    )

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.parts(batches):
            sets = [s for part in shingle_sets(batch.column("text"), words) for s in part]
            buckets = [np.bincount((s % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS).astype(np.int32) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), _long_lists(sets), pa.array(buckets, pa.list_(pa.int32()))], ["id", "grams", "buckets"]
            )

    sets = materialize(docs.join(hopeful, "doc_id").mapInArrow(collect_sets, "id long, grams array<long>, buckets array<int>"))
    postings = materialize(_prefixes(sets, percent))
    edges = _linked_pairs(sets, postings, percent)
    by_class = classes.join(connected_components(edges), F.col("rep") == F.col("node"), "left").select(
        "h1", "h2", F.coalesce("component", "rep").alias("component")
    )
    return described.join(by_class, ["h1", "h2"], "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component")).alias("component_id"),
    )


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``gram, doc (id, n, pos, buckets)`` for the n-grams in each document's prefix that occur elsewhere too."""
    grams = sets.select("id", F.explode("grams").alias("gram"))
    common = grams.withColumn("df", F.count("*").over(Window.partitionBy("gram"))).where("df > 1")
    ordered = common.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("df", "gram"))).alias("common"))
    # Sizes are taken before the join, so that it moves no sets.
    sizes, n = sets.select("id", F.size("grams").cast("long").alias("n"), "buckets"), F.col("n")
    # N-grams of one document alone are the rarest: they fill the first places and match nothing.
    alone = n - F.size("common")
    prefix = n - F.ceil(n * percent / 100) + 1 - alone
    placed = sizes.join(ordered, "id").where(prefix > 0).select(
        "id", "n", "buckets", alone.alias("alone"), F.posexplode(F.slice("common", F.lit(1), prefix.cast("int"))).alias("at", "c")
    )
    return placed.select(F.col("c.gram").alias("gram"), F.struct("id", "n", (F.col("alone") + F.col("at")).alias("pos"), "buckets").alias("doc"))


def _linked_pairs(sets: DataFrame, postings: DataFrame, percent: int) -> DataFrame:
    """Enough links ``a, b`` to connect whatever is connected."""
    # Where a shared n-gram is nearly the first of a document's order, the document has little of its own: it is central.
    central = F.min_by("doc", F.struct("doc.pos", F.xxhash64("doc.id"))).alias("other")
    stars = postings.join(postings.groupBy("gram").agg(central), "gram").where("doc.id <> other.id")
    groups = materialize(connected_components(materialize(_verified(stars, sets, percent))))
    grouped = postings.join(groups, F.col("doc.id") == F.col("node"), "left").select(
        "gram", "doc", F.coalesce("component", "doc.id").alias("group")
    )
    main = (
        grouped.groupBy("gram", "group").count()
        .groupBy("gram").agg(F.max_by("group", F.struct("count", "group")).alias("main"), F.count("*").alias("groups"))
        .where("groups > 1")
    )
    across = _verified(_across_groups(grouped.join(main.drop("groups"), "gram"), percent), sets, percent)
    return groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(across)


def _across_groups(postings: DataFrame, percent: int) -> DataFrame:
    """``doc, other`` for postings of one n-gram in different groups whose sizes and positions allow a link.

    A posting bounds the size of a partner.  So the smaller document asks for every band of sizes its partner may
    have, the larger one likewise, and they meet only where both agree.  Members of an n-gram's main group don't
    meet each other at all.
    """
    n = F.col("doc.n")
    most = F.floor((n - F.col("doc.pos")) * (100 + percent) / percent) - n
    band = lambda size: F.floor(F.log(size) / F.log(F.lit(SIZE_BAND))).cast("int")
    bands = lambda low, high: F.explode(F.when(low <= high, F.sequence(band(low), band(high))))
    is_main = F.col("group") == F.col("main")
    small = postings.select("gram", "doc", "group", is_main.alias("meets_rest"), band(n).alias("low"), bands(n, most).alias("high"))
    large = postings.select(
        "gram", F.col("doc").alias("other"), F.col("group").alias("other_group"), is_main.alias("other_main"), band(n).alias("high"),
        bands(F.greatest(F.ceil(n * percent / 100), F.lit(1)), F.least(most, n)).alias("low"),
    ).select("*", F.explode(F.when(F.col("other_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))).alias("meets_rest"))
    return small.join(large, ["gram", "low", "high", "meets_rest"]).where("group <> other_group")


def _verified(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of ``candidates`` (``doc, other``) that link, each compared once on its whole sets."""
    pairs = (
        candidates.where(_may_link("doc", "other", percent))
        .select(F.least("doc.id", "other.id").alias("a"), F.greatest("doc.id", "other.id").alias("b"))
        .distinct()
    )
    side = lambda name: sets.select(F.col("id").alias(name), F.col("grams").alias(f"{name}_grams"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    overlap = F.size(F.array_intersect("a_grams", "b_grams"))
    return both.where(_enough(overlap, F.size("a_grams") + F.size("b_grams"), percent)).select("a", "b")

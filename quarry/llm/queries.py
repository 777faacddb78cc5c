"""Ready-made runs of the operators over the tables ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import collocations, decontaminate, line_dedup, packing, private_data, quality, repeated_bytes, repeated_words, similar_documents, token_counts, toxicity, whitening
from quarry.llm.vocabulary import read_vocabulary
from quarry.session import table

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_PIECES = "word_bpe_49k.json"


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document by line."""
    return token_counts.count_section_tokens(table(spark, data_dir, "documents"), read_vocabulary(BYTE_RANKS))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 4,096 tokens, with a checksum of each piece's ids."""
    packed = packing.pack_documents(table(spark, data_dir, "documents"), read_vocabulary(WORD_PIECES), end_id=2)
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern finds, and all spans as text."""
    docs = table(spark, data_dir, "documents")
    found = private_data.find_private_data(docs, private_data.train_field(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in private_data.KINDS[:4]],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != private_data.KINDS[4])), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts about every document and whether the quality rules keep it."""
    return quality.judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has in the same order."""
    return line_dedup.remove_shared_lines(table(spark, data_dir, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and how much of it is there."""
    return decontaminate.find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents.group_similar(table(spark, data_dir, "documents"), words=3, percent=90)


def documents_without_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without sequences of 50 words that an earlier one has; a digest stands for the rest of the text."""
    left = repeated_words.remove_repeated_words(table(spark, data_dir, "documents"), size=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without strings of 200 bytes found twice; a digest stands for the rest of the text."""
    left = repeated_bytes.remove_repeated_bytes(table(spark, data_dir, "documents"), size=200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256"))


def telling_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of every language whose words occur together far more often than apart."""
    return collocations.mine_collocations(table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen main components of every embedding, scaled to unit variance, one row for each."""
    vectors = table(spark, data_dir, "embeddings")
    fitted = whitening.fit_whitening(vectors, components=16)
    white = whitening.whiten_vectors(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("component", "whitened"))
    explained = fitted.explained.tolist() if fitted else []
    return white.select(
        "vec_id",
        (F.col("component") + 1).alias("component"),
        F.lit(fitted.n if fitted else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(explained).cast("array<double>"), "component").alias("explained"),
        F.lit(fitted.identity_error if fitted else 0.0).alias("identity_error"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic; a quarter of all ids is held out from training, to measure by."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    network = toxicity.train_network(docs, table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, network)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns what the next one gets, written as Parquet and read
again in between.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontaminate import find_contamination
from quarry.llm.line_dedup import remove_shared_lines
from quarry.llm.packing import pack_documents
from quarry.llm.quality import judge_quality
from quarry.llm.queries import WORD_PIECES
from quarry.llm.similar_documents import group_similar
from quarry.llm.vocabulary import read_vocabulary
from quarry.session import table, work_path


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    hashed = docs.withColumn("_hash", F.xxhash64("text"))
    verdicts = judge_quality(hashed, table(spark, data_dir, "labels"), carry=("_hash",)).where("kept")
    kept = verdicts.select(F.col("doc_id").alias("_id"), F.col("_hash").alias("_kept_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_kept_hash"))
    return hashed.join(kept, same, "left_semi").select(*docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines they share with earlier ones; those of which nothing is left go."""
    cut = remove_shared_lines(docs).where("n_removed = 0 OR trim(text) <> ''")
    lengths = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return cut.withColumns(lengths).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, and rows without an id."""
    first = group_similar(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id IS NULL"))


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; rows are told apart by id and text, as ids may be null or repeated."""
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    leaks = find_contamination(keyed.select(F.col("_row").alias("doc_id"), "text"), table(spark, data_dir, "benchmark"))
    return keyed.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of at most 4,096 tokens."""
    return pack_documents(docs, read_vocabulary(WORD_PIECES), end_id=2)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_shared_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, data_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        path = work_path(spark, f"corpus-pipeline-{n}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

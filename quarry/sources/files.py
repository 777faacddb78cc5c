"""File sources and sinks: lines, CSV, XML, JSON records, keyed text and archives."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, paths, skip_empty: bool = True) -> DataFrame:
    """Lines of one or more text files or folders as ``value``; exactly empty lines dropped."""
    df = spark.read.text(paths)
    return df.where(F.col("value") != "") if skip_empty else df


def safe_name(name: str) -> str:
    """A column name with spaces and punctuation turned into underscores."""
    return re.sub(r"[^0-9A-Za-z_]", "_", name.strip())


def read_csv(spark: SparkSession, path: str, schema=None, infer: bool = True) -> DataFrame:
    """A headed CSV: ``NA`` and empty cells are missing, doubled quotes escape,
    and names with spaces or punctuation get underscores."""
    reader = spark.read.option("header", True).option("nullValue", "NA").option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    df = reader.csv(path)
    return df.toDF(*[safe_name(c) for c in df.columns])


def write_csv(df: DataFrame, path: str, row_id: str | None = None, mode: str = "error") -> str:
    """Write a headed CSV with ``NA`` for missing values; optionally a leading row id.

    The row id is the 1-based position in the given order key (``row_id`` names
    the column to order by) and is computed without a global single-task window.
    """
    out = df
    if row_id is not None:
        from quarry.operators.positions import with_positions

        out = with_positions(df, [row_id], name="row").select("row", *df.columns)
    (
        out.write.mode(mode)
        .option("header", True)
        .option("nullValue", "NA")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_xml(spark: SparkSession, path: str, row_tag: str, flatten: bool = True) -> DataFrame:
    """One row per ``row_tag`` element, one string column per child; no type inference.

    Type inference stays off so ``007`` stays ``007``.  With ``flatten``,
    nested children become ``parent_child`` columns.
    """
    df = (
        spark.read.option("rowTag", row_tag)
        .option("inferSchema", False)
        .option("ignoreSurroundingSpaces", False)
        .xml(path)
    )
    if not flatten:
        return df

    def cols(schema: T.StructType, prefix: str = ""):
        for f in schema.fields:
            name = f"{prefix}{f.name}"
            if isinstance(f.dataType, T.StructType):
                yield from cols(f.dataType, f"{name}.")
            else:
                yield F.col(f"`{name}`" if "." not in name else name).alias(name.replace(".", "_"))

    return df.select(*cols(df.schema))


def write_keyed_text(df: DataFrame, path: str, keys: list[str], value: str, mode: str = "error", compression: str = "none") -> str:
    """Part files of ``key1 key2<TAB>value`` lines, sorted by key within each file.

    Array values are written as tags, ``<a> <b>``, since locations may hold spaces but never a ``>``.
    """
    v = F.col(value)
    vt = dict(df.dtypes)[value]
    if vt.startswith("array"):
        v = F.array_join(F.transform(v, lambda x: F.concat(F.lit("<"), x.cast("string"), F.lit(">"))), " ")
    line = F.concat(F.concat_ws(" ", *[F.col(k).cast("string") for k in keys]), F.lit("\t"), v.cast("string"))
    df.select(*keys, line.alias("value")).sortWithinPartitions(*keys).select("value").write.mode(mode).option("compression", compression).text(path)
    return path


def read_keyed_counts(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Read back ``key1 key2<TAB>n`` lines written by :func:`write_keyed_text`."""
    raw = spark.read.text(path)
    parts = F.split("value", "\t")
    ks = F.split(parts[0], " ")
    return raw.select(*[ks[i].alias(k) for i, k in enumerate(keys)], parts[1].cast("bigint").alias("n"))


def utc_date(ts_col: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int"))


def append_archive(df: DataFrame, path: str, ts_col: str = "collected_at", date_col: str = "collect_date") -> None:
    """Append rows to a Parquet archive partitioned by the UTC date of ``ts_col``."""
    df.withColumn(date_col, utc_date(ts_col)).write.mode("append").partitionBy(date_col).parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Load an archive written by :func:`append_archive`; partition pruning applies to its date."""
    return spark.read.parquet(path)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Newline-delimited JSON records read with a declared schema (no inference pass)."""
    return spark.read.schema(schema).json(path)


def flatten_records(df: DataFrame, sep: str = "_") -> DataFrame:
    """Nested struct columns as flat ``parent_child`` columns."""

    def cols(schema: T.StructType, path: list[str]):
        for f in schema.fields:
            p = path + [f.name]
            if isinstance(f.dataType, T.StructType):
                yield from cols(f.dataType, p)
            else:
                c = F.col(p[0])
                for part in p[1:]:
                    c = c.getField(part)
                yield c.alias(sep.join(p))

    return df.select(*cols(df.schema, []))


def query_tables(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """SQL text over named DataFrames: ``{name}`` placeholders refer to ``tables``.

    The result is a lazy DataFrame that composes with further operators.
    """
    return spark.sql(sql, **tables)

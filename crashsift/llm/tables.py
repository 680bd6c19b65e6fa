"""Helpers for projecting, materializing and filtering document tables."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.operators.selection import column_named
from crashsift.sources.files import create_scratch_dir


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, the format that tasks read."""
    return F.col("text").cast("string").cast("binary").alias("text")


def row_key() -> Column:
    """Build a composite key of id and text hash to distinguish rows with null or duplicate ids."""
    return F.struct(
        doc_id(), F.xxhash64(F.col("text").cast("string")).alias("text_hash")
    )


def pack_other_columns(docs: DataFrame, *excluded: str) -> Column:
    """Pack all columns except ``excluded`` into a struct to avoid collisions with working columns."""
    columns = (name for name in docs.columns if name.lower() not in excluded)
    return F.struct(*map(column_named, columns)).alias("others")


def unpack_other_columns(df: DataFrame) -> DataFrame:
    """Flatten the ``others`` struct from `pack_other_columns`, placing its fields first."""
    return df.select("others.*", *df.drop("others").columns)


def drop_rows_by_key(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose `row_key` appears in the ``key`` column of ``rejected``."""
    keys = hint_shuffle_hash(materialize(rejected.select("key").distinct()))
    return docs.join(keys, row_key() == keys["key"], "left_anti")


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint, for a smaller join side that still grows with the corpus.

    Neither side is broadcast or sorted, and the query plan is the same at any data size.
    """
    return df.hint("shuffle_hash")


def materialize(df: DataFrame, staging_dir: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage so that it survives executor loss, then read it back.

    If ``staging_dir`` is omitted, the data is kept for the lifetime of the application.
    """
    spark = df.sparkSession
    path = f"{staging_dir or create_scratch_dir(spark, 'corpus')}/{uuid.uuid4().hex}"
    # Small row groups let many tasks read the table in parallel.
    df.write.option("parquet.block.size", 16 * 2**20).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)

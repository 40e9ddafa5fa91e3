"""Row keys for document tables, and joins that select or drop rows by key.

Operators work on narrow tables and join back to the texts only at the end. The join key combines
the document ID with a hash of its text, so null or duplicate IDs never conflate different texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremart.operators.joins import is_broadcastable, split_by_key_bitmap

ORIGIN_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def origin() -> Column:
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "origin"
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``origin`` key and ``text``, with null texts replaced by empty strings."""
    return docs.select(origin(), text_or_empty().alias("text"))


def wrap_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest all columns in the struct ``whole`` to avoid name collisions."""
    return docs.select(key, F.struct("*").alias("whole"))


def prefiltered_join(
    df: DataFrame, lookup_df: DataFrame, key: str = "origin"
) -> DataFrame:
    """Join the wide ``df`` to the materialized ``lookup_df``, shuffling few unmatched rows."""
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), key)
    return split_by_key_bitmap(df, lookup_df.select(key))[0].join(lookup_df, key)


def prefiltered_anti_join(
    df: DataFrame, exclude_df: DataFrame, key: str = "origin"
) -> DataFrame:
    """Anti join the wide ``df`` to the materialized ``exclude_df``, shuffling few retained rows."""
    keys = exclude_df.select(key)
    if is_broadcastable(keys):
        return df.join(F.broadcast(keys), key, "left_anti")
    candidate_df, unmatched_df = split_by_key_bitmap(df, keys)
    # Use a left join because Catalyst would push an anti join below the bitmap filter.
    flagged_df = candidate_df.join(
        keys.distinct().withColumn("_unwanted", F.lit(True)), key, "left"
    )
    return unmatched_df.unionByName(
        flagged_df.filter("_unwanted IS NULL").drop("_unwanted")
    )

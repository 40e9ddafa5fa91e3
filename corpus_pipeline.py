"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a session, the previous stage's output, and the corpus directory containing the
labels and benchmark. The first four stages only filter rows and leave all columns unchanged. They
treat null text as empty and return an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.llm import drop_copies, drop_leaks, drop_near_copies, drop_toxic
from hiremart.llm.queries import read_table, build_source_mix, build_toxicity_model
from hiremart.llm.words import word_count
from hiremart.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled ones; no-op without labels."""
    return drop_toxic(docs, build_toxicity_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at 80% five-word shingle similarity and keep one row with the smallest id."""
    return drop_near_copies(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased benchmark item."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of the word count.

    Each row appears once per ``copy``, with the source it was sampled for in ``drawn_for``.
    Existing columns with these two names are overwritten.
    """
    return build_source_mix(docs, word_count(F.col("text"))).sample(
        docs, F.array("source")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Queries that run each operator with production parameters on a full table of a corpus folder.

The folder holds ``documents.parquet`` (doc_id, text, source), ``labels.parquet`` (doc_id, toxic),
``benchmark.parquet`` (item_id, text) and ``pages.parquet`` (page_id, url). The results are audit
tables: one narrow row per input row, with digests in place of texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import cycle, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hiremart.llm.chat import (
    to_record_batches,
    format_conversations,
    read_conversations,
    iter_records,
    section,
)
from hiremart.llm.collisions import Resemblance
from hiremart.llm.copies import find_copies
from hiremart.llm.decontamination import find_leaks
from hiremart.llm.documents import prefiltered_join, prefiltered_anti_join
from hiremart.llm.flow import Source
from hiremart.llm.language_model import score_language
from hiremart.llm.mixing import Mix, plan_mix
from hiremart.llm.near_copies import find_near_copies
from hiremart.llm.repeats import remove_repeats
from hiremart.llm.secret_examples import BASE_PATTERNS
from hiremart.llm.secrets import TAGGED, find_secrets, fit_secret_tagger
from hiremart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from hiremart.llm.urls import judge_urls
from hiremart.llm.words import word_count
from hiremart.sources.scratch import materialize

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
REPEAT_WINDOW = 35
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MIX_REPEATS = 2

_CONVERSATION_DIGESTS = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(n_buckets: int) -> Column:
    """Flag about one in ``n_buckets`` documents as held out from training, by hashing their id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_buckets == 0


def build_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Fit a toxicity model on the folder's labels, holding out 20% of them."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, folder, "labels").where(~held_out(5))
    )


def build_source_mix(docs: DataFrame, size: Column) -> Mix:
    """Plan a mix that assigns ``SOURCE_WEIGHTS`` round-robin to the sorted sources."""

    def assign_weights(sources: Sequence[Source]) -> dict[Source, int]:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return plan_mix(
        docs, F.array("source"), size, assign_weights, MIX_VOLUME, MIX_REPEATS
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_toxicity(docs, build_toxicity_model(docs, folder)).select(
        "doc_id",
        held_out(5).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and maximum leaked share."""
    docs = read_table(spark, folder, "documents")
    leaks = find_leaks(docs, read_table(spark, folder, "benchmark"))
    leak_stats = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n"), F.max("share").alias("share")
    )
    return (
        docs.select("doc_id")
        .join(leak_stats, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n IS NOT NULL AS contaminated",
            "coalesce(n, 0) AS n_items",
            "coalesce(share, 0) AS leaked_share",
        )
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words removed as repeated passages, and hash the remaining text."""
    cleaned = remove_repeats(read_table(spark, folder, "documents"), REPEAT_WINDOW)
    normalised_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalised_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["host", "path", "verdict"])
    )
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rules).drop("url")


def _digest_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for conv_id, parts in groupby(iter_records(batches), lambda part: part["conv_id"]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            turns_hash.update(
                "".join(f"{t['role']}\n{t['text']}\n" for t in part["turns"]).encode()
            )
            loss_hash.update(part["loss_text"].encode())
            n_turns += len(part["turns"])
            loss_chars += len(part["loss_text"])
            formatted_chars += part["n_chars"]
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        yield dict(zip(_CONVERSATION_DIGESTS.names, values))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, parse them back, and hash each conversation's turns and loss text.

    SHA-256 is sequential, so the parts of a conversation stream through one task, in order. Most
    conversations fit in one section and are hashed by the task that formats them. Only the parts
    of multi-section conversations are shuffled a second time.
    """
    schema = _CONVERSATION_DIGESTS
    turns = turns.select(
        "conv_id", "turn", "role", "text", F.struct("conv_id").alias("key")
    )
    sections = turns.groupBy("key").agg(
        (F.min(section()) < F.max(section())).alias("several")
    )
    multi_section_keys = materialize(sections.where("several").select("key"))
    single_section, multi_section = (
        read_conversations(format_conversations(subset, learn_to_stop=False))
        for subset in (
            prefiltered_anti_join(turns, multi_section_keys, "key"),
            prefiltered_join(turns, multi_section_keys, "key"),
        )
    )
    repartitioned = multi_section.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return single_section.union(repartitioned).mapInArrow(
        lambda batches: to_record_batches(_digest_conversations(batches), schema),
        from_arrow_schema(schema),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring ASCII case."""
    results = find_copies(spark, f"{folder}/documents.parquet")
    return results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest", "locator"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as kind:start:end, and count and hash base pattern matches."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    count_exprs = (
        f"bigint(size(filter(secrets, s -> s.kind = '{k}'))) AS n_{k}"
        for k in BASE_PATTERNS
    )
    base_spans = F.filter("secrets", lambda span: span.kind != TAGGED)
    return find_secrets(docs, fit_secret_tagger(docs)).select(
        "doc_id",
        *map(F.expr, count_exprs),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words ``build_source_mix`` samples per document, with source size and target."""
    docs = read_table(spark, folder, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    mix = build_source_mix(doc_sizes, F.col("size"))
    sampled = mix.draw(doc_sizes, F.array("source"))
    sources = F.broadcast(mix.sources.withColumnRenamed("source", "name"))
    return sampled.join(sources, F.expr("source <=> name")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(drawn_for) AS taken",
        "source",
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the documents."""
    scores = score_language(read_table(spark, folder, "documents"), ~held_out(10))
    return scores.select(
        "doc_id", (~F.col("learned")).alias("held_out"), *scores.columns[2:]
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles."""
    docs = read_table(spark, folder, "documents")
    return find_near_copies(docs, Resemblance(shingle_words=4)).drop("origin")

"""Perplexity scoring with a hierarchical Pitman-Yor n-gram model trained on the corpus itself.

Follows Teh ("A Hierarchical Bayesian Language Model based on Pitman-Yor Processes", 2006). No word
or n-gram is pruned, so the model is as large as the corpus and stays distributed. The corpus is
stored in **blocks**, and a shuffle gives each block the corpus-wide sums for just its own n-grams.
A Gibbs sweep resamples all table counts in parallel, given the previous sweep's totals, and then
re-aggregates those totals. Scores average the predictive probabilities of several sweeps.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremart.llm.arrays import lengths_to_offsets, list_parent_indices, ranges
from hiremart.llm.documents import text_or_empty
from hiremart.llm.franchise import (
    END,
    RESERVED,
    ROOT,
    START,
    Franchise,
    PitmanYorPrior,
    SeatingCounts,
    link_ngrams,
)
from hiremart.llm.tallies import (
    COUNTER_SCHEMA,
    pack_ints,
    partition_counters,
    unpack_replies,
    aggregate_counters,
    unpack_ints,
)
from hiremart.llm.words import chunk_batches, split_words
from hiremart.operators.frames import union_all
from hiremart.sources.scratch import brief_scratch, materialize

# Priors for unigrams and bigrams, respectively.
BIGRAM_PRIORS = (PitmanYorPrior(0.7, 10.0), PitmanYorPrior(0.9, 10.0))
# Additive smoothing constant for the unigram baseline.
BASELINE_SMOOTHING = 0.1

_NGRAM_COLUMNS = ["block", "single", "restaurants", "parents"]
_TEXT_COLUMNS = ["block", "single", "tokens", "doc_ids", "learned"]
_BLOCK_SCHEMA = """single binary, restaurants array<binary>, parents array<binary>, counts binary,
    n_grams bigint, n_inner bigint, tokens binary, doc_ids array<bigint>, learned array<boolean>"""
_SCORE_SCHEMA = """doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
    base_score double, score double"""

Batches = Iterator[pa.RecordBatch]


def _build_block(chunks: list[tuple], order: int) -> pa.RecordBatch:
    """Build one ``_BLOCK_SCHEMA`` row from chunks of (rows, word keys, word counts)."""
    rows, keys, counts = zip(*chunks)
    rows = pa.Table.from_batches(rows)
    counts = np.concatenate(counts)
    word_ids, words = pd.factorize(np.concatenate(keys))
    unigrams = np.append(np.array(RESERVED, np.uint64), words)
    offsets = lengths_to_offsets(counts + 2)
    tokens = np.full(offsets[-1], END)
    tokens[offsets[:-1]] = START
    tokens[ranges(offsets[:-1] + 1, counts)] = word_ids + len(RESERVED)

    restaurants, parents, ngram_ids = link_ngrams(tokens, len(unigrams), order)
    parent = np.concatenate([np.full(len(unigrams), ROOT), *parents])
    train_ids = ngram_ids[
        np.repeat(rows["learned"].to_numpy(), counts + 2) & (tokens != START)
    ]
    occurrences = np.zeros(len(parent), np.int64)
    for _ in range(order + 1):
        occurrences += np.bincount(train_ids, minlength=len(parent))
        train_ids = parent[train_ids]
    block = {
        "single": [unigrams.tobytes()],
        "restaurants": [[pack_ints(ids) for ids in restaurants]],
        "parents": [[pack_ints(ids) for ids in parents]],
        "counts": [pack_ints(occurrences)],
        "n_grams": [len(parent)],
        "n_inner": [len(parent) - len(parents[-1])],
        "tokens": [pack_ints(tokens)],
        "doc_ids": pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.int64())),
        "learned": [rows["learned"].to_pylist()],
    }
    return pa.record_batch(block)


def _build_blocks(batches: Batches, order: int, block_tokens: int) -> Batches:
    chunks, n_tokens = [], 0
    for batch in chunk_batches(batches):
        words = split_words(batch["text"], fold=True)
        # take() copies the rows, so the batch's text buffers can be freed.
        rows = batch.drop_columns("text").take(np.arange(len(batch)))
        chunks.append((rows, words.keys(), words.counts))
        n_tokens += len(words.start) + 2 * len(batch)
        if n_tokens >= block_tokens:
            yield _build_block(chunks, order)
            chunks, n_tokens = [], 0
    if n_tokens:
        yield _build_block(chunks, order)


@dataclass(frozen=True)
class _BlockSampler:
    """Runs each sampler step on a block, given its aggregated ``replies`` from earlier steps.

    Step 0 counts n-gram occurrences. Step 1 initializes every dish with one table, and each later
    step is a Gibbs sweep. Only a dish's leader block adds it to the totals.
    """

    priors: Sequence[PitmanYorPrior]
    seed: int
    gram_shards: int
    inner_shards: int

    def _franchise(self, block: dict) -> Franchise:
        links = (
            [unpack_ints(packed) for packed in block[name]]
            for name in ("restaurants", "parents")
        )
        return Franchise.of(
            np.frombuffer(block["single"], np.uint64), *links, self.priors
        )

    def _counts(self, franchise: Franchise, replies: pa.Table) -> np.ndarray:
        return unpack_replies(
            replies.filter(pc.field("step") == 0), franchise.keys, self.gram_shards
        )

    def _totals(
        self, franchise: Franchise, replies: pa.Table, step: int
    ) -> SeatingCounts:
        step_replies = replies.filter(pc.field("step") == step)
        keys = franchise.keys[: franchise.n_inner]
        return SeatingCounts(
            *unpack_replies(step_replies, keys, self.inner_shards)[:-1]
        )

    def count(self, batches: Batches) -> Batches:
        for batch in batches:
            for row_idx in range(len(batch)):
                (block,) = batch.slice(row_idx, 1).to_pylist()
                keys = self._franchise(block).keys
                counts = [unpack_ints(block["counts"])]
                yield from partition_counters(
                    block["block"], keys, counts, self.gram_shards
                ).to_batches()

    def sweep(self, step: int, block: dict, replies: pa.Table) -> pa.Table:
        franchise = self._franchise(block)
        counts, is_leader = self._counts(franchise, replies)
        counts *= is_leader
        tables = np.minimum(counts, 1)
        if step > 1:
            prev_totals = self._totals(franchise, replies, step - 1)
            customers = franchise.customers(counts, prev_totals)
            tables = is_leader * franchise.reseat(
                customers, prev_totals, self.seed << 16 | step
            )
        keys = franchise.keys[: franchise.n_inner]
        return partition_counters(
            block["block"], keys, franchise.totals(counts, tables), self.inner_shards
        )

    def score(self, steps: range, block: dict, replies: pa.Table) -> pa.Table:
        tokens = unpack_ints(block["tokens"])
        unigrams = np.frombuffer(block["single"], np.uint64)
        *links, ngram_ids = link_ngrams(tokens, len(unigrams), len(self.priors))
        franchise = Franchise.of(unigrams, *links, self.priors)
        counts, _ = self._counts(franchise, replies)
        probs = np.zeros(len(counts))
        for step in steps:
            # Replaying the sweep is cheaper than storing the table counts of every dish.
            prev_totals, totals = (
                self._totals(franchise, replies, s) for s in (step - 1, step)
            )
            customers = franchise.customers(counts, prev_totals)
            tables = franchise.reseat(customers, prev_totals, self.seed << 16 | step)
            seating = prev_totals._replace(tables=totals.tables)
            probs += franchise.probabilities(customers, tables, seating) / len(steps)

        is_scored = tokens != START
        n_tokens = np.diff(np.flatnonzero(~is_scored), append=len(tokens)) - 1
        sum_by_doc = partial(np.bincount, list_parent_indices(n_tokens))
        smoothed = counts[: len(unigrams)] + BASELINE_SMOOTHING
        baseline = smoothed / (
            counts[ROOT] + BASELINE_SMOOTHING * (prev_totals.customers[ROOT] + 1)
        )
        return pa.table(
            {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "learned": block["learned"],
                "n_tokens": n_tokens,
                "n_known": sum_by_doc(counts[tokens[is_scored]] > 0).astype(np.int64),
                "train_tokens": np.full(len(n_tokens), counts[ROOT]),
                "base_score": sum_by_doc(np.log10(baseline)[tokens[is_scored]]),
                "score": sum_by_doc(np.log10(probs)[ngram_ids[is_scored]]),
            }
        )


def _map_blocks(
    blocks: DataFrame,
    replies: list[DataFrame],
    func: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    cogrouped = blocks.groupBy("block").cogroup(union_all(replies).groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, block_replies: func(block.to_pylist()[0], block_replies), schema
    )


def score_language(
    docs: DataFrame,
    train_filter: Column,
    priors: Sequence[PitmanYorPrior] = BIGRAM_PRIORS,
    burn_in: int = 2,
    samples: int = 2,
    seed: int = 0,
    block_tokens: int = 1_500_000,
) -> DataFrame:
    """Train on the rows matching ``train_filter`` and score the full text of all ``docs``.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Tokens are
    identified by 64-bit keys. The model's order is the number of ``priors``. After ``burn_in``
    sweeps, the next ``samples`` are averaged. Results don't depend on partitioning.

    Each output row has the ``doc_id``, whether it was used for training (``learned``), its total
    and in-vocabulary token counts (``n_tokens``, ``n_known``), the corpus's ``train_tokens``, the
    log10 probability under an additively smoothed unigram model (``base_score``) and under this
    model (``score``), and the ``perplexity``.

    A null or empty text has only the end token. Duplicate rows are trained on and scored each
    time, IDs may be null, and a null condition counts as false. With no training data, every token
    is the unknown word and has probability 1. Other columns are ignored.
    """
    priors = [PitmanYorPrior(*prior) for prior in priors]
    if len(priors) < 2 or not all(
        0 < p.discount < 1 and p.strength > 0 for p in priors
    ):
        raise ValueError(
            "Give two or more priors, with discounts in (0, 1) and strengths above 0."
        )
    is_train = F.coalesce(train_filter, F.lit(False)).alias("learned")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), is_train, text_or_empty().alias("text")
    )
    to_blocks = partial(_build_blocks, order=len(priors), block_tokens=block_tokens)

    with brief_scratch(docs.sparkSession) as materialize_temp:
        blocks = texts.mapInArrow(to_blocks, _BLOCK_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        )
        blocks = materialize_temp(blocks)
        sizes = blocks.agg(
            F.sum("n_grams"), F.sum("n_inner") * len(SeatingCounts._fields)
        ).first()
        sampler = _BlockSampler(
            priors, seed, *(math.ceil((size or 1) / block_tokens) for size in sizes)
        )

        replies: list[DataFrame] = []
        counters = blocks.select(*_NGRAM_COLUMNS, "counts").mapInArrow(
            sampler.count, COUNTER_SCHEMA
        )
        sample_steps = range(2 + burn_in, 2 + burn_in + samples)
        for step in range(sample_steps.stop):
            if step:
                inputs, sweep = [replies[0], *replies[1:][-1:]], partial(
                    sampler.sweep, step
                )
                counters = _map_blocks(
                    blocks.select(*_NGRAM_COLUMNS), inputs, sweep, COUNTER_SCHEMA
                )
            replies.append(
                materialize_temp(aggregate_counters(counters)).withColumn(
                    "step", F.lit(step)
                )
            )

        inputs, score = [replies[0], *replies[sample_steps.start - 1 :]], partial(
            sampler.score, sample_steps
        )
        scores = materialize(
            _map_blocks(blocks.select(*_TEXT_COLUMNS), inputs, score, _SCORE_SCHEMA)
        )
    return scores.withColumn("perplexity", F.expr("power(10, -score / n_tokens)"))

"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams.

Training uses FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).
It has per-coordinate learning rates, and L1 regularization leaves nearly all weights at exactly
zero. The hash space can therefore be large enough to make collisions rare, while the model stays
small enough to broadcast. In each epoch, tasks train on their shards of the examples, all starting
from the same optimizer state, and Spark averages their updates. The state is far larger than the
model, so it is kept in a table, and each shard receives only the features it uses. Scoring needs
no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.llm.arrays import chain, distinct, list_parent_indices
from hiremart.llm.documents import text_or_empty
from hiremart.llm.tallies import pack_ints, unpack_ints
from hiremart.llm.tasks import (
    Batches,
    map_batches,
    map_cogroups,
    map_groups,
    release_memory,
)
from hiremart.llm.words import LETTERS_AND_DIGITS, iter_chunk_slices, split_words
from hiremart.sources.scratch import brief_scratch

# Word offsets of each feature type, relative to its first word: three n-grams and two skip-grams.
GRAMS = ((0,), (0, 1), (0, 1, 2), (0, 2), (0, 3))
HASH_BITS = 40
# The bias feature, present in every text.
INTERCEPT = 0

# Approximate amount of training text per task.
SHARD_BYTES = 4_000_000
# Updates are quantized to integer multiples of this, so that their sum is order-independent.
_UNIT = 2.0**-24
# The state is stored and aggregated in bands: ranges of features that share this many leading bits.
_BAND_BITS = 7
# Each record holds a packed integer matrix: sorted features in row 0, their values in the rest.
_PACKED = "band bigint, shard bigint, matrix array<binary>"
_PACKED_ARROW = pa.schema(
    {"band": pa.int64(), "shard": pa.int64(), "matrix": pa.list_(pa.binary())}
)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with per-coordinate rate ``alpha`` / (``beta`` + norm of past gradients)."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.01

    def weights(self, z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + norm) / self.alpha + self.l2)

    def learn(
        self,
        z: np.ndarray,
        norm: np.ndarray,
        active_idx: np.ndarray,
        label: float,
        prior: float,
    ) -> None:
        """Update the state in place for one example, whose features are at ``active_idx``."""
        old_z, old_norm = z[active_idx], norm[active_idx]
        weights = self.weights(old_z, old_norm)
        gradient = _sigmoid(prior + weights.sum()) - label
        new_norm = np.sqrt(old_norm**2 + gradient**2)
        z[active_idx] = old_z + gradient - (new_norm - old_norm) / self.alpha * weights
        norm[active_idx] = new_norm


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model: hashed features and their nonzero weights, added to the ``prior`` log odds."""

    features: np.ndarray
    weights: np.ndarray
    prior: float


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and feature hashes of all occurrences of each feature type."""
    words = split_words(texts, LETTERS_AND_DIGITS, fold=True)
    word_hashes = words.keys()
    yield np.arange(len(texts)), np.full(len(texts), INTERCEPT)
    for gram in GRAMS:
        starts, window_counts = words.windows(gram[-1] + 1)
        hashed = word_hashes[starts]
        for offset in gram[1:]:
            hashed = chain(hashed, word_hashes[starts + offset] + offset)
        yield list_parent_indices(window_counts), (hashed >> (64 - HASH_BITS)).view(
            np.int64
        )


def _match_known_features(
    texts: pa.Array, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, ``vocabulary`` index) feature matches, sorted by text."""
    pairs = []
    for chunk in iter_chunk_slices(texts):
        for text_idx, features in _hash_ngrams(texts[chunk]):
            feature_idx = vocabulary.get_indexer(features)
            matched = np.flatnonzero(feature_idx >= 0)
            pairs.append((text_idx[matched] + chunk.start) << 32 | feature_idx[matched])
    return np.divmod(distinct(np.concatenate(pairs)), 2**32)


def _pack_matrices(parts: Iterable[tuple[int, int, np.ndarray]]) -> pa.Table:
    """Encode each (band, shard, matrix) as a ``_PACKED`` row, skipping empty matrices."""
    rows = []
    for band, shard, (features, *values) in parts:
        if len(features):
            signed = np.diff(features, prepend=0), *values
            matrix = [pack_ints(ints << 1 ^ ints >> 63) for ints in signed]
            rows.append({"band": band, "shard": shard, "matrix": matrix})
    return pa.Table.from_pylist(rows, _PACKED_ARROW)


def _unpack_matrices(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, int, np.ndarray]]:
    for band, shard, packed in zip(rows["band"], rows["shard"], rows["matrix"]):
        matrix = np.stack([unpack_ints(encoded) for encoded in packed.as_py()])
        matrix = matrix >> 1 ^ -(matrix & 1)
        matrix[0] = np.cumsum(matrix[0])
        yield band.as_py(), shard.as_py(), matrix


def _concat_bands(rows: pa.Table) -> np.ndarray:
    return np.hstack(
        [matrix for _, _, matrix in _unpack_matrices(rows.sort_by("band"))]
    )


def _split_into_bands(
    examples: pa.Table, features: np.ndarray, *values: np.ndarray
) -> pa.Table:
    """Pack the sorted ``features`` and ``values`` of a shard of ``examples``, one row per band."""
    bounds = np.searchsorted(
        features, np.arange(1, 2**_BAND_BITS) << (HASH_BITS - _BAND_BITS)
    )
    parts = np.hsplit(np.stack([features, *values]), bounds)
    shard = examples["shard"][0].as_py()
    return _pack_matrices((band, shard, matrix) for band, matrix in enumerate(parts))


def _sum_by_feature(rows: pa.Table) -> np.ndarray:
    """Merge the ``rows`` of a band into one matrix, summing the values of each feature."""
    features, *values = _concat_bands(rows)
    features, inverse = np.unique(features, return_inverse=True)
    sums = np.zeros((len(values), len(features)), np.int64)
    for sum_row, value_row in zip(sums, values):
        np.add.at(sum_row, inverse, value_row)
    return np.vstack([features, sums])


def _build_state_row(band: pa.Table, matrix: np.ndarray) -> pa.Table:
    return _pack_matrices([(band["band"][0].as_py(), 0, matrix)])


def _assign_shards(examples: DataFrame, shards: int, seed: int) -> DataFrame:
    row_hash = F.xxhash64("doc_id", "text", F.lit(seed))
    return examples.select(
        "text", "label", row_hash.alias("turn"), F.pmod(row_hash, shards).alias("shard")
    )


def _count_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct features of ``texts`` and their occurrence counts."""
    features = np.concatenate(
        [
            hashes
            for chunk in iter_chunk_slices(texts)
            for _, hashes in _hash_ngrams(texts[chunk])
        ]
    )
    return np.unique(features, return_counts=True)


def _first_state(
    examples: DataFrame, shards: int, epochs: int, ftrl: Ftrl
) -> DataFrame:
    """Initialize the state to zero, pruning features too rare to ever get a nonzero weight.

    Pruning can't affect the model. A gradient's magnitude is at most 1, so while its weight is
    zero, the ``z`` of a feature that occurs n times across all examples changes by at most
    n / shards per epoch, and by at most n - 1 more within a shard before its last use there.

    The state's values are ``z`` and ``norm``, in multiples of ``_UNIT`` / ``shards``.
    """

    def count_shard_features(shard: pa.Table) -> pa.Table:
        return _split_into_bands(
            shard, *_count_features(shard["text"].combine_chunks())
        )

    def init_band_state(band: pa.Table) -> pa.Table:
        features, n = _sum_by_feature(band)
        features = features[
            (epochs - 1) * n / shards + np.maximum(n / shards, n - 1) > ftrl.l1
        ]
        return _build_state_row(
            band, np.vstack([features, np.zeros((2, len(features)), np.int64)])
        )

    counts = map_groups(
        _assign_shards(examples, shards, 0), "shard", count_shard_features, _PACKED
    )
    return map_groups(counts, "band", init_band_state, _PACKED)


def _train_shard(
    examples: pa.Table, state: pa.Table, shards: int, ftrl: Ftrl, prior: float
) -> pa.Table:
    """Train one pass over ``examples`` and return the ``z`` and ``norm`` deltas for ``state``."""
    if not len(state):
        return _pack_matrices([])
    examples = examples.sort_by([(name, "ascending") for name in ("turn", "label")])
    texts = examples["text"].combine_chunks()
    state_matrix = _concat_bands(state)
    features = state_matrix[0]
    initial = state_matrix[1:] * (_UNIT / shards)

    text_idx, feature_idx = _match_known_features(texts, pd.Index(features))
    z, norm = updated = initial.copy()
    indices_by_text = np.split(
        feature_idx, np.searchsorted(text_idx, np.arange(1, len(texts)))
    )
    for active_idx, label in zip(indices_by_text, examples["label"].to_pylist()):
        ftrl.learn(z, norm, active_idx, label, prior)
    return _split_into_bands(
        examples, features, *np.rint((updated - initial) / _UNIT).astype(np.int64)
    )


def _train_epoch(
    examples: DataFrame,
    shards: int,
    state: DataFrame,
    ftrl: Ftrl,
    prior: float,
    seed: int,
) -> DataFrame:
    """Train for one epoch and return the updated state."""

    def request_features(shard: pa.Table) -> pa.Table:
        return _split_into_bands(
            shard, _count_features(shard["text"].combine_chunks())[0]
        )

    def lookup_state(
        requests: pa.Table, band: pa.Table
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        for band_id, _, matrix in _unpack_matrices(band):
            for _, shard, (features,) in _unpack_matrices(requests):
                idx = np.searchsorted(matrix[0], features)
                yield band_id, shard, matrix[
                    :, idx[matrix[0].take(idx, mode="clip") == features]
                ]

    def train(shard: pa.Table, shard_state: pa.Table) -> pa.Table:
        return _train_shard(shard, shard_state, shards, ftrl, prior)

    sharded = _assign_shards(examples, shards, seed)
    requests = map_groups(sharded, "shard", request_features, _PACKED)
    shard_states = map_cogroups(
        requests,
        state,
        "band",
        lambda *groups: _pack_matrices(lookup_state(*groups)),
        _PACKED,
    )
    deltas_and_state = map_cogroups(
        sharded, shard_states, "shard", train, _PACKED
    ).unionByName(state)
    return map_groups(
        deltas_and_state,
        "band",
        lambda band: _build_state_row(band, _sum_by_feature(band)),
        _PACKED,
    )


def _collect_model(
    state: DataFrame, shards: int, ftrl: Ftrl, prior: float
) -> ToxicityModel:
    """Collect the nonzero weights to the driver. The rest of ``state`` stays on the executors."""

    def extract_nonzero_weights(batches: Batches) -> Batches:
        for batch in batches:
            for _, _, matrix in _unpack_matrices(batch):
                weights = ftrl.weights(*matrix[1:] * (_UNIT / shards))
                rows = pa.record_batch({"feature": matrix[0], "weight": weights})
                yield rows.filter(weights != 0)

    rows = map_batches(
        state, extract_nonzero_weights, "feature bigint, weight double"
    ).toArrow()
    return ToxicityModel(
        *(column.to_numpy() for column in rows.sort_by("feature").columns), prior
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    epochs: int = 4,
    ftrl: Ftrl = Ftrl(),
    seed: int = 0,
) -> ToxicityModel:
    """Train on the full ``text`` of the ``docs`` labeled 0 or 1 in ``labels`` (doc_id, toxic).

    At most ``max_examples`` labels are sampled, by a seeded hash of their id. This also bounds the
    model size, since a feature needs several examples to get a weight. Label rows with a null are
    dropped, and an id with conflicting labels counts as toxic. With no examples, the model
    classifies nothing as toxic.
    """
    doc_labels = labels.selectExpr("doc_id", "double(toxic) AS label").dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = doc_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(
        max_examples
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    with brief_scratch(
        docs.sparkSession
    ) as materialize, ExitStack() as checkpoint_stack:

        def checkpoint(state: DataFrame) -> DataFrame:
            """Write ``state`` to scratch storage, then release the previous checkpoint."""
            with checkpoint_stack.pop_all():
                return checkpoint_stack.enter_context(brief_scratch(docs.sparkSession))(
                    state
                )

        examples = materialize(
            texts.join(F.broadcast(sampled_labels), "doc_id").distinct()
        )
        totals = examples.selectExpr(
            "sum(octet_length(text))", "sum(label)", "sum(1 - label)"
        )
        text_bytes, n_toxic, n_clean = (total or 0 for total in totals.first())
        shards = text_bytes // SHARD_BYTES + 1
        prior = math.log((n_toxic + 0.01) / (n_clean + 1))
        # Averaging across shards reduces noise, so less L1 regularization is needed.
        ftrl = replace(ftrl, l1=ftrl.l1 / math.sqrt(shards))
        state = checkpoint(_first_state(examples, shards, epochs, ftrl))
        for epoch in range(epochs if n_toxic else 0):
            state = checkpoint(
                _train_epoch(examples, shards, state, ftrl, prior, seed + epoch)
            )
        return _collect_model(state, shards, ftrl, prior)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add ``column`` to ``docs`` with the probability that the full ``text`` is toxic.

    Features are binary (presence, not frequency), so one abusive passage flags a text of any
    length. A null or empty text gets the intercept-only score. All rows are preserved, including
    duplicates, and an existing column with the same name is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(model.features), model.weights)
    )
    prior = model.prior

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features, weights = broadcast_model.value
        text_idx, feature_idx = _match_known_features(texts, features)
        release_memory()
        return pa.array(
            _sigmoid(prior + np.bincount(text_idx, weights[feature_idx], len(texts)))
        )

    # Mark the UDF nondeterministic, or Catalyst evaluates it for a filter and again for the result.
    return docs.withColumn(column, score.asNondeterministic()(text_or_empty()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    rows = docs.select("text", F.struct("*").alias("whole"))
    return (
        score_toxicity(rows, model).where(F.col("score") < threshold).select("whole.*")
    )

"""Detect verbatim or paraphrased benchmark items in documents using latent semantic retrieval.

1. Split documents and items into overlapping passages. The items' words form the vocabulary, and
   one pass over all documents computes their IDF.
2. Fit the latent space with a randomised SVD of the TF-IDF passages of the items and all documents.
3. Project every document passage into that space and compare it with the items by cosine
   similarity. The projection is lossy, so passages with an item's rarest n-gram are candidates too.
4. Verify each candidate's context by longest common subsequence (LCS) of words and answer match.

The benchmark is processed in blocks of bounded size, each broadcast with its own latent space, so
no document is shuffled. Words are runs of letters and digits, with A-Z lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.llm.arrays import chain, distinct, flatten_lists, build_list_array, ranges
from hiremart.llm.documents import (
    ORIGIN_TYPE,
    origin,
    text_or_empty,
    select_texts,
    prefiltered_anti_join,
    wrap_rows,
)
from hiremart.llm.latent import ROWS, SparseRows, split_passages, randomised_svd
from hiremart.llm.tasks import Batches, map_batches, use_small_batches
from hiremart.llm.words import LETTERS_AND_DIGITS, chunk_batches, split_words
from hiremart.operators.frames import empty_frame, union_all
from hiremart.sources.scratch import materialize

PASSAGE_WORDS = 32
ITEM_PASSAGE_WORDS = 64
# Number of trailing words used as the fallback answer for an item that has none.
CLOSING_WORDS = 4

_EVIDENCE = {"cosine": "double", "share": "double", "answered": "boolean"}


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a passage leaks a benchmark item.

    A passage is a candidate if its cosine similarity reaches ``min_cosine``, or ``min_share`` of
    the similarity a copy of the item would have there, which is lower for a short item. A verbatim
    copy is always a candidate. A candidate leaks if its context contains ``min_share`` of the
    item's words in order, or ``answered_share`` of them plus the exact answer.

    At least ``min_words`` must match, or every word of a shorter item. To avoid false positives
    from common words, the words found must also account for ``min_weight`` of the item's IDF.
    Items shorter than ``min_item_words`` can match by chance and are never flagged. A long item
    is also flagged if one of its passages leaks when treated as a standalone item.
    """

    min_cosine: float = 0.4
    min_share: float = 0.6
    answered_share: float = 0.4
    min_words: int = 8
    min_weight: float = 0.35
    min_item_words: int = 5

    def judge(
        self, item: _BenchmarkItem, context: list[int]
    ) -> tuple[float, bool] | None:
        """Return (matched share, answer found) if ``context`` leaks ``item``, otherwise None."""
        weight = sum(item.idf[word] for word in item.idf.keys() & context)
        if weight < self.min_weight * sum(item.idf.values()):
            return None
        starts = (pos for pos, word in enumerate(context) if word == item.answer[0])
        answered = any(
            context[pos : pos + len(item.answer)] == item.answer for pos in starts
        )
        n_words = len(item.words)
        n_matched = lcs_length(item.words, context)
        required_share = self.answered_share if answered else self.min_share
        threshold = max(
            required_share * n_words, min(self.min_words, n_words), self.min_item_words
        )
        return (n_matched / n_words, answered) if n_matched >= threshold else None


class _BenchmarkItem(NamedTuple):
    words: list[int]
    answer: list[int]
    idf: dict[int, float]

    def passage(self, offset: int) -> _BenchmarkItem:
        words = self.words[offset : offset + ITEM_PASSAGE_WORDS]
        return _BenchmarkItem(
            words, self.answer, {word: self.idf[word] for word in words}
        )

    def around(self, doc: pa.Array, start: int) -> list[int]:
        """Return the passage at ``start``, extended on each side by the item and answer length."""
        margin = len(self.words) + len(self.answer)
        return (
            doc[max(start - margin, 0) : start + PASSAGE_WORDS + margin]
            .to_numpy()
            .tolist()
        )


def lcs_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the LCS length, computed bit-parallel with one bit per element of ``first``."""
    position_masks: dict[int, int] = {}
    for pos, element in enumerate(first):
        position_masks[element] = position_masks.get(element, 0) | 1 << pos
    row = full_mask = (1 << len(first)) - 1
    for mask in filter(None, map(position_masks.get, second)):
        matched = row & mask
        row = ((row + matched) | (row - matched)) & full_mask
    return len(first) - row.bit_count()


def _tokenize_texts(texts: pa.Array) -> pa.ListArray:
    words = split_words(texts, LETTERS_AND_DIGITS, fold=True)
    return build_list_array(words.keys(), words.counts)


def _build_passages(
    word_lists: pa.ListArray, vocabulary: pd.Index, width: int = PASSAGE_WORDS
):
    keys, counts = flatten_lists(word_lists)
    return split_passages(vocabulary.get_indexer(keys), counts, width)


def _count_passage_frequencies(
    texts: DataFrame, vocabulary: pd.Index
) -> tuple[np.ndarray, int]:
    """Return the number of passages containing each term, and the total number of passages."""

    def count_terms(batches: Batches) -> Batches:
        totals = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in chunk_batches(batches):
            passages = _build_passages(_tokenize_texts(batch["text"]), vocabulary)
            np.add.at(totals, passages.terms, 1)
            totals[-1] += len(passages.text)
        yield pa.record_batch({"term": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts = map_batches(
        texts.select("text"), count_terms, "term bigint, n bigint"
    )
    term_counts = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(len(vocabulary) + 1, np.int64)
    totals[term_counts["term"].to_numpy()] = term_counts["n"].to_numpy()
    return totals[:-1], int(totals[-1])


class _LatentSpace(NamedTuple):
    """The latent space for one block of benchmark items.

    ``factors`` project a passage's terms into the space and then to dot products with the item
    passages. For each item passage, ``item`` is its item index, ``skipped`` its word offset within
    that item, and ``norms`` the norm of its TF-IDF row.
    """

    vocabulary: pd.Index
    idf: np.ndarray
    factors: list[np.ndarray]
    item: np.ndarray
    skipped: np.ndarray
    norms: np.ndarray


def _fit_latent_space(
    texts: DataFrame, items: pa.ListArray, rank: int, fit_passages: int
) -> _LatentSpace:
    spark = texts.sparkSession
    vocabulary = pd.Index(distinct(flatten_lists(items)[0]))
    counts, n_passages = _count_passage_frequencies(texts, vocabulary)
    idf = 1 + np.log((1 + n_passages) / (1 + counts))
    passages = _build_passages(items, vocabulary, ITEM_PASSAGE_WORDS)
    item_rows = passages.weighted(idf)

    # Scale the document passages so their total weight does not exceed the benchmark's.
    scale = math.sqrt(min(len(passages.text) / max(n_passages, 1), 1))

    def vectorize_passages(batches: Batches) -> Batches:
        for batch in chunk_batches(batches):
            yield _build_passages(_tokenize_texts(batch["text"]), vocabulary).weighted(
                idf
            ).to_arrow(scale)

    tfidf_df = map_batches(texts.select("text"), vectorize_passages, ROWS)
    tfidf_df = tfidf_df.unionByName(
        spark.createDataFrame(pa.table(item_rows.to_arrow()))
    )
    _, basis = randomised_svd(
        tfidf_df, len(vocabulary), rank, at_once=fit_passages, counts=counts
    )

    # Rescale so an item's cosine with itself stays 1, however much of it the projection discards.
    latent = item_rows.times(basis)
    targets = latent / np.maximum((latent**2).sum(axis=1, keepdims=True), 1e-6)
    factors = [basis * idf[:, None].astype(np.float32), targets.T]
    # With fewer items than dimensions, it is cheaper to multiply the two factors first.
    factors = [np.matmul(*factors)] if len(targets) <= rank else factors
    word_offsets = passages.start - items.offsets.to_numpy()[passages.text]
    return _LatentSpace(
        vocabulary, idf, factors, passages.text, word_offsets, passages.norms(idf)
    )


def _hash_ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of ``width`` words along the last axis."""
    n_ngrams = max(words.shape[-1] - width + 1, 0)
    return reduce(
        chain, (words[..., i : i + n_ngrams].astype(np.uint64) for i in range(width))
    )


class _AnchorIndex(NamedTuple):
    """An inverted index from n-grams of ``width`` words to item passages.

    ``keys[i]`` maps to ``counts[i]`` entries of ``targets``, beginning at ``starts[i]``.
    """

    width: int
    keys: pd.Index
    starts: np.ndarray
    counts: np.ndarray
    targets: np.ndarray

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of indexed n-grams in ``words`` and the matching item passages."""
        key_idx = self.keys.get_indexer(_hash_ngrams(words, self.width))
        positions = np.flatnonzero(key_idx >= 0)
        starts = self.starts[key_idx[positions]]
        counts = self.counts[key_idx[positions]]
        return np.repeat(positions, counts), self.targets[ranges(starts, counts)]


def _build_anchor_index(passages: list[_BenchmarkItem], rule: LeakRule) -> _AnchorIndex:
    """Index the rarest n-gram of each item passage that is long enough to be flagged."""
    width, ngrams = max(rule.min_item_words, 1), {}
    for target, (words, _, idf) in enumerate(passages):
        if len(words) >= width:
            pos = np.convolve(
                [idf[word] for word in words], np.ones(width), "valid"
            ).argmax()
            ngrams[target] = [word % 2**64 for word in words[pos : pos + width]]
    keys = _hash_ngrams(
        np.array([*ngrams.values()], np.uint64).reshape(-1, width), width
    ).ravel()
    order = np.argsort(keys)
    keys, starts, counts = np.unique(keys[order], return_index=True, return_counts=True)
    return _AnchorIndex(
        width, pd.Index(keys), starts, counts, np.array([*ngrams], np.int64)[order]
    )


def _find_candidates(
    docs: pa.ListArray, space: _LatentSpace, anchors: _AnchorIndex, rule: LeakRule
) -> Iterator[tuple]:
    """Return (document index, word offset, item passage index, cosine) for each candidate."""
    passages, (projection, *rest) = (
        _build_passages(docs, space.vocabulary),
        space.factors,
    )
    products = reduce(
        np.matmul, rest, SparseRows(passages.lengths, passages.terms).times(projection)
    )
    # The dot product with a copy equals the item's norm, whatever else the passage contains.
    thresholds = np.full(len(space.norms), np.inf, np.float32)
    thresholds[anchors.targets] = rule.min_share * space.norms[anchors.targets]
    is_candidate = products >= thresholds
    cosines = np.divide(products, passages.norms(space.idf)[:, None], out=products)
    is_candidate |= cosines >= rule.min_cosine
    positions, target = anchors.find(flatten_lists(docs)[0])
    is_candidate[
        np.searchsorted(passages.start, positions, side="right") - 1, target
    ] = True
    passage_idx, target = np.divmod(np.flatnonzero(is_candidate), cosines.shape[1])
    doc_idx = passages.text[passage_idx]
    start = passages.start[passage_idx] - docs.offsets.to_numpy()[doc_idx]
    candidates = doc_idx, start, target, cosines[passage_idx, target]
    return zip(*(column.tolist() for column in candidates))


def _build_items(block: pa.Table, space: _LatentSpace) -> list[_BenchmarkItem]:
    idf = dict(zip(space.vocabulary.tolist(), space.idf.tolist()))
    return [
        _BenchmarkItem(
            words, answer or words[-CLOSING_WORDS:], {word: idf[word] for word in words}
        )
        for words, answer in zip(
            block["words"].to_pylist(), block["answer"].to_pylist()
        )
    ]


def _evaluate_candidate(
    rule: LeakRule,
    item: _BenchmarkItem,
    passage: _BenchmarkItem,
    doc: pa.Array,
    start: int,
) -> tuple[float, bool] | None:
    """Apply ``rule`` to ``item``, falling back to its ``passage``.

    The returned share is always relative to the whole item.
    """
    context = item.around(doc, start)
    if (leak := rule.judge(item, context)) or len(passage.words) == len(item.words):
        return leak
    if passage_leak := rule.judge(passage, passage.around(doc, start)):
        return lcs_length(item.words, context) / len(item.words), passage_leak[1]
    return None


def _find_leaks(
    texts: DataFrame, block: pa.Table, space: _LatentSpace, rule: LeakRule, schema: str
) -> DataFrame:
    """Return the best match for each document and each item of ``block`` that it leaks."""
    broadcast = texts.sparkSession.sparkContext.broadcast((block, *space))

    def search_batches(batches: Batches) -> Batches:
        block = broadcast.value[0]
        space = _LatentSpace(*broadcast.value[1:])
        items = _build_items(block, space)
        item_indices = space.item.tolist()
        passages = [
            items[item].passage(pos)
            for item, pos in zip(item_indices, space.skipped.tolist())
        ]
        anchors = _build_anchor_index(passages, rule)
        for batch in chunk_batches(batches):
            docs, best = _tokenize_texts(batch["text"]), {}
            for doc, start, target, cosine in _find_candidates(
                docs, space, anchors, rule
            ):
                item = item_indices[target]
                if leak := _evaluate_candidate(
                    rule, items[item], passages[target], docs[doc].values, start
                ):
                    evidence = *leak, cosine
                    best[doc, item] = max(evidence, best.get((doc, item), evidence))
            if best:
                (doc, item), (share, answered, cosine) = zip(*best), zip(*best.values())
                ids = batch["origin"].take(list(doc)), block["item_id"].chunk(0).take(
                    list(item)
                )
                names = ["origin", "item_id", *_EVIDENCE]
                yield pa.record_batch([*ids, cosine, share, answered], names)

    return map_batches(texts, search_batches, schema)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    answer_column: str | None = None,
    rank: int = 256,
    fit_passages: int = 50_000,
    block_bytes: int = 500_000,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (item_id, text) that it leaks.

    The output has ``doc_id``, ``origin``, ``item_id`` and, for the best passage, its ``cosine``,
    the ``share`` of the item's words matched in order, and whether the answer was found
    (``answered``). Each latent space is fitted on every passage of every document; a task
    processes at most ``fit_passages`` at a time.

    Null and empty texts never match, on either side. Duplicate items count once, while duplicate
    documents are each reported. IDs may be null. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    answer = text_or_empty(answer_column) if answer_column else F.lit("")
    items = benchmark.select(
        "item_id", text_or_empty().alias("text"), answer.alias("answer")
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat("text", "answer")) + 8)).first()[0] or 0
    )
    n_blocks = math.ceil(total_bytes / block_bytes)

    columns = {
        "origin": ORIGIN_TYPE,
        "item_id": dict(items.dtypes)["item_id"],
        **_EVIDENCE,
    }
    leak_dfs = [empty_frame(spark, columns)]
    for block_id in range(n_blocks):
        in_block = F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_id
        rows = items.where(in_block).distinct().toArrow().sort_by("text")
        words, answers = (
            _tokenize_texts(rows[name].combine_chunks()) for name in ("text", "answer")
        )
        if not len(words.values):
            continue
        block = pa.table(
            {"item_id": rows["item_id"], "words": words, "answer": answers}
        )
        with use_small_batches(spark):
            space = _fit_latent_space(texts, words, rank, fit_passages)
            leaks = _find_leaks(
                texts, block.combine_chunks(), space, rule, leak_dfs[0].schema.toDDL()
            )
            leak_dfs.append(materialize(leaks))
    return union_all(leak_dfs).select("origin.doc_id", "*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the ``docs`` that ``find_leaks`` flags with ``options``, leaving the rest unchanged."""
    leaks = find_leaks(docs, benchmark, **options)
    return prefiltered_anti_join(wrap_rows(docs, origin()), leaks).select("whole.*")

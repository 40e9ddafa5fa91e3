"""Mix sources to target weights, where a document may belong to multiple sources.

Spark sums document sizes by membership pattern, and a min-cost flow over those few totals allocates
each pattern's tokens to its sources. The documents of a pattern are then ordered on a seeded hash
ring, and its sources are assigned consecutive ranges that wrap around as often as needed. Only the
range boundaries are stored, so applying a mix takes a single scan.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hiremart.llm.flow import Pattern, Source, allocate_capped_shares, min_cost_max_flow
from hiremart.sources.scratch import brief_scratch

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_POSITION_TYPE = "struct<laps: bigint, last: bigint>"
_RANGES_TYPE = (
    f"array<struct<source: string, start: {_POSITION_TYPE}, stop: {_POSITION_TYPE}>>"
)


def _source_pattern(sources: Column) -> Column:
    return F.to_json(
        F.array_sort(F.array_distinct(sources.cast("array<string>")))
    ).alias("pattern")


def _ring_position(seed: int) -> Column:
    """Return a document's position on its hash ring, as the ``turn`` column."""
    return F.xxhash64(F.lit(seed), "doc_id").alias("turn")


def _create_local_df(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))
    )


@dataclass(frozen=True)
class Mix:
    """A sampling plan. ``sources`` has ``source_size``, ``target`` and ``routed`` per ``source``.

    ``routed`` falls short of ``target`` only when sources compete for the same documents.
    """

    sources: DataFrame
    stretches: DataFrame
    seed: int

    def draw(
        self, docs: DataFrame, sources: Column, output_col: str = "drawn_for"
    ) -> DataFrame:
        """Add ``output_col``, listing the sources that sample each document, one entry per copy."""

        def count_passes(position: Column) -> Column:
            return position.laps + F.coalesce(
                (F.col("turn") <= position.last).cast("int"), F.lit(0)
            )

        def repeat_source(source_range: Column) -> Column:
            count = count_passes(source_range.stop) - count_passes(source_range.start)
            return F.array_repeat(source_range.source, count.cast("int"))

        df = docs.select(
            F.struct("*").alias("whole"),
            _source_pattern(sources),
            _ring_position(self.seed),
        )
        df = df.join(F.broadcast(self.stretches), "pattern", "left")
        sampled_by = F.coalesce(
            F.flatten(F.transform("stretches", repeat_source)), F.array()
        )
        return df.select(
            F.col("whole").withField(output_col, sampled_by).alias("whole")
        ).select("whole.*")

    def sample(self, docs: DataFrame, sources: Column) -> DataFrame:
        """Return one row per ``copy`` of each sampled document, with its source in ``drawn_for``."""
        sampled = self.draw(docs, sources).drop("copy")
        other_cols = (
            sampled[index]
            for index, name in enumerate(sampled.columns)
            if name != "drawn_for"
        )
        return sampled.select(
            *other_cols, F.posexplode("drawn_for").alias("copy", "drawn_for")
        )


def _find_cutoff_positions(
    df: DataFrame, cutoffs: set[tuple[str, int]], max_rows: int
) -> dict:
    """Map each (pattern, token cutoff) to the ring position of the last document mostly before it.

    Each ring is aggregated into about sqrt(n) buckets (``arc``), and only buckets containing a
    cutoff are sorted. No task sees more than the square root of a pattern's document count.
    """
    df = df.withColumn("arc", F.shiftright("turn", 63 - max_rows.bit_length() // 2))
    running_total = F.sum("size").over(Window.partitionBy("pattern").orderBy("arc"))
    buckets = df.groupBy("pattern", "arc").agg(F.sum("size").alias("size"))
    cutoffs_df = F.broadcast(
        _create_local_df(df.sparkSession, list(cutoffs), "pattern string, cut bigint")
    )
    cutoff_buckets = (
        buckets.withColumn("before", running_total - F.col("size"))
        .join(cutoffs_df, "pattern")
        .where("before < cut AND cut <= before + size")
        .drop("size")
    )
    key_cols = ["pattern", "cut"]
    candidates = df.join(F.broadcast(cutoff_buckets), ["pattern", "arc"])
    candidates = candidates.groupBy(*key_cols, "before", "turn").agg(
        F.sum("size").alias("size")
    )
    end_offset = F.col("before") + F.sum("size").over(
        Window.partitionBy(*key_cols).orderBy("turn")
    )
    candidates = candidates.withColumn(
        "within", 2 * end_offset - F.col("size") < 2 * F.col("cut")
    )
    last_pos = F.expr(
        "coalesce(max(turn) FILTER (WHERE within), try_subtract(min(turn), 1))"
    )
    return {
        (pattern, cutoff): pos
        for pattern, cutoff, pos in candidates.groupBy(*key_cols)
        .agg(last_pos)
        .collect()
    }


def plan_mix(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: Weights,
    volume: float = 1.0,
    max_repeats: int = 4,
    seed: int = 0,
    max_patterns: int = 200_000,
) -> Mix:
    """Plan a mix of whole documents amounting to ``volume`` times the total ``size`` of ``docs``.

    ``sources`` is an array of names. ``weights`` maps them to weights, or is a function that builds
    that mapping from all sources, sorted by code point with nulls last. Each target is capped at
    ``max_repeats`` times its source's size, and no document is sampled more than ``max_repeats``
    times. Range boundaries are accurate to half a document. Raises ``ValueError`` if there are more
    than ``max_patterns`` patterns.

    A null source is treated like any other, and documents without sources or weights are never
    sampled. A null size counts as 0; such a document is sampled with its neighbours on the ring and
    uses no token budget. Rows with the same pattern and id, including null, are sampled together.
    """
    spark = docs.sparkSession
    size = F.coalesce(size.cast("bigint"), F.lit(0)).alias("size")
    with brief_scratch(spark) as materialize_temp:
        df = docs.select(_source_pattern(sources), _ring_position(seed), size)
        df = materialize_temp(df.where("pattern IS NOT NULL"))
        totals = df.groupBy("pattern").agg(F.sum("size"), F.count("*"))
        totals = totals.orderBy("pattern").take(max_patterns + 1)
        if len(totals) > max_patterns:
            raise ValueError(
                f"The documents have over {max_patterns} combinations of sources."
            )
        pattern_keys: dict[Pattern, str] = {
            tuple(json.loads(key)): key for key, _, _ in totals
        }
        pattern_sizes = dict(zip(pattern_keys, (tokens for _, tokens, _ in totals)))

        source_sizes: Counter[Source] = Counter()
        for pattern, tokens in pattern_sizes.items():
            source_sizes.update(dict.fromkeys(pattern, tokens))
        if callable(weights):
            weights = weights(
                sorted(source_sizes, key=lambda source: (source is None, source))
            )
        caps = {source: max_repeats * tokens for source, tokens in source_sizes.items()}
        targets = allocate_capped_shares(
            volume * sum(pattern_sizes.values()), weights, caps
        )
        flows = min_cost_max_flow(
            pattern_sizes, {s: round(t) for s, t in targets.items()}, max_repeats
        )

        allocated = Counter()
        routed = Counter()
        range_ends = {}
        for (pattern, source), tokens in flows.items():
            allocated[pattern] += tokens
            routed[source] += tokens
            range_ends[pattern_keys[pattern], source] = divmod(
                allocated[pattern], pattern_sizes[pattern]
            )
        cutoffs = {(key, remainder) for (key, _), (_, remainder) in range_ends.items()}
        positions = _find_cutoff_positions(
            df, cutoffs, max((count for _, _, count in totals), default=0)
        )

    ranges: dict[str, list] = {}
    for (key, source), (full_passes, remainder) in range_ends.items():
        pattern_ranges = ranges.setdefault(key, [])
        start = pattern_ranges[-1][2] if pattern_ranges else (0, None)
        pattern_ranges.append(
            (source, start, (full_passes, positions.get((key, remainder))))
        )
    summary = [(s, source_sizes[s], float(targets[s]), routed[s]) for s in source_sizes]
    return Mix(
        _create_local_df(
            spark,
            summary,
            "source string, source_size long, target double, routed long",
        ),
        _create_local_df(
            spark, list(ranges.items()), f"pattern string, stretches {_RANGES_TYPE}"
        ),
        seed,
    )

"""Robust linear regression with one weight per term, for vocabularies of any size.

The weights stay in a DataFrame and are never collected. They minimise a Huber loss with a ridge
penalty, using conjugate gradients with a diagonal (per-term curvature) preconditioner. Each
iteration is one aggregation by term and one join back to the examples. Terms are replaced by their
64-bit hashes during training to keep rows narrow.

The solver is warm-started from the average of independent fits on bounded-size shards (Zhang,
Duchi and Wainwright, 2013). That is close to the optimum, so few full-data iterations are needed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hiremart.operators.frames import union_all
from hiremart.operators.joins import lookup
from hiremart.sources.scratch import Materialize, brief_scratch, materialize

# Values are quantized to multiples of 1 / _STEPS before summing. Such sums are exact in any order,
# so the same examples give the same weights regardless of partitioning.
_STEPS = 2**20

# Target number of (example, term) entries per shard, and maximum iterations of each shard's fit.
SHARD_ENTRIES = 500_000
SHARD_STEPS = 40


def quantize(expr: str) -> str:
    return f"rint(({expr}) * {_STEPS}) / {_STEPS}"


def _quantized_sum(expr: str) -> Column:
    return F.expr(f"coalesce(sum({quantize(expr)}), 0)")


def _materialize_with_totals(
    rows: DataFrame, write: Materialize, *values: str
) -> tuple[DataFrame, list[float]]:
    """Materialize ``rows`` and sum each SQL expression in ``values`` during the write."""
    observation = Observation()
    names = [f"total_{index}" for index in range(len(values))]
    table = write(
        rows.observe(
            observation,
            *(_quantized_sum(v).alias(name) for v, name in zip(values, names)),
        )
    )
    return table, [observation.get[name] for name in names]


def _fit_shard(shard: pa.Table, knee: float, penalty: float) -> pa.Table:
    """Fit one shard locally and return the ``weight`` and ``curvature`` of each ``term``."""
    shard = shard.sort_by("key")
    residual = shard["residual"].to_numpy()
    counts = shard["count"].to_numpy()
    vocabulary, term_idx = np.unique(
        pc.list_flatten(shard["terms"]), return_inverse=True
    )
    example_idx = np.repeat(np.arange(len(shard)), pc.list_value_length(shard["terms"]))
    weight, direction, prev_precond_grad = np.zeros((3, len(vocabulary)))
    prev_slope = 1.0
    for _ in range(SHARD_STEPS):
        huber_weight = counts * knee / np.maximum(np.abs(residual), knee)
        curvature = np.bincount(term_idx, huber_weight[example_idx])
        gradient = (
            np.bincount(term_idx, (huber_weight * residual)[example_idx])
            - penalty * weight
        )
        precond_grad = gradient / (curvature + penalty)
        if (slope := np.sum(gradient * precond_grad)) < _STEPS**-2:
            break
        direction = (
            precond_grad
            + max(slope - np.sum(gradient * prev_precond_grad), 0)
            / prev_slope
            * direction
        )
        pred_change = np.bincount(example_idx, direction[term_idx], len(shard))
        line_curvature = np.sum(huber_weight * pred_change**2) + penalty * np.sum(
            direction**2
        )
        step_size = np.sum(gradient * direction) / line_curvature
        weight = weight + step_size * direction
        residual = residual - step_size * pred_change
        prev_precond_grad = precond_grad
        prev_slope = slope
    return pa.table(
        {"term": vocabulary, "weight": weight, "curvature": np.ceil(curvature)}
    )


def _fit_initial_weights(
    rows: DataFrame, n_shards: int, knee: float, penalty: float
) -> DataFrame:
    """Return each term's curvature-weighted mean ``weight`` across the per-shard fits.

    Duplicate examples are collapsed into one row with a count before sharding.
    """
    deduplicated = rows.groupBy("terms", "residual").count()
    shard_fits = (
        deduplicated.withColumn("key", F.xxhash64("terms", "residual"))
        .withColumn("shard", F.pmod("key", n_shards))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _fit_shard(shard, knee, penalty),
            "term bigint, weight double, curvature double",
        )
    )
    weighted_mean = quantize(f"sum({quantize('weight')} * curvature) / sum(curvature)")
    return shard_fits.groupBy("term").agg(F.expr(f"{weighted_mean} AS weight"))


def _with_change(
    rows: DataFrame, terms: DataFrame, column: str, entries: DataFrame
) -> DataFrame:
    """Add ``change``, the sum of ``column`` over each row's terms."""
    exploded = rows.withColumn("term", F.explode("terms"))
    exploded = lookup(exploded, terms, "term", spread_by=["id"], sample_from=entries)
    return exploded.groupBy(*rows.columns).agg(F.sum(column).alias("change"))


def fit_weights(
    examples: DataFrame,
    knee: float,
    penalty: float,
    max_steps: int = 25,
    tolerance: float = 0.003,
) -> DataFrame:
    """Fit a ``weight`` per ``term`` so that their sum over an example's ``terms`` fits ``label``.

    ``knee`` is the Huber threshold, beyond which a residual's gradient is clipped. Training stops
    once the relative loss improvement falls below ``tolerance``. ``examples`` must not be empty,
    and each example needs at least one term.
    """
    clipped_residual = f"greatest(least(residual, {knee}D), -{knee}D)"
    huber_weight = f"{knee}D / greatest(abs(residual), {knee}D)"
    contributions = {"gradient": clipped_residual, "curvature": huber_weight}
    with brief_scratch(examples.sparkSession) as write:
        hashed = "sort_array(transform(terms, term -> xxhash64(term))) AS terms"
        rows = examples.selectExpr(
            "monotonically_increasing_id() id", hashed, "label AS residual"
        )
        rows, (n_entries,) = _materialize_with_totals(
            rows, write, "double(size(terms))"
        )
        entries = rows.select(F.explode("terms").alias("term"))
        terms = write(
            _fit_initial_weights(
                rows, math.ceil(n_entries / SHARD_ENTRIES), knee, penalty
            )
        )
        rows = _with_change(rows, terms, "weight", entries)
        rows = write(rows.selectExpr("id", "terms", "residual - change AS residual"))
        terms = terms.selectExpr("term", "weight", "0D direction", "0D descent")
        prev_slope = 1.0
        for _ in range(max_steps):
            exprs = (
                f"{quantize(expr)} AS {name}" for name, expr in contributions.items()
            )
            combined = union_all(
                [terms, rows.selectExpr("explode(terms) AS term", *exprs)]
            ).fillna(0)
            terms = combined.groupBy("term").agg(
                *(F.sum(c).alias(c) for c in combined.columns[1:])
            )
            terms = terms.withColumn(
                "gradient", F.expr(f"gradient - {penalty}D * weight")
            )
            terms = terms.withColumn(
                "ahead", F.expr(f"gradient / (curvature + {penalty}D)")
            )
            dot_exprs = (
                f"gradient * {name}" for name in ("ahead", "descent", "direction")
            )
            norm_exprs = "ahead * ahead", "ahead * direction", "direction * direction"
            terms, (slope, grad_dot_prev, grad_dot_dir, *norm_parts) = (
                _materialize_with_totals(terms, write, *dot_exprs, *norm_exprs)
            )
            if slope <= 0:
                break

            beta, prev_slope = max((slope - grad_dot_prev) / prev_slope, 0), slope
            direction = f"{quantize(f'ahead + {beta}D * direction')} AS direction"
            terms = terms.selectExpr("term", "weight", direction, "ahead AS descent")
            rows = _with_change(rows, terms, "direction", entries)
            huber_loss = f"{clipped_residual} * (residual - {clipped_residual} / 2)"
            rows, (line_curvature, loss) = _materialize_with_totals(
                rows, write, f"{huber_weight} * change * change", huber_loss
            )

            line_curvature += penalty * (
                norm_parts[0] + 2 * beta * norm_parts[1] + beta**2 * norm_parts[2]
            )
            step_size = (slope + beta * grad_dot_dir) / max(line_curvature, 1 / _STEPS)
            weight = F.expr(quantize(f"weight + {step_size}D * direction"))
            terms = terms.withColumn("weight", weight)
            rows = rows.selectExpr(
                "id", "terms", f"residual - {step_size}D * change AS residual"
            )
            if step_size * (slope + beta * grad_dot_dir) / 2 <= tolerance * loss:
                break
        vocabulary = examples.select(F.explode("terms").alias("name")).distinct()
        named_weights = vocabulary.join(terms, F.xxhash64("name") == F.col("term"))
        return materialize(named_weights.selectExpr("name AS term", "weight"))

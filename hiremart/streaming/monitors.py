"""Streaming aggregates over the feed: hiring, skill demand and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremart.functions.measures import (
    HALF_CENTS,
    JOBS,
    N_SALARIED,
    POSTINGS,
    Measure,
    avg_salary_from_totals,
)
from hiremart.functions.periods import to_utc_date
from hiremart.plans.feed import (
    validate_rows,
    clean,
    current_versions,
    newest_versions,
    valid_rows,
)
from hiremart.streaming.running import (
    IncrementalTable,
    IncrementalAggregate,
    run_stream,
)

WINDOW_DAYS = 7
LATE_AFTER_DAYS = 30


def _hiring_rows(batch: DataFrame) -> DataFrame:
    period = "trunc(posting_date, 'month') AS period"
    return current_versions(batch).selectExpr(
        "source_job_id",
        "feed_id",
        "country",
        period,
        "job_count",
        "min_salary",
        "max_salary",
    )


def _hiring_totals(versions: DataFrame) -> DataFrame:
    # Sum salaries as decimals so that retracting a posting leaves no floating-point error.
    decimal_salary = Measure("half_cents", f"CAST({HALF_CENTS} AS decimal(18,0))")
    measures = [POSTINGS, JOBS, decimal_salary, N_SALARIED]
    return versions.groupBy("country", "period").agg(*(m.of_rows() for m in measures))


HIRING = IncrementalAggregate(
    "hiring_by_country",
    IncrementalTable("counted_versions", _hiring_rows, newest_versions),
    key="source_job_id",
    groups=["country", "period"],
    summarize=_hiring_totals,
    count="postings",
)


def stream_hiring_by_country(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain posting counts, job openings and average salary per country and month.

    A correction fully retracts the previous version's contribution, even from a different month.
    """
    snapshot = run_stream(
        spark, feed_dir, output_dir, HIRING.apply, files_per_batch, every
    )
    avg_salary = avg_salary_from_totals(F.col("half_cents").cast("double")).alias(
        "avg_salary"
    )
    return snapshot.read(HIRING.name).select(
        "country", "period", "postings", "jobs", avg_salary
    )


def _skill_mentions(batch: DataFrame) -> DataFrame:
    day = to_utc_date("received_at").alias("day")
    skill = F.explode("skills").alias("skill_name")
    return valid_rows(batch).select("source_job_id", day, skill).distinct()


def _window_totals(mentions: DataFrame) -> DataFrame:
    """Count distinct postings per sliding window and skill.

    A mention counts only in windows where it is the posting's first mention of that skill. This
    turns the distinct count into a sum, which is pre-aggregated before exploding days into windows.
    """
    window_spec = Window.partitionBy("source_job_id", "skill_name").orderBy("day")
    num_windows = F.least(
        F.datediff("day", F.lag("day").over(window_spec)), F.lit(WINDOW_DAYS)
    )
    return (
        mentions.withColumn("spans", num_windows)
        .groupBy("skill_name", "day", "spans")
        .count()
        .selectExpr(
            "*", "explode(sequence(date_sub(day, spans - 1), day)) AS start_date"
        )
        .groupBy("start_date", "skill_name")
        .agg(F.sum("count").alias("postings"))
    )


SKILL_DEMAND = IncrementalAggregate(
    "skill_demand",
    IncrementalTable(
        "skill_mentions", _skill_mentions, lambda mentions: mentions.distinct()
    ),
    key="source_job_id",
    groups=["start_date", "skill_name"],
    summarize=_window_totals,
    count="postings",
    reach=("day", WINDOW_DAYS - 1),
)


def stream_skill_demand(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain distinct posting counts per skill over seven-day sliding windows.

    A window starts on every UTC day. Each valid row, even if superseded, counts toward the seven
    windows that contain its received_at.
    """
    snapshot = run_stream(
        spark, feed_dir, output_dir, SKILL_DEMAND.apply, files_per_batch, every
    )
    return snapshot.read(SKILL_DEMAND.name)


_DELIVERY_KEYS = ["received_date", "portal_name"]


def _sum_copies(receipts: DataFrame) -> DataFrame:
    group_columns = ["feed_id", *_DELIVERY_KEYS, "is_valid", "is_late"]
    return receipts.groupBy(*group_columns).agg(F.sum("copies").alias("copies"))


def _received_versions(batch: DataFrame) -> DataFrame:
    rows = clean(validate_rows(batch), "is_valid")
    rows = rows.withColumn("received_date", to_utc_date("received_at"))
    is_late = f"is_valid AND datediff(received_date, posting_date) > {LATE_AFTER_DAYS} AS is_late"
    return _sum_copies(
        rows.selectExpr("feed_id", *_DELIVERY_KEYS, "is_valid", is_late, "1L AS copies")
    )


def _quality_totals(versions: DataFrame) -> DataFrame:
    return versions.groupBy(*_DELIVERY_KEYS).agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.expr("count_if(NOT is_valid) AS n_invalid"),
        F.expr("count_if(is_late) AS n_late"),
    )


FEED_QUALITY = IncrementalAggregate(
    "feed_quality",
    IncrementalTable("received_versions", _received_versions, _sum_copies),
    key="feed_id",
    groups=_DELIVERY_KEYS,
    summarize=_quality_totals,
    count="n_rows",
    reach=("received_date", 0),
)


def stream_feed_quality(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain counts of rows and of distinct, invalid and late versions per UTC day and portal.

    A valid version is late if it arrives more than 30 days after its posting_date.
    """
    snapshot = run_stream(
        spark, feed_dir, output_dir, FEED_QUALITY.apply, files_per_batch, every
    )
    return snapshot.read(FEED_QUALITY.name)

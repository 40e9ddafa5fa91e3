"""Plausibility checks that flag valid but probably incorrect values for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.measures import pay
from hiremart.operators.frames import union_all
from hiremart.operators.joins import lookup
from hiremart.plans.star import star_join
from hiremart.schema import DIM_TIME, MEMBER_TABLES, Table
from hiremart.sources.scratch import materialize
from hiremart.sources.warehouse import Warehouse, WarehouseLike, open_warehouse


def salary_outliers(
    spark: SparkSession, warehouse: WarehouseLike, factor: float = 5, min_peers: int = 5
) -> DataFrame:
    """Find postings whose pay is an outlier among their peers, such as hourly rates or extra zeros.

    A peer group shares a role and country, and ``typical_pay`` is the geometric mean of its
    positive pay values, of which there must be at least ``min_peers``. The ``finding`` is too_low
    or too_high when pay differs from that mean by a ratio greater than ``factor``. Postings with a
    null role also form peer groups.
    """
    peer_cols = ["role", "country"]
    postings = star_join(open_warehouse(spark, warehouse), peer_cols).select(
        "source_job_id", *peer_cols, pay()
    )
    keyed_df = materialize(postings.filter("pay IS NOT NULL")).withColumn(
        "member", F.struct(*peer_cols)
    )
    peer_stats = (
        keyed_df.filter("pay > 0")
        .groupBy("member")
        .agg(F.expr("exp(avg(ln(pay))) AS typical_pay"), F.count("*").alias("n_peers"))
        .filter(F.col("n_peers") >= min_peers)
    )
    finding_expr = "IF(pay < typical_pay, 'too_low', 'too_high') AS finding"
    return (
        lookup(keyed_df, materialize(peer_stats), "member", spread_by=["source_job_id"])
        .filter(
            ~F.col("pay").between(
                F.col("typical_pay") / factor, F.col("typical_pay") * factor
            )
        )
        .selectExpr(*postings.columns, "typical_pay", finding_expr)
    )


def _spellings(wh: Warehouse, table: Table) -> DataFrame:
    """Return each member's ``name`` and the normalized ``spelling`` used to match its variants."""
    normalized_exprs = (
        rf"trim(regexp_replace({column}, '[\\s\\h]+', ' '))"
        for column in table.natural_key
    )
    return wh.table(table).selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.id} AS member_id",
        f"concat_ws(' / ', {', '.join(table.natural_key)}) AS name",
        f"collate(concat_ws(' / ', {', '.join(normalized_exprs)}), 'UNICODE_CI') AS spelling",
    )


def member_name_variants(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Find dimension members whose names differ only in case, whitespace or Unicode form.

    Strings are compared exactly everywhere else, so reports list these separately. Variants of a
    name share a ``group_id``, their lowest id. The name-only dimensions are listed as dim_label.
    """
    wh = open_warehouse(spark, warehouse)
    members = union_all(
        _spellings(wh, table) for table in MEMBER_TABLES if table is not DIM_TIME
    )
    group_cols = ["table_name", "spelling"]
    groups = members.groupBy(*group_cols).agg(
        F.min("member_id").alias("group_id"), F.count("*").alias("n")
    )
    # Collated keys can't be salted. Joining to a materialized table lets Spark handle skew itself.
    variants = members.join(materialize(groups.filter("n > 1")), group_cols)
    return variants.select("table_name", "member_id", "name", "group_id")

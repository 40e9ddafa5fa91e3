"""Export a warehouse for a database that enforces the declared constraints."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.rules import matching_rule_names
from hiremart.operators.frames import union_all
from hiremart.operators.joins import (
    is_broadcastable,
    lookup,
    materialize_for_size_estimate,
)
from hiremart.operators.numbering import number_few_rows, number_rows
from hiremart.plans.links import with_link_ids
from hiremart.quality.constraints import find_violations
from hiremart.schema import (
    BRIDGES,
    DIM_LABEL,
    DIMENSIONS,
    FACT,
    FOREIGN_KEYS,
    LABEL_KINDS,
    Table,
)
from hiremart.session import run_concurrently
from hiremart.sources.scratch import materialize
from hiremart.sources.snapshots import Draft
from hiremart.sources.warehouse import (
    Warehouse,
    WarehouseLike,
    open_warehouse,
    split_labels,
)

QUARANTINE_TABLE = "set_aside"
MEMBER_IDS = "member_ids"


class ExportValidationError(ValueError):
    """Raised when the written export violates a declared constraint and is not published."""


def _validate_rows(
    table: Table, source_df: DataFrame, id_mappings: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add quarantine ``reasons`` and a ``new_<id>`` column per foreign key to ``source_df``."""
    df = source_df if table.natural_key else source_df.distinct()
    left_join = partial(
        lookup, how="left", spread_by=table.primary_key, sample_from=source_df
    )
    reasons = {f"missing_{column}": f"{column} IS NULL" for column in table.required}
    reasons |= {
        f"range_{column}": f"NOT ({rule})" for column, rule in table.ranges.items()
    }
    if natural_key := list(table.natural_key):
        groups = source_df.dropna(subset=natural_key).groupBy(*natural_key)
        key_stats = groups.agg(
            F.min(table.id).alias("first_id"), F.count("*").alias("n")
        )
        df = left_join(
            df,
            materialize_for_size_estimate(key_stats.filter("n > 1").drop("n")),
            natural_key,
        )
        reasons["repeated_key"] = f"{table.id} > first_id"
    for key in (key for key in FOREIGN_KEYS if key.child is table):
        df = left_join(df, id_mappings[key.parent], key.column)
        reasons[key.name] = f"new_{key.column} IS NULL"
    return materialize(df.selectExpr("*", f"{matching_rule_names(reasons)} AS reasons"))


def _export_valid_rows(
    draft: Draft, table: Table, validated_df: DataFrame
) -> DataFrame:
    """Write the valid rows with their new ids and return the old-to-new id mapping."""
    valid_df = validated_df.filter("size(reasons) = 0")
    if table is FACT:
        valid_df = valid_df.withColumn(f"new_{FACT.id}", F.col(FACT.id))
    elif table.natural_key:
        add_row_numbers = number_few_rows if is_broadcastable(valid_df) else number_rows
        new_id_expr = f"try_cast(number AS int) AS new_{table.id}"
        valid_df = add_row_numbers(valid_df, [table.id], "number").selectExpr(
            "*", new_id_expr
        )
    columns = (
        f"new_{c} AS {c}" if f"new_{c}" in valid_df.columns else c
        for c in table.columns
    )
    draft.write(table.name, valid_df.selectExpr(*columns))
    return valid_df.select(table.id, f"new_{table.id}")


def _build_quarantine_rows(table: Table, validated_df: DataFrame) -> DataFrame:
    row_json_expr = f"to_json(struct({', '.join(table.columns)})) AS stored_row"
    invalid_df = validated_df.filter("size(reasons) > 0")
    return invalid_df.selectExpr(
        f"'{table.name}' AS table_name", row_json_expr, "reasons"
    )


def export_for_database(
    spark: SparkSession, warehouse: WarehouseLike, output_dir: str | None = None
) -> DataFrame:
    """Export the fourteen tables so that they satisfy the declared database constraints.

    A row is quarantined if it lacks a required value, fails a range check, duplicates the natural
    key of a row with a lower id, or references a row that isn't exported. Label references must
    match the label's kind. Values are not repaired, and links are deduplicated. Each dimension's
    members get sequential int ids starting at 1, ordered by their stored ids.

    The export is validated, then published with the set_aside and member_ids tables. Returns
    each exported posting with its salaries and its new member, skill and benefit ids.
    """
    wh = open_warehouse(spark, warehouse)
    draft = Draft(spark, output_dir)
    if draft.root == wh.folder:
        raise ValueError(
            "An export would replace the warehouse; give it a folder of its own."
        )
    labels = split_labels(wh.table(DIM_LABEL))
    unknown_kind_labels = wh.table(DIM_LABEL).filter(~F.col("kind").isin(*LABEL_KINDS))
    validated_tables = {
        DIM_LABEL: unknown_kind_labels.withColumn(
            "reasons", F.array(F.lit("unknown_kind"))
        )
    }
    id_mappings: dict[Table, DataFrame] = {}

    def export_table(table: Table) -> None:
        source_df = labels[table.name] if table.name in labels else wh.table(table)
        validated_tables[table] = _validate_rows(
            table, source_df.select(*table.columns), id_mappings
        )
        id_mappings[table] = _export_valid_rows(draft, table, validated_tables[table])

    for tables in (DIMENSIONS.values(), [FACT], BRIDGES.values()):
        run_concurrently(spark, [partial(export_table, table) for table in tables])
    if violation := materialize(
        find_violations(Warehouse(spark, dict(draft.tables)))
    ).first():
        raise ExportValidationError(
            f"{violation.table_name} {violation.row_key} breaks {violation.rules}"
        )

    member_id_mapping = union_all(
        id_mappings[table]
        .select(F.lit(table.name), "*")
        .toDF("table_name", "stored_id", "new_id")
        for table in DIMENSIONS.values()
    )
    quarantine_df = union_all(
        _build_quarantine_rows(table, df) for table, df in validated_tables.items()
    )
    draft.write_all({MEMBER_IDS: member_id_mapping, QUARANTINE_TABLE: quarantine_df})
    exported_wh = Warehouse.of(draft.commit())
    fk_columns = [key.column for key in FOREIGN_KEYS if key.child is FACT]
    postings = exported_wh.fact.select(
        FACT.id, "source_job_id", "min_salary", "max_salary", *fk_columns
    )
    return with_link_ids(exported_wh, postings)

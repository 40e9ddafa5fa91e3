"""Spark jobs that validate a stored warehouse against its declared constraints."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.rules import any_rule_matches, matching_rule_names
from hiremart.operators.frames import stack_tables, union_all
from hiremart.operators.joins import is_broadcastable, lookup
from hiremart.schema import BRIDGES, FACT, FOREIGN_KEYS, ForeignKey, Table
from hiremart.session import run_concurrently
from hiremart.sources.scratch import materialize
from hiremart.sources.snapshots import StoredTable, publish_table
from hiremart.sources.warehouse import Warehouse, WarehouseLike, open_warehouse

RULE_CLASSES = ("not_null", "unique", "range", "reference")

Key = tuple[str, ...]


class SchemaMismatch(ValueError):
    """Raised when declared columns are missing from stored tables or have the wrong type."""


def schema_differences(wh: Warehouse) -> list[str]:
    """List the declared columns that are missing from a table's schema or have the wrong type."""

    def diff_table_schema(table: Table) -> list[str]:
        source = wh.sources[table.name]
        is_stored = isinstance(source, StoredTable)
        parts = map(wh.spark.read.parquet, source.parts) if is_stored else [source]
        mismatches = (
            f"{table.name}.{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
            for actual_types in (dict(part.dtypes) for part in parts)
            for name, expected_type in table.columns.items()
            if actual_types.get(name) != expected_type
        )
        return list(dict.fromkeys(mismatches))

    diffs_per_table = run_concurrently(
        wh.spark, [partial(diff_table_schema, table) for table in wh.layout]
    )
    return [diff for table_diffs in diffs_per_table for diff in table_diffs]


def _range_rules(table: Table) -> dict[str, str]:
    return {column: f"NOT ({predicate})" for column, predicate in table.ranges.items()}


def _foreign_keys(table: Table) -> list[ForeignKey]:
    return [key for key in FOREIGN_KEYS if key.child is table]


def with_orphan_flags(wh: Warehouse, table: Table) -> tuple[DataFrame, dict[str, str]]:
    """Return ``table`` with orphan flags, and the SQL violation condition for each foreign key.

    Rows are checked directly against a small parent's ids. For a large parent they are joined to
    the ids missing from it, which are normally few, so the rows themselves aren't shuffled.
    """
    child_df = flagged_df = wh.table(table)
    orphan_rules = {}
    for key in _foreign_keys(table):
        parent_ids = wh.table(key.parent).select(key.column)
        if is_broadcastable(parent_ids):
            matching_parents = parent_ids.filter(
                F.col(key.column) == F.col(f"child.{key.column}").outer()
            )
            flagged_df = flagged_df.alias("child").withColumn(
                key.name, ~matching_parents.exists()
            )
        else:
            orphan_ids = (
                child_df.select(key.column)
                .distinct()
                .join(parent_ids, key.column, "left_anti")
            )
            orphan_ids = materialize(orphan_ids.withColumn(key.name, F.lit(True)))
            flagged_df = lookup(
                flagged_df,
                orphan_ids,
                key.column,
                "left",
                spread_by=table.primary_key,
                sample_from=child_df,
            )
        orphan_rules[key.name] = f"({key.name} IS TRUE AND {key.column} IS NOT NULL)"
    return flagged_df, orphan_rules


def _find_duplicate_values(df: DataFrame, key: Key) -> DataFrame:
    """Return the duplicated values of ``key``. A key that contains a null never conflicts."""
    return (
        df.dropna(subset=list(key))
        .groupBy(*key)
        .count()
        .filter("count > 1")
        .drop("count")
    )


def _keys_with_possible_duplicates(wh: Warehouse) -> list[tuple[Table, Key]]:
    """Find the primary and natural keys that may have duplicates, in one shuffle for all tables.

    Keys are compared by their columns' hashes, so each one returned still needs an exact check.
    """
    keys = [
        (t, key) for t in wh.layout for key in (t.primary_key, t.natural_key) if key
    ]
    hashes = union_all(
        wh.table(table)
        .dropna(subset=list(key))
        .selectExpr(
            f"{index} AS key",
            *(f"xxhash64({c}) AS part_{n}" for n, c in enumerate(key)),
        )
        for index, (table, key) in enumerate(keys)
    )
    duplicate_hashes = hashes.groupBy(*hashes.columns).count().filter("count > 1")
    return [
        keys[index] for (index,) in duplicate_hashes.select("key").distinct().collect()
    ]


def _find_table_violations(
    wh: Warehouse, table: Table, keys_to_check: Sequence[Key]
) -> DataFrame:
    """Find the rules that each row of ``table`` violates, with their rule classes, in one pass."""
    flagged_df, orphan_rules = with_orphan_flags(wh, table)
    unique_rules = {}
    for key in keys_to_check:
        name = "primary_key" if key == table.primary_key else "natural_key"
        duplicates = materialize(
            _find_duplicate_values(wh.table(table), key).withColumn(name, F.lit(True))
        )
        flagged_df = lookup(
            flagged_df, duplicates, key, "left", spread_by=list(table.columns)
        )
        unique_rules[name] = name
    not_null_rules = {
        column: f"{column} IS NULL" for column in table.primary_key + table.required
    }
    rules_by_class = dict(
        zip(
            RULE_CLASSES,
            [not_null_rules, unique_rules, _range_rules(table), orphan_rules],
        )
    )
    rules = {
        f"{rule_class}:{name}": condition
        for rule_class, conditions in rules_by_class.items()
        for name, condition in conditions.items()
    }
    return flagged_df.filter(any_rule_matches(rules)).selectExpr(
        f"'{table.name}' AS table_name",
        f"to_json(struct({', '.join(table.primary_key)})) AS row_key",
        f"{matching_rule_names(rules)} AS rules",
    )


def find_violations(wh: Warehouse) -> DataFrame:
    """Return table_name, row_key and ``rules`` for each stored row that violates a constraint.

    A rule is named ``<class>:<name>``, such as ``range:max_salary`` or ``reference:fk_portal``.
    """
    keys_to_check = _keys_with_possible_duplicates(wh)
    return union_all(
        _find_table_violations(
            wh, table, [key for key_table, key in keys_to_check if key_table is table]
        )
        for table in wh.layout
    )


def validate_warehouse(
    spark: SparkSession, warehouse: WarehouseLike, output_dir: str | None = None
) -> DataFrame:
    """Check every declared constraint and publish the ``violations`` table.

    Returns ``rows_checked``, ``bad_rows`` and ``passed`` per table and rule class (not_null,
    unique, range, reference). Raises ``SchemaMismatch`` if a table doesn't have its declared
    columns and types, as its rows then can't be validated.
    """
    wh = open_warehouse(spark, warehouse)
    if differences := schema_differences(wh):
        raise SchemaMismatch("; ".join(differences))
    violations = publish_table("violations", find_violations(wh), output_dir)
    all_rows = stack_tables(
        {table.name: wh.table(table).select() for table in wh.layout}
    )
    result_structs = ", ".join(
        f"struct('{name}' AS rule_class, sum(row_count) AS rows_checked, "
        f"count_if(contains(rules, '{name}:')) AS bad_rows)"
        for name in RULE_CLASSES
    )
    return (
        union_all(
            [
                all_rows,
                violations.selectExpr("table_name", "array_join(rules, ' ') AS rules"),
            ]
        )
        .groupBy("table_name")
        .agg(F.expr(f"array({result_structs}) AS verdicts"))
        .select("table_name", F.inline("verdicts"))
        .withColumn("passed", F.expr("bad_rows = 0"))
    )


def check_warehouse_ranges(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Report each range violation in each stored row. A null operand passes, and NaN fails."""
    wh = open_warehouse(spark, warehouse)
    return union_all(
        wh.table(table)
        .filter(any_rule_matches(_range_rules(table)))
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id} AS row_id",
            f"explode({matching_rule_names(_range_rules(table))}) AS column_name",
        )
        for table in wh.layout
        if table.ranges
    )


def check_references(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Report orphaned postings and links, with one row per violated foreign key.

    ``member_id`` is the unmatched id for a posting, and the skill or benefit id for a link.
    """
    wh = open_warehouse(spark, warehouse)

    def find_orphans(table: Table, member_id_expr: str) -> DataFrame:
        flagged_df, orphan_rules = with_orphan_flags(wh, table)
        return (
            flagged_df.filter(any_rule_matches(orphan_rules))
            .selectExpr(
                "*", f"explode({matching_rule_names(orphan_rules)}) AS constraint_name"
            )
            .selectExpr(
                "constraint_name", "fact_job_id", f"{member_id_expr} AS member_id"
            )
        )

    when_clauses = " ".join(
        f"WHEN '{key.name}' THEN {key.column}" for key in _foreign_keys(FACT)
    )
    orphan_links = [
        find_orphans(bridge, f"{kind}_id") for kind, bridge in BRIDGES.items()
    ]
    return union_all(
        [find_orphans(FACT, f"CASE constraint_name {when_clauses} END"), *orphan_links]
    )

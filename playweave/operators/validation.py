"""Validate tables against their key, not-null, length and foreign key constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    length,
    lit,
    shiftright,
    sort_array,
    when,
)

from playweave.operators.joins import skew_join, union_by_name
from playweave.sources.schemas import TableSpec


class IntegrityError(ValueError):
    """A table cannot be loaded because of duplicate primary keys or nulls in required columns."""


def require_integrity(rows: DataFrame, spec: TableSpec) -> None:
    """Raise ``IntegrityError`` on a null in a required column or a duplicate integer primary key.

    Keys are aggregated into 64-bit bitmaps, so each bucket of consecutive ids shuffles as one row.
    """
    null_checks = [
        bool_or(isnull(name)).alias(f"a null {name}") for name in spec.required
    ]
    distinct_count = bit_count(bit_or(expr(f"shiftleft(1L, int({spec.key} & 63))")))
    duplicate_check = (distinct_count < count(spec.key)).alias(f"a repeated {spec.key}")
    buckets_df = (
        rows.groupBy(shiftright(spec.key, 6).alias("run"))
        .agg(*null_checks, duplicate_check)
        .drop("run")
    )
    check_results = buckets_df.agg(
        *[bool_or(name).alias(name) for name in buckets_df.columns]
    ).first()
    violations = [check for check, failed in check_results.asDict().items() if failed]
    if violations:
        raise IntegrityError(f"table {spec.name} has {' and '.join(violations)}")


def find_rule_violations(
    rows: DataFrame, spec: TableSpec, references: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Return one row per violation, with the primary key as ``row_id`` and the violated ``rule``.

    ``references`` maps each foreign key column to its parent table.
    """

    def to_violations(invalid_df: DataFrame, rule: Column) -> DataFrame:
        return invalid_df.select(col(spec.key).alias("row_id"), rule.alias("rule"))

    length_checks = [
        when(length(name) > max_length, f"{name}_too_long")
        for name, max_length in spec.max_lengths.items()
    ]
    violation_dfs = (
        [to_violations(rows, explode(array_compact(array(*length_checks))))]
        if length_checks
        else []
    )
    for name in spec.unique:
        duplicate_values_df = rows.groupBy(name).count().filter("count > 1")
        duplicate_rows_df = skew_join(
            rows.select(spec.key, name), duplicate_values_df, name, "left_semi"
        )
        violation_dfs.append(to_violations(duplicate_rows_df, lit(f"{name}_repeated")))
    for name, parent_df in (references or {}).items():
        orphans_df = skew_join(
            rows.select(spec.key, name), parent_df.select(name), name, "left_anti"
        )
        violation_dfs.append(
            to_violations(orphans_df, lit(f"unknown_{name.removesuffix('_id')}"))
        )
    return union_by_name(violation_dfs)


def get_invalid_rows(
    rows: DataFrame, spec: TableSpec, violations_df: DataFrame
) -> DataFrame:
    """Return the invalid rows with all their columns, plus an array of the violated ``rules``."""
    rules_df = violations_df.groupBy(col("row_id").alias(spec.key)).agg(
        sort_array(collect_list("rule")).alias("rules")
    )
    return rows.join(rules_df, spec.key)

"""Declarative column rules and the data quality suite that validates the layers.

A rule config maps each table's logical name to its columns and their rules:

    {"clean": {"event_id": [NotNull(), Unique()]}}
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.domain import EVENT_TYPES
from stockflow.operators.checks import (
    find_row_count_mismatch,
    has_unknown_movement_type,
    is_negative_restock,
)
from stockflow.operators.history_checks import count_overlaps, wrong_current_counts
from stockflow.operators.keys import union_by_name

Violations = Column | DataFrame
"""Either a predicate that matches failing rows, or a single-row DataFrame with the violation count."""


@dataclass(frozen=True)
class NotNull:
    """Require the column to be non-null."""

    name: ClassVar[str] = "not_null"

    def offending_values(self, df: DataFrame, column: str) -> DataFrame:
        """Return one row with the null count, or no rows if there are no nulls."""
        return _count_values(df.where(F.isnull(column)), column)

    def violations(self, df: DataFrame, column: str) -> Violations:
        """Return a predicate that flags each row with a null value as a violation."""
        return F.isnull(column)


@dataclass(frozen=True)
class Unique:
    """Require the column's values to be unique; nulls are ignored."""

    name: ClassVar[str] = "unique"

    def offending_values(self, df: DataFrame, column: str) -> DataFrame:
        """Return the duplicated values with their row counts."""
        return _count_values(df.where(F.isnotnull(column)), column).where(
            F.col("row_count") > 1
        )

    def violations(self, df: DataFrame, column: str) -> Violations:
        """Count one violation per distinct duplicated value."""
        return _count_rows(self.offending_values(df, column))


@dataclass(frozen=True)
class AcceptedValues:
    """Require the column to contain only the listed values; nulls are ignored."""

    values: tuple
    name: ClassVar[str] = "accepted_values"

    def offending_values(self, df: DataFrame, column: str) -> DataFrame:
        """Return the values outside the accepted list with their row counts."""
        return _count_values(df.where(~F.col(column).isin(*self.values)), column)

    def violations(self, df: DataFrame, column: str) -> Violations:
        """Count one violation per distinct value outside the accepted list."""
        return _count_rows(self.offending_values(df, column))


Rule = NotNull | Unique | AcceptedValues
RuleConfig = Mapping[str, Mapping[str, Sequence[Rule]]]

LAYER_RULES: RuleConfig = {
    "clean": {
        "event_id": [NotNull(), Unique()],
        "event_type": [AcceptedValues(EVENT_TYPES)],
        "product_id": [NotNull()],
    },
    "quarantine": {"quarantine_reason": [NotNull()]},
    "stock_levels": {"product_id": [NotNull()], "warehouse_id": [NotNull()]},
    "dim_product": {
        "product_id": [NotNull()],
        "unit_price": [NotNull()],
        "is_current": [NotNull()],
    },
    "low_stock_alerts": {"product_id": [NotNull()]},
    "quarantine_summary": {"quarantine_reason": [NotNull(), Unique()]},
}

INPUT_RULES: RuleConfig = {
    "bronze_events": LAYER_RULES["clean"],
    "product_versions": LAYER_RULES["dim_product"],
    "opening_stock": LAYER_RULES["stock_levels"],
}


@dataclass(frozen=True)
class Check:
    """A data quality check, which produces one row in the suite report."""

    table: str
    name: str
    violations: Violations


def find_rule_violations(
    tables: Mapping[str, DataFrame], rule_config: RuleConfig
) -> DataFrame:
    """Return every value that violates a configured rule, with its row count."""
    return union_by_name(
        rule.offending_values(tables[table], column).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(rule.name).alias("rule_name"),
            "bad_value",
            "row_count",
        )
        for table, column, rule in _declared(rule_config)
    )


def build_layer_checks(
    tables: Mapping[str, DataFrame], rule_config: RuleConfig = LAYER_RULES
) -> Iterator[Check]:
    """Yield a check per configured column rule, then the checks that span multiple columns, rows or tables."""
    for table, column, rule in _declared(rule_config):
        yield Check(
            table, f"{rule.name}_{column}", rule.violations(tables[table], column)
        )

    mismatch = find_row_count_mismatch(
        tables["bronze"], tables["clean"], tables["quarantine"], tables.get("recovered")
    )
    yield Check("clean", "layer_reconciliation", _count_rows(mismatch))
    yield Check("clean", "movement_types_known", has_unknown_movement_type())
    yield Check("clean", "restock_never_negative", is_negative_restock())
    yield Check(
        "dim_product", "versions_no_overlap", count_overlaps(tables["dim_product"])
    )
    yield Check(
        "dim_product",
        "one_current_version",
        _count_rows(wrong_current_counts(tables["dim_product"])),
    )


def build_suite_report(
    tables: Mapping[str, DataFrame], checks: Iterable[Check] | None = None
) -> DataFrame:
    """Return one row per check (default: `build_layer_checks`) with its `violations` and a PASS or FAIL `status`.

    `tables` maps logical names to the layers and marts. All checks run in a single query, so a failing
    check does not stop the others, and all row-level predicates on a table share one scan.
    """
    results, counts_by_table = [], defaultdict(list)
    for check in build_layer_checks(tables) if checks is None else checks:
        if isinstance(check.violations, DataFrame):
            results.append(
                _unpivot_check_counts(check.table, check.violations.toDF(check.name))
            )
        else:
            counts_by_table[check.table].append(
                F.count_if(check.violations).alias(check.name)
            )
    results += [
        _unpivot_check_counts(table, tables[table].agg(*counts))
        for table, counts in counts_by_table.items()
    ]
    return union_by_name(results).withColumn(
        "status", F.when(F.col("violations") == 0, "PASS").otherwise("FAIL")
    )


def _declared(rule_config: RuleConfig) -> Iterator[tuple[str, str, Rule]]:
    for table, columns in rule_config.items():
        for column, rules in columns.items():
            for rule in rules:
                yield table, column, rule


def _count_values(df: DataFrame, column: str) -> DataFrame:
    counts = df.groupBy(column).agg(F.count("*").alias("row_count"))
    return counts.select(F.col(column).cast("string").alias("bad_value"), "row_count")


def _count_rows(df: DataFrame) -> DataFrame:
    return df.groupBy().count()


def _unpivot_check_counts(table: str, counts: DataFrame) -> DataFrame:
    """Unpivot a single row with one column per check into one row per check."""
    return counts.withColumn("table_name", F.lit(table)).unpivot(
        "table_name", None, "check_name", "violations"
    )

"""Skew-tolerant window functions, such as running totals, lag and lead, for groups of any size.

A window partitioned by product sends all rows of a hot key to one task. This module uses such a
window only for groups that fit in a task. Skewed groups are range-partitioned by group and sort keys
into evenly sized slices, regardless of their distribution. Each slice is scanned independently,
then adjusted using one summary row from each of the other slices:

    groups = OrderedGroups.of(movements, ["product_id"], ["moved_at", "event_id"])
    groups.scan(balance=running_sum(F.col("units"))).rows
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockflow.operators.keys import join_null_safe
from stockflow.scratch import is_broadcastable, materialize

_SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_position"
_GLOBAL_GROUP_COLUMN = "_only_group"


@dataclass(frozen=True)
class Scan:
    """A window calculation decomposed so that it can be evaluated per slice."""

    within: Callable[[WindowSpec], Column]
    """Computes the partial result within one slice."""
    summary: Column
    """The per-slice aggregate that other slices need."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes the carry from the summaries of the group's other slices."""
    combine: Callable[[Column, Column], Column]
    """Merges the partial result with the carry, which is null when no other slice contributes."""


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add_carry(own: Column, carried: Column) -> Column:
    return own + F.coalesce(carried, F.lit(0))


def running_sum(value: Column) -> Scan:
    """Sum `value` up to and including the current row. `value` must be non-null."""
    return Scan(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=_add_carry,
    )


def row_number() -> Scan:
    """Number the rows of each group from 1, using 64-bit integers."""
    return running_sum(F.lit(1))


def group_sum(value: Column) -> Scan:
    """Sum `value` over the entire group. `value` must be non-null."""
    return Scan(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_unbounded_frame(window))
        - summary,
        combine=_add_carry,
    )


def min_before(value: Column) -> Scan:
    """Compute the minimum `value` over the preceding rows; null for the first row."""
    return Scan(
        within=lambda window: F.min(value).over(_preceding_frame(window)),
        summary=F.min(value),
        across=lambda summary, window: F.min(summary).over(_preceding_frame(window)),
        combine=F.least,
    )


def max_before(value: Column) -> Scan:
    """Compute the maximum `value` over the preceding rows; null for the first row."""
    return Scan(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=F.max(value),
        across=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combine=F.greatest,
    )


def lag(value: Column) -> Scan:
    """Get `value` from the previous row, or null for the first row. `value` must be non-null."""
    return Scan(
        within=lambda window: F.lag(value).over(window),
        summary=F.max_by(value, _POSITION_COLUMN),
        across=lambda summary, window: F.lag(summary).over(window),
        combine=F.coalesce,
    )


def lead(value: Column) -> Scan:
    """Get `value` from the next row, or null for the last row. `value` must be non-null."""
    return Scan(
        within=lambda window: F.lead(value).over(window),
        summary=F.min_by(value, _POSITION_COLUMN),
        across=lambda summary, window: F.lead(summary).over(window),
        combine=F.coalesce,
    )


def forward_fill(value: Column) -> Scan:
    """Get the last non-null `value` up to and including the current row. Used for as-of joins."""
    return Scan(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=F.max_by(value, F.when(value.isNotNull(), F.col(_POSITION_COLUMN))),
        across=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped and ordered rows that can be reused across multiple scans."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    whole: DataFrame
    """Rows of the groups that fit in a single task."""
    sliced: DataFrame | None
    """Rows of the skewed groups with their slice IDs, or None if no group is skewed."""
    is_spread: bool = False
    """Whether a previous scan has already repartitioned the rows into one partition per slice."""

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Group `df` by `keys`, or as one global group if `keys` is empty. Ties in `order_by` are broken arbitrarily."""
        if not keys:
            df = df.withColumn(_GLOBAL_GROUP_COLUMN, F.lit(True))
            keys = [_GLOBAL_GROUP_COLUMN]
        elif is_broadcastable(df):
            return cls(keys, order_by, df, None)

        materialized = materialize(df)
        group_hash = F.xxhash64(*keys)
        if is_broadcastable(materialized) or not (
            skewed_hashes := _find_skewed_groups(materialized, group_hash)
        ):
            return cls(keys, order_by, materialized, None)
        is_skewed = group_hash.isin(skewed_hashes)
        # The file row index breaks ties, so rows with identical timestamps can still be split across slices.
        skewed_rows = materialized.where(is_skewed).withColumn(
            _POSITION_COLUMN, F.col("_metadata.row_index")
        )
        return cls(
            keys,
            order_by,
            materialized.where(~is_skewed),
            _materialize_sorted_slices(
                skewed_rows, [*keys, *order_by, _POSITION_COLUMN]
            ),
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, including the columns added by scans."""
        df = (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(
                self.sliced.drop(_SLICE_COLUMN, _POSITION_COLUMN)
            )
        )
        return df.drop(_GLOBAL_GROUP_COLUMN)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows for the next scan without sorting again."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced)

    def scan(self, **scans: Scan) -> "OrderedGroups":
        """Add one column per named scan."""
        whole = _apply_window_scans(
            self.whole, Window.partitionBy(*self.keys).orderBy(*self.order), scans
        )
        sliced = None if self.sliced is None else self._scan_slices(self.sliced, scans)
        return replace(self, whole=whole, sliced=sliced, is_spread=True)

    def _scan_slices(self, df: DataFrame, scans: Mapping[str, Scan]) -> DataFrame:
        slice_keys = [*self.keys, _SLICE_COLUMN]
        summaries = df.groupBy(*slice_keys).agg(
            *(scan.summary.alias(name) for name, scan in scans.items())
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carry_columns = (
            scan.across(F.col(name), summary_window).alias(_carry_column_name(name))
            for name, scan in scans.items()
        )
        # Safe to broadcast: one summary per slice plus one per skewed group is under two per shuffle partition.
        carries = F.broadcast(summaries.select(*slice_keys, *carry_columns))

        if not self.is_spread:
            df = df.repartitionById(len(df.inputFiles()), _SLICE_COLUMN)
        scanned = _apply_window_scans(
            df, Window.partitionBy(*slice_keys).orderBy(_POSITION_COLUMN), scans
        )
        result_columns = {
            name: scan.combine(F.col(name), F.col(_carry_column_name(name)))
            for name, scan in scans.items()
        }
        return (
            join_null_safe(scanned, carries, slice_keys, "left")
            .withColumns(result_columns)
            .drop(*map(_carry_column_name, scans))
        )


def _find_skewed_groups(df: DataFrame, group_hash: Column) -> list[int]:
    """Collect the hashes of groups larger than an average shuffle partition; these are always fewer than the partitions."""
    avg_partition_rows = df.count() / int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    skewed_groups = (
        df.groupBy(group_hash.alias("id"))
        .count()
        .where(F.col("count") > avg_partition_rows)
    )
    return [row.id for row in skewed_groups.collect()]


def _materialize_sorted_slices(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort `df` into numbered slices of one file each.

    The result is materialized because Spark resamples the range boundaries for every query, and all
    scans and retries must see the same boundaries.
    """
    sorted_rows = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index_columns = {
        _SLICE_COLUMN: F.spark_partition_id(),
        _POSITION_COLUMN: F.monotonically_increasing_id(),
    }
    return materialize(sorted_rows.withColumns(index_columns))


def _apply_window_scans(
    df: DataFrame, window: WindowSpec, scans: Mapping[str, Scan]
) -> DataFrame:
    return df.withColumns({name: scan.within(window) for name, scan in scans.items()})


def _carry_column_name(name: str) -> str:
    return f"_carry_{name}"

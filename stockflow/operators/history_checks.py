"""Data quality checks for the price histories in the product dimension. Each returns the violations it finds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.domain import OPEN_END_TS
from stockflow.functions.aggregates import total, sum_if
from stockflow.operators.dimension import count_versions
from stockflow.operators.keys import union_by_name
from stockflow.operators.ordered import (
    OrderedGroups,
    group_sum,
    max_before,
    running_sum,
)
from stockflow.scratch import materialize

_PERIOD_COLUMNS = ("product_id", "start_ts", "end_ts")

# The range join buckets versions into blocks of 2^6 consecutive starts.
_BLOCK_BITS = 6


def wrong_current_counts(versions: DataFrame) -> DataFrame:
    """Return the products that do not have exactly one current row."""
    return (
        count_versions(versions)
        .where(F.col("current_count") != 1)
        .select("product_id", "current_count")
    )


def overlapping_versions(versions: DataFrame) -> DataFrame:
    """Return each pair from `find_overlapping_periods` in both directions, repeated for duplicate rows."""
    pairs = find_overlapping_periods(versions)
    both_directions = F.array(
        F.struct("start_ts", "end_ts", "other_start_ts", "other_end_ts"),
        F.struct(
            F.col("other_start_ts").alias("start_ts"),
            F.col("other_end_ts").alias("end_ts"),
            F.col("start_ts").alias("other_start_ts"),
            F.col("end_ts").alias("other_end_ts"),
        ),
    )
    # Repartition between the two explodes so that a pair's duplicates are expanded across many tasks.
    exploded = pairs.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).repartition(*pairs.columns, "copy")
    return exploded.withColumn(
        "other_copy", F.explode(F.sequence(F.lit(1), "other_copies"))
    ).select("product_id", F.inline(both_directions))


def find_overlapping_periods(versions: DataFrame) -> DataFrame:
    """Return each product's distinct pairs of overlapping periods with different starts, earlier period first.

    `copies` and `other_copies` hold the row count of each period. To avoid a full self-join per
    product, periods are numbered by start time and bucketed into blocks. Each period joins only
    the blocks containing periods that start within it, so a valid history produces no candidate pairs.
    """
    periods = materialize(_number_periods(versions))
    first_block = F.shiftright(F.col("starts_through") + 1, _BLOCK_BITS)
    last_block = F.shiftright("starts_before_end", _BLOCK_BITS)
    # A small input can fan out into many pairs, so repartition across all cores regardless of its size.
    covering_periods = (
        periods.where(F.col("starts_before_end") > F.col("starts_through"))
        .repartition(
            versions.sparkSession.sparkContext.defaultParallelism, *_PERIOD_COLUMNS
        )
        .withColumn("block", F.explode(F.sequence(first_block, last_block)))
    )
    other_periods = periods.select(
        "product_id",
        F.shiftright("number", _BLOCK_BITS).alias("block"),
        *(
            F.col(name).alias(f"other_{name}")
            for name in ("start_ts", "end_ts", "copies")
        ),
    )
    return (
        covering_periods.join(other_periods, ["product_id", "block"])
        .where(
            "start_ts < other_start_ts AND other_start_ts < end_ts AND start_ts < other_end_ts"
        )
        .select(
            "product_id",
            "start_ts",
            "end_ts",
            "copies",
            "other_start_ts",
            "other_end_ts",
            "other_copies",
        )
    )


def count_overlaps(versions: DataFrame) -> DataFrame:
    """Return one row with the number of `pairs` in `overlapping_versions`, without generating them.

    A sweep line over each product's starts and ends counts the earlier periods still open when a
    period starts. An inverted period (end before start) overlaps only those that span both timestamps.
    """
    start = F.col("start_ts")
    end = F.col("end_ts")
    copies = F.col("copies")
    point_type = F.col("mark")
    # At equal timestamps, ends sort first and starts last, so adjacent periods do not count as overlapping.
    end_point, query_point, start_point = range(3)
    points = _get_distinct_periods(versions).select(
        "*", F.posexplode(F.array(end, F.least(start, end), start)).alias("mark", "at")
    )
    is_inverted = (end < start).cast("int")
    scanned = OrderedGroups.of(
        points.where((point_type == query_point) | (start < end)),
        ["product_id"],
        ["at", "mark"],
    ).scan(
        running=running_sum(
            F.when(point_type == start_point, copies)
            .when(point_type == end_point, -copies)
            .otherwise(0)
        ),
        rank=running_sum(is_inverted),
        ranks=group_sum(is_inverted),
    )
    non_inverted = scanned.rows.where((point_type == query_point) & (start <= end))
    inverted = _count_spanning_periods(
        scanned.rows.where(
            (end < start)
            | ((point_type == start_point) & (F.col("rank") < F.col("ranks")))
        )
    )
    return union_by_name([non_inverted, inverted]).agg(
        total(2 * copies * F.col("running")).alias("pairs")
    )


def continuity_problems(versions: DataFrame) -> DataFrame:
    """Count rows per product for each violation type that the overlap check cannot detect.

    `untimed` rows have a null start or end and are excluded from the other checks. The rest may be
    `inverted`, share the `same_start`, follow a `gap`, or have an `is_current` flag that contradicts
    their end (`wrong_flag`).
    """
    start = F.col("effective_start_ts")
    end = F.col("effective_end_ts")
    row_count = F.col("rows")
    has_bounds = start.isNotNull() & end.isNotNull()
    flag_contradicts_end = F.coalesce("is_current", F.lit(False)) != (
        end == F.lit(OPEN_END_TS)
    )
    stats_by_start = (
        versions.dropna(subset=["product_id"])
        .groupBy("product_id", F.when(has_bounds, start).alias("start"))
        .agg(
            F.count("*").alias("rows"),
            F.max(F.when(has_bounds, end)).alias("end"),
            F.count_if(end < start).alias("inverted"),
            F.count_if(has_bounds & flag_contradicts_end).alias("wrong_flag"),
        )
    )
    scanned = OrderedGroups.of(stats_by_start, ["product_id"], ["start"]).scan(
        covered_until=max_before(F.col("end"))
    )
    problem_counts = scanned.rows.groupBy("product_id").agg(
        sum_if(F.isnull("start"), row_count).alias("untimed"),
        total("inverted").alias("inverted"),
        sum_if(F.isnotnull("start") & (row_count > 1), row_count).alias("same_start"),
        sum_if(F.col("covered_until") < F.col("start"), row_count).alias("gap"),
        total("wrong_flag").alias("wrong_flag"),
    )
    return problem_counts.unpivot("product_id", None, "problem", "row_count").where(
        F.col("row_count") > 0
    )


def _get_distinct_periods(versions: DataFrame) -> DataFrame:
    """Return the distinct non-null (product_id, start_ts, end_ts) periods, with their row counts in `copies`."""
    periods = (
        versions.select("product_id", "effective_start_ts", "effective_end_ts")
        .toDF(*_PERIOD_COLUMNS)
        .dropna()
    )
    return periods.groupBy(*_PERIOD_COLUMNS).agg(F.count("*").alias("copies"))


def _count_spanning_periods(periods: DataFrame) -> DataFrame:
    """For each inverted period, count the non-inverted periods of lower `rank` still `running` at its start.

    At the highest bit where two ranks differ, the lower rank has 0 and the higher has 1. So for each
    bit, the periods that share all higher bits are scanned once, in descending timestamp order.
    """
    is_inverted = F.col("end_ts") < F.col("start_ts")
    periods_by_bit = periods.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.length(F.bin("ranks")) - 1))
    )
    candidates = periods_by_bit.where(
        F.bit_get("rank", "bit") == is_inverted.cast("int")
    ).select(
        "product_id",
        "bit",
        F.expr("shiftright(rank, bit + 1)").alias("higher_bits"),
        F.greatest("start_ts", "end_ts").alias("reach"),
        is_inverted.alias("inverted"),
        "copies",
    )
    groups = OrderedGroups.of(
        candidates,
        ["product_id", "bit", "higher_bits"],
        [F.desc("reach"), F.desc("inverted")],
    )
    non_inverted_copies = F.when(F.col("inverted"), 0).otherwise(F.col("copies"))
    return groups.scan(running=running_sum(non_inverted_copies)).rows.where("inverted")


def _number_periods(versions: DataFrame) -> DataFrame:
    """Return each product's distinct periods with the running count of starts at three points.

    `number` is the period's row number, `starts_through` is the count of starts at or before its
    start, and `starts_before_end` is the count of starts strictly before its end.
    """
    # The order of these entries is also the tie-breaker for equal timestamps.
    point_columns = {
        "starts_before_end": "end_ts",
        "number": "start_ts",
        "starts_through": "start_ts",
    }
    points = _get_distinct_periods(versions).select(
        "*", F.posexplode(F.array(*point_columns.values())).alias("reading", "at")
    )
    is_start = F.col("reading") == list(point_columns).index("number")
    scanned = OrderedGroups.of(
        points, ["product_id"], ["at", "reading", "start_ts", "end_ts"]
    ).scan(starts=running_sum(is_start.cast("int")))
    return scanned.rows.groupBy(*_PERIOD_COLUMNS, "copies").agg(
        *(
            F.max(F.when(F.col("reading") == index, F.col("starts"))).alias(name)
            for index, name in enumerate(point_columns)
        )
    )

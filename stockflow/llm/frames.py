"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from contextvars import copy_context
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.arrays import is_run_start
from stockflow.scratch import materialize, scratch_scope
from stockflow.session import session_settings

# Rows matching on both keys have the same text, so ids may be null or duplicated. Duplicate texts still spread across tasks.
ROW_KEY = ["id_key", "text_key"]
ROW_KEY_SCHEMA = "id_key long, text_key long"

SPANS_TYPE = "array<struct<start: long, end: long>>"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# By default, Spark leaves a skewed join key in one task if the next step groups by that key.
_FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def settle(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared scratch storage, clean up upstream shuffle files, and return the stored copy.

    Skewed keys in upstream joins are split across tasks, unless the session has disabled that.
    """
    spark = rows.sparkSession
    with session_settings(
        spark,
        {
            **_SHUFFLE_CLEANUP_CONF,
            _FORCE_SKEW_JOIN_KEY: spark.conf.get(_FORCE_SKEW_JOIN_KEY, "true"),
        },
    ):
        return materialize(rows)


def settled[**P](steps: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result with `settle`, then delete its intermediate scratch data."""

    @wraps(steps)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope():
            return outer_context.run(settle, steps(*args, **kwargs))

    return wrapper


def row_key() -> list[Column]:
    """Return the `ROW_KEY` columns, computed from `doc_id` and `text`."""
    return [F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key")]


def prepare_scoring_input(documents: DataFrame, held_out: Column) -> DataFrame:
    """Select the language model input: `doc_id`, `text_key` (to distinguish duplicate ids), `held_out` and `text`.

    Rows where `held_out` is null are treated as training data.
    """
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    return documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"), is_held_out, "text"
    )


def with_struct_fields(rows: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    return flatten_result(
        rows.select(F.struct("*").alias("row"), result.alias("result"))
    )


def with_joined_fields(
    documents: DataFrame,
    annotations: DataFrame,
    build_result: Callable[[Column], Column],
) -> DataFrame:
    """Like `with_struct_fields`, but build the struct from the text and joined `annotations` (one row per `ROW_KEY`)."""
    joined = documents.select(F.struct("*").alias("row"), *row_key()).join(
        annotations, ROW_KEY, "left"
    )
    return flatten_result(
        joined.select("row", build_result(F.col("row.text")).alias("result"))
    )


def flatten_result(rows: DataFrame) -> DataFrame:
    """Flatten the `row` and `result` structs into columns. On a name collision, `result` takes precedence."""
    input_fields, result_fields = (
        rows.schema[name].dataType.names for name in ("row", "result")
    )
    return rows.select(
        *(
            F.col("row")[name].alias(name)
            for name in input_fields
            if name.lower() not in result_fields
        ),
        "result.*",
    )


def extract_slices(
    content: Column, items: Column | str, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of `slice_fn(content, item)`. Binding `content` once avoids copying it for every item."""
    return F.transform(
        F.array(content),
        lambda bound_content: F.transform(
            items, lambda item: slice_fn(bound_content, item)
        ),
    )[0]


def map_groups(
    rows: DataFrame,
    key: str,
    batch_fn: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call `batch_fn(batch, bounds)` on batches of complete groups, which is cheaper than one call per group.

    The key must be an integer column, and the caller must ensure that each group fits in a task's memory.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, key):
            yield from batch_fn(
                batch,
                np.append(
                    np.flatnonzero(is_run_start(batch[key].to_numpy())), len(batch)
                ),
            )

    return (
        rows.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)

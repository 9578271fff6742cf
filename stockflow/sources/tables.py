"""Tables stored as plain partitioned Parquet or ORC files, readable by any Spark session.

Inserts use append mode and updates use dynamic partition overwrite. A write that fails in a task
leaves the table unchanged. Commits are not atomic, so a failure mid-commit may update only some
partitions, and every job that writes here must be idempotent. Each table has a single writer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockflow import folders
from stockflow.domain import LOG_POSITION_COLUMNS
from stockflow.functions.clock import arrival_week
from stockflow.operators.keys import join_null_safe, create_empty_df
from stockflow.scratch import materialize, scratch_scope
from stockflow.session import get_commit_parallelism, session_settings

FORMAT_SETTING = "spark.stockflow.format"
BUCKETS_SETTING = "spark.stockflow.buckets"

# Default write settings. Values set on the session take precedence.
_WRITE_SETTINGS = {
    # A task writes up to this many partitions concurrently, and only falls back to sorting beyond that.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    # INT64 timestamps are faster to write and read than Spark's default INT96.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Keep row groups small, because each open file buffers one in memory.
_ROW_GROUP_BYTES = 16 << 20

# These columns are nearly unique per event, so dictionary encoding would be wasted work.
_HIGH_CARDINALITY_COLUMNS = (
    "event_id",
    "event_timestamp",
    "event_ts",
    "raw_json",
    "kafka_timestamp",
    "kafka_offset",
)

_WRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "parquet.block.size": _ROW_GROUP_BYTES,
    "orc.stripe.size": _ROW_GROUP_BYTES,
    **{
        f"parquet.enable.dictionary#{name}": False for name in _HIGH_CARDINALITY_COLUMNS
    },
}


class SchemaMismatchError(ValueError):
    """Raised when column names or types do not match the table's schema."""


class Table:
    """A table partitioned by arrival week, derived from `kafka_timestamp`. `keys` uniquely identify a row."""

    partition, partition_type = "arrival_week", "date"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        keys: Sequence[str] = LOG_POSITION_COLUMNS,
    ):
        """Initialize the table. Passing `schema` allows reads and schema validation before it has any data."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.format = spark.conf.get(FORMAT_SETTING, "parquet")
        self._declared, self._stored = schema, None

    @property
    def schema(self) -> StructType:
        """The table's schema, excluding the partition column."""
        if self._stored is None and self.partitions():
            self._stored = (
                self.spark.read.load(self.path, self.format).drop(self.partition).schema
            )
        if not (self._stored or self._declared):
            raise FileNotFoundError(
                f"{self.path} has neither rows nor a declared schema"
            )
        return self._stored or self._declared

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return folders.exists(self.spark, f"{self.path}/_SUCCESS") or bool(
            self.partitions()
        )

    def partitions(self) -> list[str]:
        """List the partition values that exist in storage."""
        names = folders.list_matching_names(self.spark, self._folder("*"))
        return [name.partition("=")[2] for name in names]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values that the rows of `df` map to."""
        return [
            value
            for (value,) in df.select(self._placement().cast("string"))
            .distinct()
            .collect()
        ]

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the table, scanning only the given partitions (all by default)."""
        selected_partitions = [
            value
            for value in self.partitions()
            if partitions is None or value in partitions
        ]
        if not selected_partitions:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.load(
            [self._folder(value) for value in selected_partitions],
            self.format,
            self.schema,
        )

    def stream(self, partitions: Sequence[str] = ("*",)) -> DataFrame:
        """Stream existing and newly appended rows from the given partitions (all by default)."""
        pattern = self._folder(f"{{{','.join(partitions)}}}")
        return self.spark.readStream.load(
            pattern, self.format, self.schema, recursiveFileLookup=True
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        self._write(self._conforming(df), "append")

    @scratch_scope()
    def append_missing(self, df: DataFrame) -> None:
        """Append only rows whose keys are not yet in their partition, to complete an interrupted append."""
        df = materialize(self._conforming(df))
        self.append(
            join_null_safe(
                df,
                self.read(self.partitions_of(df)).select(*self.keys),
                self.keys,
                "anti",
            )
        )

    @scratch_scope()
    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`, which may be derived from it and may have a different schema."""
        stale_partitions = set(self.partitions())
        if stale_partitions:
            df = materialize(df)
            stale_partitions -= set(self.partitions_of(df))
        self._write(df, "overwrite")
        for value in stale_partitions:
            df.limit(0).write.save(self._folder(value), self.format, "overwrite")

    def rename_column(self, old_name: str, new_name: str) -> None:
        """Rename a column. This rewrites the table, because columns in the data files are resolved by name."""
        if old_name not in self.schema.names or new_name in self.schema.names:
            raise SchemaMismatchError(
                f"cannot rename {old_name} to {new_name} among {self.schema.names}"
            )
        self.replace(self.read().withColumnRenamed(old_name, new_name))

    def _folder(self, partition_value: str) -> str:
        return f"{self.path}/{self.partition}={partition_value}"

    def _placement(self) -> Column:
        return arrival_week()

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partition, self._placement())

    def _conforming(self, df: DataFrame) -> DataFrame:
        self._declared = self._declared or df.schema
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        if dict(df.dtypes) != expected_dtypes:
            raise SchemaMismatchError(
                f"{self.path} has the columns {expected_dtypes}, not {dict(df.dtypes)}"
            )
        return df.select(*expected_dtypes)

    def _write(self, df: DataFrame, mode: str) -> None:
        session = df.sparkSession
        with session_settings(
            session,
            {
                key: session.conf.get(key, value)
                for key, value in _WRITE_SETTINGS.items()
            },
        ):
            self._placed(df).write.save(
                self.path, self.format, mode, self.partition, **_WRITE_OPTIONS
            )
        self._stored = df.schema


class KeyedTable(Table):
    """A table hash-partitioned into buckets by `keys`, so an update rewrites only the affected buckets."""

    partition, partition_type = "bucket", "string"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
    ):
        """Initialize the table. Keys are compared with null-safe equality."""
        super().__init__(spark, path, schema, keys)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose keys appear in `keys_df`."""
        return join_null_safe(
            self.read(self.partitions_of(keys_df)),
            keys_df.select(*self.keys),
            self.keys,
            "semi",
        )

    def rewrite(self, df: DataFrame) -> None:
        """Fully overwrite the buckets that the rows of `df` map to."""
        self._write(self._conforming(df), "overwrite")

    @scratch_scope()
    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of `df`, replacing any existing rows with the same keys."""
        if self.partitions():
            updates_df = materialize(self._conforming(df))
            existing_df = self.read(self.partitions_of(updates_df))
            df = updates_df.union(
                join_null_safe(
                    existing_df, updates_df.select(*self.keys), self.keys, "anti"
                )
            )
        self.rewrite(df)

    def _placement(self) -> Column:
        """Return the bucket expression. Bucket names encode the count, so the setting only affects the initial load."""
        existing_bucket_counts = (
            int(value.partition("-of-")[2]) for value in self.partitions()
        )
        num_buckets = next(existing_bucket_counts, None) or int(
            self.spark.conf.get(BUCKETS_SETTING, None)
            or get_commit_parallelism(self.spark)
        )
        return F.concat(
            F.pmod(F.xxhash64(*self.keys), F.lit(num_buckets)),
            F.lit(f"-of-{num_buckets}"),
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return super()._placed(df).hint("rebalance", self.partition)

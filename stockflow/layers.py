"""The medallion layers under one root directory, and the streaming queries that connect them.

    topic -> bronze -> quarantine ----------------> quarantine_summary
                    -> clean -> stock_levels -----> low_stock_alerts
                             -> dim_product

The bronze table and its checkpoint are stored under the root. Derived tables and their checkpoints
are stored in a build subdirectory, so a rebuild can start from scratch without deleting anything.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockflow import folders, schemas
from stockflow.jobs import quality, silver
from stockflow.jobs.dimension import get_dimension_table, seed_if_missing
from stockflow.jobs.stock import get_stock_table
from stockflow.sources.catalog import NAMES, Catalog
from stockflow.sources.tables import Table
from stockflow.sources.topics import Topic
from stockflow.streaming.bronze import start_ingest
from stockflow.streaming.prices import start_price_history
from stockflow.streaming.runner import (
    RunningStreams,
    StreamOptions,
    await_all,
    start_layers_in_order,
    running,
)
from stockflow.streaming.silver import (
    start_bounded_clean,
    start_exact_clean,
    start_quarantine,
)
from stockflow.streaming.stock import start_stock_levels

_BUILD_PREFIX = "build-"


@dataclass(frozen=True)
class Policy:
    """Settings for handling duplicate and late events. By default, each event is counted exactly once."""

    lateness_allowance: timedelta | None = None
    """If set, deduplicate with this watermark delay, dropping events beyond it. Switching modes requires a rebuild."""
    skip_stale_prices: bool = False
    """Ignore price updates older than the product's current version."""

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Policy":
        """From `latenessAllowanceHours` and `skipStalePrices` under `spark.stockflow.`."""
        hours = spark.conf.get("spark.stockflow.latenessAllowanceHours", None)
        skip_stale = (
            spark.conf.get("spark.stockflow.skipStalePrices", "false").lower() == "true"
        )
        return cls(None if hours is None else timedelta(hours=float(hours)), skip_stale)


class Layers:
    """Manages the tables of the latest build under `root` and their catalog entries."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        policy: Policy | None = None,
        catalog: Catalog | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.policy = policy or Policy.from_settings(spark)
        self.catalog = catalog or Catalog.from_settings(spark)
        self.bronze = Table(spark, f"{self.root}/bronze", schemas.BRONZE)
        self._open(max(self._build_numbers(), default=1))

    def path(self, name: str) -> str:
        """Return the path for `name` in the current build directory, which holds all data derived from bronze."""
        return f"{self._build_folder(self._build)}/{name}"

    def superseded_builds(self) -> list[str]:
        """Return the directories of superseded builds. They are no longer read and can be deleted."""
        return [
            self._build_folder(number)
            for number in self._build_numbers()
            if number != self._build
        ]

    def options(self, job: str, interval: timedelta | None = None) -> StreamOptions:
        """Return the checkpoint and trigger options for a streaming job."""
        checkpoint_root = (
            f"{self.root}/progress" if job == "bronze" else self.path("progress")
        )
        return StreamOptions(f"{checkpoint_root}/{job}", interval)

    def tables(self) -> dict[str, Table]:
        """Return the tables keyed by logical name."""
        return {
            name: getattr(self, name)
            for name in ("bronze", "quarantine", "clean", "stock_levels", "dim_product")
        }

    def publish(self) -> None:
        """Register the tables and both marts in the catalog if they are not already registered."""
        self.catalog.publish(self.tables())

    def read(self) -> dict[str, DataFrame]:
        """Read the current tables and marts from the catalog, keyed by logical name."""
        self.publish()
        return {name: self.catalog.read(name) for name in NAMES}

    def catch_up(
        self, topic: Topic | None = None, starting_versions: DataFrame | None = None
    ) -> None:
        """Process pending rows through all layers, publish the tables and stop.

        Without a `topic`, bronze ingestion is skipped. `starting_versions` seeds the dimension if it
        does not exist yet. Each layer resumes from its checkpoint, so this is safe to rerun.
        """
        self._seed(starting_versions)
        if topic:
            await_all(start_ingest(topic, self.bronze, self.options("bronze")))
        self._drain(self._start_silver(self.bronze.stream()))
        self._drain(self._start_gold())
        self.publish()

    @contextmanager
    def follow(
        self,
        topic: Topic,
        starting_versions: DataFrame | None = None,
        interval: timedelta = timedelta(seconds=5),
    ) -> Iterator[RunningStreams]:
        """Stream from the topic into all layers and marts until the context exits.

        Yields once the first batch of pending messages has reached the clean table. Checkpoints are
        shared with `catch_up`, so either method can resume where the other stopped.
        """
        self._seed(starting_versions)
        self.publish()
        ingest_query = start_ingest(
            topic, self.bronze, self.options("bronze", interval)
        )
        downstream_layers = self._start_silver(
            self.bronze.stream(), interval
        ), self._start_gold(interval)
        with running(
            start_layers_in_order([ingest_query], *downstream_layers)
        ) as streams:
            yield streams

    def check(self) -> DataFrame:
        """Run all data-quality checks on the full tables and marts and return the report."""
        return quality.run_checks({**self.read(), "recovered": self.recovered.read()})

    def rebuild(self, starting_versions: DataFrame | None = None) -> None:
        """Replay the bronze table into new downstream layers with fresh checkpoints, e.g. after a rule change.

        Stop all streams first. The dimension is seeded from `starting_versions` if given, and otherwise keeps
        its history. Events recovered from quarantine must be repaired again. The catalog points to the
        old build until the new one has caught up. Use `catch_up` to resume a failed rebuild.
        """
        versions = (
            self.dim_product.read() if starting_versions is None else starting_versions
        )
        staging_path = folders.make_staging_path(self.root)
        get_dimension_table(self.spark, f"{staging_path}/dim_product").append(versions)
        folders.publish(self.spark, staging_path, self._build_folder(self._build + 1))
        self._open(self._build + 1)
        self.catch_up()

    def repair(self, warehouses: DataFrame) -> DataFrame:
        """Recover repairable events from quarantine. The next run propagates them to stock levels and prices.

        Stop all streams first. Returns every quarantined row with its outcome.
        """
        # Finish any interrupted batch first, or its retry would not deduplicate against the recovered IDs.
        self._drain(self._start_silver(self.bronze.stream()))
        return silver.repair(
            self.clean,
            self.quarantine,
            self.recovered,
            self.dim_product.read(),
            warehouses,
        )

    def _build_numbers(self) -> list[int]:
        names = folders.list_matching_names(
            self.spark, f"{self.root}/{_BUILD_PREFIX}[0-9]*"
        )
        return [int(name.removeprefix(_BUILD_PREFIX)) for name in names]

    def _build_folder(self, build_number: int) -> str:
        return f"{self.root}/{_BUILD_PREFIX}{build_number:04d}"

    def _open(self, build_number: int) -> None:
        self._build = build_number
        self.quarantine = Table(self.spark, self.path("quarantine"), schemas.QUARANTINE)
        self.clean = Table(self.spark, self.path("clean"), schemas.CLEAN)
        self.recovered = Table(self.spark, self.path("recovered"), schemas.CLEAN)
        self.stock_levels = get_stock_table(self.spark, self.path("stock_levels"))
        self.dim_product = get_dimension_table(self.spark, self.path("dim_product"))

    def _seed(self, starting_versions: DataFrame | None) -> None:
        if starting_versions is not None:
            seed_if_missing(self.dim_product, starting_versions)

    def _start_silver(
        self, bronze_df: DataFrame, interval: timedelta | None = None
    ) -> Iterator[StreamingQuery]:
        yield start_quarantine(
            bronze_df, self.quarantine, self.options("quarantine", interval)
        )
        if self.policy.lateness_allowance is None:
            yield start_exact_clean(
                bronze_df,
                self.clean,
                self.options("clean", interval),
                self.recovered.stream(),
            )
        else:
            yield start_bounded_clean(
                bronze_df,
                self.clean,
                self.options("clean", interval),
                self.policy.lateness_allowance,
            )

    def _start_gold(
        self, interval: timedelta | None = None
    ) -> Iterator[StreamingQuery]:
        events = self.clean.stream()
        skip_stale = self.policy.skip_stale_prices
        yield start_stock_levels(
            events, self.stock_levels, self.options("stock_levels", interval)
        )
        yield start_price_history(
            events, self.dim_product, self.options("dim_product", interval), skip_stale
        )

    @staticmethod
    def _drain(queries: Iterator[StreamingQuery]) -> None:
        with running(queries) as streams:
            streams.wait_for_all()


def build_and_validate(
    layers: Layers, topic: Topic, starting_versions: DataFrame | None
) -> tuple[DataFrame, int]:
    """Update the layers, run the data-quality checks, and return the report and exit status."""
    layers.catch_up(topic, starting_versions)
    report = layers.check()
    return report, quality.report_exit_status(report)

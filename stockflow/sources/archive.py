"""Bronze archive partitioned by arrival date, so each day can be reloaded or replayed independently."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockflow import folders, schemas
from stockflow.functions.clock import arrival_date
from stockflow.operators.keys import create_empty_df

_DAY_PREFIX = "arrival_date="
_LOAD_PREFIX = "load="


@dataclass(frozen=True)
class DailyArchive:
    """One folder per UTC arrival day, laid out as `arrival_date=<day>/load=<number>`.

    The newest load of a day is the one that counts. Earlier loads stay where they are, so a reload
    that fails or turns out wrong has destroyed nothing.
    """

    spark: SparkSession
    path: str

    def days(self) -> list[date]:
        """Return the archived dates in ascending order."""
        return self._days_in(self.path)

    def store(self, bronze_df: DataFrame) -> None:
        """Write bronze rows as a new load that supersedes each of their arrival dates. Other dates are unchanged."""
        staging_path = folders.make_staging_path(self.path)
        # Rebalance to get evenly sized output files despite small input files or skew between days.
        rebalanced_df = bronze_df.select("*", arrival_date()).hint(
            "rebalance", "arrival_date"
        )
        rebalanced_df.write.parquet(staging_path, partitionBy="arrival_date")
        for day in self._days_in(staging_path):
            target_path = self._load_folder(day, self._newest_load(day) + 1)
            folders.publish(
                self.spark, f"{staging_path}/{_DAY_PREFIX}{day}", target_path
            )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read bronze rows with their `arrival_date`, scanning only the given days (all by default)."""
        selected_days = self.days() if days is None else days
        load_paths = [
            self._load_folder(day, load_number)
            for day in selected_days
            if (load_number := self._newest_load(day))
        ]
        if not load_paths:
            return create_empty_df(self.spark, schemas.BRONZE).select(
                "*", arrival_date()
            )
        reader = self.spark.read.schema(schemas.BRONZE).option("basePath", self.path)
        return reader.parquet(*load_paths).drop("load")

    def _days_in(self, folder: str) -> list[date]:
        names = folders.list_matching_names(self.spark, f"{folder}/{_DAY_PREFIX}*")
        return [date.fromisoformat(name.removeprefix(_DAY_PREFIX)) for name in names]

    def _newest_load(self, day: date) -> int:
        names = folders.list_matching_names(
            self.spark, f"{self.path}/{_DAY_PREFIX}{day}/{_LOAD_PREFIX}*"
        )
        return max((int(name.removeprefix(_LOAD_PREFIX)) for name in names), default=0)

    def _load_folder(self, day: date, load_number: int) -> str:
        return f"{self.path}/{_DAY_PREFIX}{day}/{_LOAD_PREFIX}{load_number}"

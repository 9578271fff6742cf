"""Run the data-quality suite on the layers and use its report as a quality gate."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.suite import build_suite_report
from stockflow.scratch import materialize

logger = logging.getLogger(__name__)


def run_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run all checks once and return the materialized report.

    `tables` maps logical names to layers and marts, and includes the `recovered` rows after a repair.
    """
    return materialize(build_suite_report(tables).hint("rebalance"))


def get_failed_checks(report: DataFrame) -> list[str]:
    """Return the names of the failed checks with their violation counts."""
    failed_checks = report.where(F.col("status") == "FAIL").collect()
    return sorted(
        f"{check.table_name}.{check.check_name} ({check.violations})"
        for check in failed_checks
    )


def report_exit_status(report: DataFrame) -> int:
    """Log the report outcome and return 0 if all checks passed, otherwise 1."""
    if failed_checks := get_failed_checks(report):
        logger.error(
            "%d checks failed: %s", len(failed_checks), ", ".join(failed_checks)
        )
        return 1
    logger.info("all checks passed")
    return 0

"""Rebuild and repair the clean and quarantine tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow import schemas
from stockflow.operators.cleaning import (
    clean_events,
    get_quarantine_rows,
    repair_quarantined_rows,
)
from stockflow.scratch import materialize
from stockflow.sources.tables import Table


def rebuild(bronze: DataFrame, clean: Table, quarantine: Table) -> None:
    """Overwrite both tables by reprocessing the full bronze history with the current validation rules."""
    clean.replace(clean_events(bronze))
    quarantine.replace(get_quarantine_rows(bronze))


def repair(
    clean: Table,
    quarantine: Table,
    recovered: Table,
    versions: DataFrame,
    warehouses: DataFrame,
) -> DataFrame:
    """Repair quarantined events using dimension lookups and append those recovered to `clean` and `recovered`.

    Returns every quarantined row with its outcome. The quarantine table is left unchanged as an
    audit trail. Reruns are idempotent because the recovered events are already in the clean table.
    """
    outcomes = materialize(
        repair_quarantined_rows(quarantine.read(), clean.read(), versions, warehouses)
    )
    recovered_events = outcomes.where(F.col("outcome") == "recovered").select(
        *schemas.CLEAN.names
    )
    recovered.append_missing(recovered_events)
    clean.append(recovered_events)
    return outcomes

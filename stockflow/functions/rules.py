"""Validation rules shared by the streaming, rebuild, repair and reporting jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.domain import MOVEMENT, PRICE_UPDATE, RESTOCK

# Maps each rule name to its violation condition. If a row violates several rules, the first is reported.
VALIDATION_RULES = {
    "missing_product_id": "product_id IS NULL",
    "negative_restock": f"movement_type = '{RESTOCK}' AND quantity_change < 0",
    "missing_warehouse": f"event_type = '{MOVEMENT}' AND warehouse_id IS NULL",
    "invalid_price": f"event_type = '{PRICE_UPDATE}' AND (new_price IS NULL OR new_price <= 0)",
    "missing_event_id": "event_id IS NULL",
}

# Overrides for rules whose quarantine reason differs from the rule name.
QUARANTINE_REASONS = {"missing_event_id": "other"}


def evaluate_rules() -> dict[str, Column]:
    """Return a violation flag per rule: true, false, or null when null inputs make the result unknown."""
    return {name: F.expr(condition) for name, condition in VALIDATION_RULES.items()}


def quarantine_reason() -> Column:
    """Return the rejection reason, or null for a valid row. Rules that evaluate to null do not reject the row."""
    cases = " ".join(
        f"WHEN {condition} THEN '{QUARANTINE_REASONS.get(name, name)}'"
        for name, condition in VALIDATION_RULES.items()
    )
    return F.expr(f"CASE {cases} END")


def is_valid() -> Column:
    """Return whether a row passes validation. Never null, so this predicate and its negation cover every row."""
    return quarantine_reason().isNull()

"""Tests for the SCD Type 2 merge and for price history validation and repair."""

from random import Random

import pytest

from stockflow.domain import HISTORY_START, OPEN_END_TS
from stockflow.jobs.dimension import merge_prices, seed_if_missing
from stockflow.operators.dimension import get_latest_prices, repair_versions
from stockflow.operators.history_checks import (
    continuity_problems,
    count_overlaps,
    overlapping_versions,
    wrong_current_counts,
)
from stockflow.plans.inputs import Inputs
from stockflow.sources.tables import SchemaMismatchError
from tests.support import (
    at,
    events,
    make_price_update,
    values,
    make_product_version,
    versions,
)

EARLIER = at(days=-9)
NOON = at(hours=12)
LATER = at(days=9)
NEW_CURRENT_VERSION = (2.0, NOON, OPEN_END_TS, True)

# Each case holds a product's existing rows and its expected versions after a price update to 2.0 at noon.
MERGE_CASES = {
    "changed": (
        [make_product_version(1.0)],
        [(1.0, HISTORY_START, NOON, False), NEW_CURRENT_VERSION],
    ),
    "unchanged": (
        [make_product_version(2.0)],
        [(2.0, HISTORY_START, OPEN_END_TS, True)],
    ),
    "new": ([], [NEW_CURRENT_VERSION]),
    "orphaned": (
        [make_product_version(2.0, end=EARLIER)],
        [(2.0, HISTORY_START, EARLIER, False), NEW_CURRENT_VERSION],
    ),
    "unknown flag": (
        [make_product_version(1.0, is_current=None)],
        [(1.0, HISTORY_START, OPEN_END_TS, None), NEW_CURRENT_VERSION],
    ),
    "without a price": (
        [make_product_version(None)],
        [(None, HISTORY_START, OPEN_END_TS, True)],
    ),
    "stale": (
        [make_product_version(1.0, LATER)],
        [(1.0, LATER, NOON, False), NEW_CURRENT_VERSION],
    ),
    "repeated": (
        [make_product_version(1.0)] * 2,
        [(1.0, HISTORY_START, NOON, False)] * 2 + [NEW_CURRENT_VERSION],
    ),
    "half right": (
        [make_product_version(1.0), make_product_version(2.0)],
        [(1.0, HISTORY_START, NOON, False), (2.0, HISTORY_START, OPEN_END_TS, True)],
    ),
}


@pytest.mark.parametrize("times", [1, 2])
def test_merge_produces_expected_versions_and_is_idempotent(spark, layers, times):
    existing_rows = [
        {**row, "product_id": case}
        for case, (rows, _) in MERGE_CASES.items()
        for row in rows
    ]
    seed_if_missing(layers.dim_product, versions(spark, *existing_rows))
    for _ in range(times):
        merge_prices(
            layers.dim_product,
            events(
                spark,
                *(make_price_update(2.0, NOON, product_id=case) for case in MERGE_CASES)
            ),
        )

    expected = [
        (case, *version)
        for case in sorted(MERGE_CASES)
        for version in MERGE_CASES[case][1]
    ]
    assert values(layers.dim_product.read().drop("product_description")) == expected


def test_latest_price_is_selected_by_event_time_then_event_id(spark):
    updates_df = events(
        spark,
        make_price_update(1.0, NOON, event_id="a"),
        make_price_update(2.0, NOON, event_id="b"),
        make_price_update(3.0, EARLIER, event_id="c", arrives=LATER),
        make_price_update(4.0, LATER, event_id="d", event_timestamp=None),
    )
    assert values(get_latest_prices(updates_df), "unit_price") == [(2.0,)]


def test_reseeding_preserves_history(spark, layers):
    seed_if_missing(layers.dim_product, versions(spark, make_product_version(1.0)))
    merge_prices(layers.dim_product, events(spark, make_price_update(2.0, NOON)))
    seed_if_missing(layers.dim_product, versions(spark, make_product_version(1.0)))
    assert values(layers.dim_product.read(), "unit_price", "is_current") == [
        (1.0, False),
        (2.0, True),
    ]


def test_merge_succeeds_after_renaming_misspelled_column(spark, layers):
    def make_misspelled_df(price):
        return versions(spark, make_product_version(price)).withColumnRenamed(
            "product_description", "descripton"
        )

    dimension = layers.dim_product
    dimension.replace(make_misspelled_df(0.5))
    dimension.upsert(make_misspelled_df(1.0))
    with pytest.raises(SchemaMismatchError):
        dimension.upsert(versions(spark, make_product_version(2.0)))

    dimension.rename_column("descripton", "product_description")
    merge_prices(dimension, events(spark, make_price_update(2.0, NOON)))
    assert values(dimension.read(), "product_description", "unit_price") == [
        ("RAKE", 1.0),
        ("RAKE", 2.0),
    ]


def test_overlaps_in_long_history_match_brute_force(spark, distributed):
    rng = Random(6)
    starts = [rng.randrange(400) for _ in range(500)]
    intervals = [
        (at(hours=start), at(hours=start + rng.choice([-9, -1, 0, 1, 1, 1, 3, 150])))
        for start in starts
    ]
    expected = sorted(
        (*a, *b)
        for a in intervals
        for b in intervals
        if a[0] < b[1] and b[0] < a[1] and a[0] != b[0]
    )
    overlaps_df = overlapping_versions(
        versions(
            spark, *(make_product_version(1.0, *interval) for interval in intervals)
        )
    )
    assert values(overlaps_df.drop("product_id")) == expected


@pytest.mark.parametrize(
    "lengths", [[1], [0, 1, 3, 40], [-30, -9, -1, 0, 1, 9, 40], [-5, -1]]
)
def test_overlap_count_matches_brute_force(spark, distributed, lengths):
    rng = Random(7)
    starts = [(rng.choice("aaaabc"), rng.randrange(60)) for _ in range(400)]
    intervals = [
        (product, start, start + rng.choice(lengths)) for product, start in starts
    ]
    expected = sum(
        a[0] == b[0] and a[1] < b[2] and b[1] < a[2] and a[1] != b[1]
        for a in intervals
        for b in intervals
    )
    version_rows = [
        make_product_version(1.0, at(hours=start), at(hours=end), product_id=product)
        for product, start, end in intervals
    ]
    rows_with_nulls = [
        make_product_version(1.0, None),
        make_product_version(1.0, end=None),
        make_product_version(1.0, product_id=None),
    ]
    assert values(count_overlaps(versions(spark, *version_rows, *rows_with_nulls))) == [
        (expected,)
    ]


def test_repaired_dimension_passes_all_history_checks(spark, tables):
    source_df = Inputs(spark, tables.folder).versions()
    repaired_df, rejected_df = repair_versions(source_df)
    for check in (overlapping_versions, wrong_current_counts, continuity_problems):
        assert check(repaired_df).isEmpty()
    assert values(repaired_df.where("is_current"), "product_id") == values(
        source_df.select("product_id").dropna().distinct()
    )
    assert repaired_df.count() + rejected_df.count() == source_df.count()
    assert values(repair_versions(repaired_df).versions) == values(repaired_df)


def test_repair_preserves_products_and_current_prices(spark):
    invalid_histories = {
        "untimed": [
            make_product_version(1.0, end=NOON),
            make_product_version(2.0, None),
            make_product_version(3.0, None, end=EARLIER),
        ],
        "unpriced": [make_product_version(None)],
        "half priced": [
            make_product_version(None, NOON),
            make_product_version(4.0, end=NOON),
            make_product_version(5.0, end=EARLIER),
        ],
        "adrift": [make_product_version(6.0, None, end=None)],
        None: [make_product_version(7.0)],
    }
    version_rows = [
        {**row, "product_id": case}
        for case, rows in invalid_histories.items()
        for row in rows
    ]
    repaired_df, rejected_df = repair_versions(versions(spark, *version_rows))
    assert values(repaired_df.drop("product_description")) == [
        ("adrift", 6.0, HISTORY_START, OPEN_END_TS, True),
        ("half priced", 4.0, HISTORY_START, OPEN_END_TS, True),
        ("unpriced", None, HISTORY_START, OPEN_END_TS, True),
        ("untimed", 1.0, HISTORY_START, NOON, False),
        ("untimed", *NEW_CURRENT_VERSION),
    ]
    expected_reasons = [
        (None, "no_price"),
        (3.0, "no_start"),
        (5.0, "same_start"),
        (7.0, "no_product"),
    ]
    assert values(rejected_df, "unit_price", "reason") == expected_reasons


def test_stale_filter_skips_updates_not_newer_than_current_version(spark, layers):
    event_times = {
        "before": at(hours=11),
        "at the start": NOON,
        "just after": at(hours=12, microseconds=1),
    }
    updates = [
        make_price_update(2.0, event_time, product_id=case)
        for case, event_time in event_times.items()
    ]
    null_ts_updates = [
        make_price_update(2.0, product_id=case, event_timestamp=None)
        for case in ("untimed", "untimed and new")
    ]
    seed_if_missing(
        layers.dim_product,
        versions(
            spark,
            *(
                make_product_version(1.0, NOON, product_id=case)
                for case in (*event_times, "untimed")
            )
        ),
    )
    merge_prices(
        layers.dim_product,
        events(
            spark, *updates, *null_ts_updates, make_price_update(2.0, product_id="new")
        ),
        True,
    )
    current_prices = values(
        layers.dim_product.read().where("is_current"), "product_id", "unit_price"
    )
    assert current_prices == [
        ("at the start", 1.0),
        ("before", 1.0),
        ("just after", 2.0),
        ("new", 2.0),
        ("untimed", 1.0),
    ]

"""Predict the probability that a well-stocked product is low a week later, training on earlier weeks."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.domain import LOW_STOCK_UNITS, STOCK_POSITION_KEY
from stockflow.functions.aggregates import sum_if
from stockflow.functions.clock import utc_date
from stockflow.functions.events import is_movement, has_event_time, net_units, units_out
from stockflow.scratch import materialize

HORIZON_DAYS = 7
LOOKBACK_DAYS = 21


def predict_low_stock_risk(
    events: DataFrame,
    cutoff: date,
    training_weeks: int = 3,
    threshold: int = LOW_STOCK_UNITS,
) -> DataFrame:
    """Return the predicted `risk` and the `fell_low` label for positions with at least `threshold` units at `cutoff`.

    A logistic regression is trained on snapshots from the previous `training_weeks` weekly cutoffs,
    whose labels were already known by `cutoff`.
    """
    cutoffs = [
        cutoff - timedelta(days=HORIZON_DAYS * weeks)
        for weeks in range(training_weeks + 1)
    ]
    snapshots = materialize(
        _build_position_snapshots(events, cutoffs, threshold)
    ).withColumn("features", _build_features(threshold))
    training_df = snapshots.where(F.col("cut") < cutoff)
    scoring_df = snapshots.where(F.col("cut") == cutoff)

    num_examples, num_positives = training_df.agg(
        F.count("*"), F.count_if("fell_low")
    ).first()
    if 0 < num_positives < num_examples:
        estimator = LogisticRegression(regParam=0.01, tol=1e-4, maxBlockSizeInMB=4)
        model = estimator.fit(
            training_df.select(
                "features", F.col("fell_low").cast("double").alias("label")
            )
        )
        scoring_df = model.transform(scoring_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        # A classifier needs both classes in the training data; fall back to the smoothed base rate.
        scoring_df = scoring_df.withColumn(
            "risk", F.lit((num_positives + 1) / (num_examples + 2))
        )
    return scoring_df.select(
        *STOCK_POSITION_KEY,
        "balance_at_cut",
        F.round("risk", 6).alias("risk"),
        "fell_low"
    )


def _build_position_snapshots(
    events: DataFrame, cutoffs: list[date], threshold: int
) -> DataFrame:
    """Compute the balance, recent activity and `fell_low` label of each well-stocked position at each cutoff."""
    movements = events.where(is_movement() & has_event_time()).select(
        *STOCK_POSITION_KEY,
        "quantity_change",
        utc_date("event_ts").alias("day"),
        F.explode(F.lit(cutoffs)).alias("cut")
    )
    age_days = F.date_diff("cut", "day")
    is_recent = age_days.between(1, LOOKBACK_DAYS)
    snapshots = movements.groupBy(*STOCK_POSITION_KEY, "cut").agg(
        sum_if(age_days > 0, net_units()).alias("balance_at_cut"),
        F.count_if(is_recent).alias("recent_movements"),
        sum_if(is_recent, net_units()).alias("recent_net"),
        sum_if(is_recent, units_out()).alias("recent_out"),
        sum_if(is_recent, F.pow(net_units(), 2)).alias("recent_squares"),
        (sum_if(age_days > -HORIZON_DAYS, net_units()) < threshold).alias("fell_low"),
    )
    return snapshots.where(F.col("balance_at_cut") >= threshold)


def _build_features(threshold: int) -> Column:
    """Build the feature vector: stock buffer above the threshold, recent activity, and buffer-to-volatility ratio."""
    buffer_units = F.col("balance_at_cut") - threshold + 1
    weekly_scale = HORIZON_DAYS / LOOKBACK_DAYS
    expected_buffer = buffer_units + weekly_scale * F.col("recent_net")
    weekly_volatility = F.sqrt(weekly_scale * F.col("recent_squares") + 1)
    return array_to_vector(
        F.array(
            F.log(buffer_units),
            F.log1p("recent_movements"),
            F.log1p("recent_out"),
            F.log(weekly_volatility),
            F.asinh(expected_buffer / weekly_volatility),
        )
    )

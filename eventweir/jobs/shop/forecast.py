"""Forecast next-hour views of items viewed in the current hour, to identify hot items early."""

import math
from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    sin,
    timestamp_micros,
    unix_micros,
)

from eventweir.functions.models import linear_predictor, warn_untrained
from eventweir.functions.numbers import floor_div
from eventweir.functions.times import to_micros
from eventweir.jobs.shop.views import load_views
from eventweir.plans.staging import materialize

HOUR_MICROS = to_micros(timedelta(hours=1))
HOURS_PER_DAY = 24
LOOKBACK_HOURS = (1, 4, 24)
REGULARIZATION = 1e-4


def build_hourly_features(views: DataFrame) -> DataFrame:
    """Compute trailing and next-hour view counts for each item and ``hour`` with a view.

    Hours are counted from the epoch. The window runs over pre-aggregated hourly counts, so each
    item contributes at most one row per hour and hot items do not skew it.
    """
    hour = floor_div(unix_micros("event_time"), HOUR_MICROS).alias("hour")
    hourly_counts = views.groupBy("item_id", hour).agg(count("*").alias("views"))

    def sum_views_between(start: int, end: int) -> Column:
        window_spec = (
            Window.partitionBy("item_id").orderBy("hour").rangeBetween(start, end)
        )
        return coalesce(F.sum("views").over(window_spec), lit(0))

    lookback_cols = [
        sum_views_between(1 - hours, 0).alias(f"last_{hours}")
        for hours in LOOKBACK_HOURS
    ]
    return hourly_counts.select(
        "item_id", "hour", *lookback_cols, sum_views_between(1, 1).alias("actual_views")
    )


def features(first_hour: int) -> list[Column]:
    """Build the model's feature columns from the output of ``build_hourly_features``.

    The features use only data available by the end of each hour: the item's log-scaled trailing
    hourly rates, their squares, a cyclical encoding of the hour of day, and the interaction of
    that encoding with the item's 24-hour rate.
    """
    observed_hours = col("hour") - first_hour + 1
    log_rates = [
        log1p(col(f"last_{hours}") / least(lit(hours), observed_hours))
        for hours in LOOKBACK_HOURS
    ]
    angle = col("hour") * (2 * math.pi / HOURS_PER_DAY)
    cyclical_terms = [sin(angle), cos(angle)]
    squares = [rate * rate for rate in log_rates]
    interactions = [term * log_rates[-1] for term in cyclical_terms]
    return [*log_rates, *squares, *cyclical_terms, *interactions]


def forecast_last_day(views: DataFrame) -> DataFrame:
    """Predict hourly views on the feed's last UTC day with a model trained on earlier days.

    If there is no earlier data to train on, warn and fall back to the previous hour's views.
    """
    history = materialize(build_hourly_features(views), "view-history")
    hour_bounds = history.agg(F.min("hour"), F.max("hour")).first()
    first_hour, last_hour = (hour or 0 for hour in hour_bounds)
    day_start = last_hour // HOURS_PER_DAY * HOURS_PER_DAY
    target_hour = col("hour") + 1
    holdout = history.filter(
        target_hour.between(day_start, day_start + HOURS_PER_DAY - 1)
    )

    if first_hour + 1 < day_start:
        feature_cols = features(first_hour)
        training = history.filter(target_hour < day_start).withColumns(
            {
                "features": array_to_vector(array(*feature_cols)),
                "label": log1p("actual_views"),
            }
        )
        model = LinearRegression(regParam=REGULARIZATION, solver="normal").fit(training)
        prediction = greatest(expm1(linear_predictor(model, feature_cols)), lit(0.0))
    else:
        warn_untrained(
            "there is no earlier day to learn from", "the previous hour's views"
        )
        prediction = col("last_1").cast("double")
    return holdout.select(
        timestamp_micros(target_hour * HOUR_MICROS).alias("window_start"),
        "item_id",
        col("last_1").alias("previous_views"),
        "actual_views",
        prediction.alias("predicted_views"),
    )


def item_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual hourly views for the last day of stored data."""
    return forecast_last_day(load_views(spark, data_dir, "item_id"))

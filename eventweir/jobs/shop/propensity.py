"""Next-day purchase propensity model, trained on each user's earlier activity."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    log1p,
    struct,
    unix_date,
)

from eventweir.functions.models import linear_predictor, sigmoid, warn_untrained
from eventweir.functions.times import to_local_date
from eventweir.jobs.shop.views import BUY, CART, FAVOURITE, VIEW
from eventweir.operators.screening import require_non_null, validate_events
from eventweir.plans.staging import materialize
from eventweir.sources.feeds import USER_BEHAVIOR

ACTIONS = (VIEW, CART, FAVOURITE, BUY)
REGULARIZATION = 0.02


def aggregate_daily_activity(behavior: DataFrame) -> DataFrame:
    """Count each action type per user and UTC ``day`` (days since the epoch)."""
    events = validate_events(behavior, require_non_null("user_id")).kept
    day = unix_date(to_local_date("event_time")).alias("day")
    counts = [count_if(col("behavior") == action).alias(action) for action in ACTIONS]
    return events.groupBy("user_id", day).agg(*counts)


def build_examples(
    activity: DataFrame, first_day: int, target_days: Sequence[int]
) -> DataFrame:
    """Build a labeled example for each of ``target_days`` and each user seen before that day.

    Features come from the user's earlier activity, and the label is whether they bought on the
    target day. Features are daily rates, so histories of different lengths are comparable.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    running_totals = activity.select(
        "user_id",
        "day",
        *(F.sum(action).over(user_window).alias(action) for action in ACTIONS),
        lead(struct("day", BUY)).over(user_window).alias("next"),
    )

    def is_latest_row_before(day: Column) -> Column:
        return day.between(col("day") + 1, coalesce("next.day", day))

    target_day = explode(
        F.filter(lit(list(target_days)).cast("array<int>"), is_latest_row_before)
    )
    history_days = col("target") - first_day
    bought = col("next.day").eqNullSafe(col("target")) & (col("next")[BUY] > 0)
    return running_totals.withColumn("target", target_day).select(
        "user_id",
        *(
            log1p(col(action) / history_days).alias(f"{action}_rate")
            for action in ACTIONS
        ),
        bought.alias("bought"),
    )


def score_last_day(behavior: DataFrame) -> DataFrame:
    """Return each known user's purchase probability and actual outcome for the feed's last day.

    The model is trained on all earlier days, so the last day cannot leak into the scores. If the
    training data does not contain both classes, warn and assign every user the smoothed base rate.
    """
    activity = materialize(aggregate_daily_activity(behavior), "activity")
    # Safe to collect: valid timestamps span fewer than 116,000 days.
    days = sorted(row.day for row in activity.select("day").distinct().collect()) or [0]
    feature_cols = [col(f"{action}_rate") for action in ACTIONS]
    training = build_examples(activity, days[0], days[:-1]).withColumns(
        {
            "features": array_to_vector(array(*feature_cols)),
            "label": col("bought").cast("double"),
        }
    )

    num_examples, num_positives = training.agg(count("*"), count_if("bought")).first()
    if 0 < num_positives < num_examples:
        model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(training)
        score = sigmoid(linear_predictor(model, feature_cols))
    else:
        warn_untrained(
            f"{num_positives} of {num_examples} earlier user-days have a purchase",
            "the base rate",
        )
        score = lit((num_positives + 1) / (num_examples + 2))
    holdout = build_examples(activity, days[0], days[-1:])
    return holdout.select("user_id", score.alias("score"), "bought")


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's purchase probability and actual outcome for the last stored day."""
    return score_last_day(USER_BEHAVIOR.load(spark, data_dir))

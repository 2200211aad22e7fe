"""Test approximate aggregates against exact results and ML models against held-out labels."""

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    length,
    lit,
    timestamp_seconds,
    when,
    window,
)

from eventweir.functions.models import UntrainedModelWarning
from eventweir.jobs.payments.time_to_pay import approx_payment_delay_quantiles
from eventweir.jobs.shop import forecast, item_rankings, propensity, visitors
from eventweir.jobs.shop.views import load_views
from eventweir.jobs.sql_fragments import VALID_TIME_PREDICATE
from eventweir.sources.feeds import USER_BEHAVIOR
from tests.support import make_df, collect_sorted_rows, run_sql

DAY_S = 86_400
PAGE_VIEWS_SQL = f"user_behavior WHERE behavior = 'pv' AND {VALID_TIME_PREDICATE}"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_auc(scores, labels):
    num_positives = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def get_last_day_start(data_dir):
    return collect_sorted_rows(
        run_sql(
            f"SELECT max(ts_s) // {DAY_S} * {DAY_S} FROM {PAGE_VIEWS_SQL}", data_dir
        )
    )[0][0]


def test_visitor_estimates_are_within_five_percent(spark, data_dir):
    sql = f"""
        SELECT ts_s // width * width AS first, first + width, count(DISTINCT user_id)
        FROM (SELECT *, unnest([3600, {DAY_S}]) AS width FROM {PAGE_VIEWS_SQL} AND user_id IS NOT NULL)
        GROUP BY ALL
    """
    exact = {
        (start, end): count
        for start, end, count in collect_sorted_rows(run_sql(sql, data_dir))
    }
    estimates = collect_sorted_rows(visitors.approx_unique_visitors(spark, data_dir))
    assert len(estimates) == len(exact)
    for grain, start, end, estimate in estimates:
        assert end - start == {"hour": 3600, "day": DAY_S}[grain]
        assert estimate == pytest.approx(exact[start, end], rel=0.05, abs=2)


def test_visitor_sketches_are_compact_and_mergeable(spark):
    views_df = spark.range(900_000).select(
        (col("id") % 500_000).alias("user_id"),
        timestamp_seconds(floor(col("id") / 300_000) * 3600).alias("event_time"),
    )
    sketches_df = visitors.build_hourly_sketches(views_df)
    assert max(collect_sorted_rows(sketches_df.select(length("sketch")))) < (33 * 1024,)
    [(daily_visitors,)] = collect_sorted_rows(
        visitors.estimate_visitors(sketches_df, visitors.DAY), "visitors"
    )
    assert daily_visitors == pytest.approx(500_000, rel=0.05)


def assert_frequent_item_bounds(views_df):
    hour = window("event_time", "1 hour")["start"]
    counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(views_df.groupBy(hour, "item_id").count())
    }
    totals = dict(collect_sorted_rows(views_df.groupBy(hour).count()))
    reported = collect_sorted_rows(item_rankings.find_frequent_items(views_df))
    required = {key for key, count in counts.items() if count * 100 >= totals[key[0]]}
    assert required and required <= {(start, item) for start, _, item, _, _ in reported}
    for start, _, item, estimate, total in reported:
        assert total == totals[start]
        assert counts[start, item] * 200 >= total
        assert abs(estimate - counts[start, item]) * 200 <= total


def test_frequent_items_are_within_error_bounds(spark, data_dir):
    assert_frequent_item_bounds(load_views(spark, data_dir, "item_id"))


def test_frequent_items_are_within_error_bounds_when_cardinality_exceeds_capacity(
    spark,
):
    bucket = col("id") % 1000
    item = (
        when(bucket < 10, -1)
        .when(bucket < 14, -2)
        .when(bucket < 344, -3)
        .otherwise(col("id"))
    )
    views_df = spark.range(100_000).select(
        item.alias("item_id"), timestamp_seconds(lit(5)).alias("event_time")
    )
    assert_frequent_item_bounds(views_df)


def test_delay_quantiles_are_within_rank_error(spark, data_dir):
    sql = f"""
        WITH events AS (FROM order_log WHERE {VALID_TIME_PREDICATE}),
        created AS (
            SELECT order_id, min(ts_s) AS since FROM events WHERE order_type = 'create' GROUP BY 1
        )
        SELECT make_timestamp(since * 1000000)::DATE, min(ts_s) - since
        FROM created JOIN events USING (order_id)
        WHERE order_type = 'pay' AND ts_s >= since
        GROUP BY order_id, since
    """
    exact = collect_sorted_rows(run_sql(sql, data_dir))
    quantiles = collect_sorted_rows(approx_payment_delay_quantiles(spark, data_dir))
    days = sorted({day for day, _ in exact})
    assert [row[:2] for row in quantiles] == [
        (day, pct) for day in days for pct in (50, 90, 99)
    ]
    for order_day, pct, estimate, paid_orders in quantiles:
        delays = np.array([delay for day, delay in exact if day == order_day])
        assert paid_orders == len(delays) and estimate in delays
        assert (delays <= estimate).mean() * 100 >= pct - 0.5
        assert (delays < estimate).mean() * 100 <= pct + 0.5


def test_propensity_outperforms_activity_and_constant_baselines(spark, sample_dir):
    scored = (
        propensity.purchase_propensity(spark, sample_dir)
        .toPandas()
        .set_index("user_id")
    )
    cutoff = get_last_day_start(sample_dir)
    sql = f"""
        SELECT user_id, count(*) FILTER (ts_s < {cutoff}) AS earlier,
               count(*) FILTER (ts_s >= {cutoff} AND behavior = 'buy') > 0 AS bought
        FROM user_behavior WHERE user_id IS NOT NULL AND {VALID_TIME_PREDICATE}
        GROUP BY user_id HAVING earlier > 0
    """
    ground_truth = run_sql(sql, sample_dir).to_pandas().set_index("user_id")
    assert scored["bought"].to_dict() == ground_truth["bought"].to_dict()
    assert scored["score"].between(0, 1).all()
    baseline_auc = compute_auc(ground_truth["earlier"], ground_truth["bought"])
    assert compute_auc(scored["score"], scored["bought"]) > baseline_auc + 0.03
    assert ((scored["score"] - scored["bought"]) ** 2).mean() < 0.95 * scored[
        "bought"
    ].var(ddof=0)


def test_propensity_has_no_leakage_from_holdout_day(spark, sample_dir):
    behavior_df = USER_BEHAVIOR.load(spark, sample_dir)
    is_last_day = col("ts_s") >= get_last_day_start(sample_dir)
    modified_df = behavior_df.withColumn(
        "behavior", when(is_last_day, "buy").otherwise(col("behavior"))
    )
    original_scores, modified_scores = (
        dict(collect_sorted_rows(propensity.score_last_day(df), "user_id", "score"))
        for df in (behavior_df, modified_df)
    )
    assert modified_scores == pytest.approx(original_scores, abs=1e-9)


def test_propensity_works_after_session_uses_observation(spark, sample_dir):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("id")).collect()
    assert collect_sorted_rows(propensity.purchase_propensity(session, sample_dir))


def test_propensity_warns_and_returns_neutral_score_without_training_data(spark):
    actions = [(1, 7, 1, 1, "pv", 5), (2, 7, 1, 1, "buy", DAY_S)]
    behavior_df = make_df(spark, USER_BEHAVIOR.schema, actions)
    with pytest.warns(UntrainedModelWarning):
        assert collect_sorted_rows(propensity.score_last_day(behavior_df)) == [
            (7, 0.5, True)
        ]


def test_propensity_trains_on_older_days_when_latest_has_no_purchases(spark):
    actions = [(user, "cart" if user % 2 else "pv", 0) for user in range(20)]
    actions += [(user, "buy", DAY_S) for user in range(1, 10, 2)]
    actions += [(20, "cart", 2 * DAY_S), (21, "pv", 2 * DAY_S), (0, "pv", 3 * DAY_S)]
    rows = [
        (seq, user, 1, 1, action, ts_s)
        for seq, (user, action, ts_s) in enumerate(actions)
    ]
    scored_df = propensity.score_last_day(make_df(spark, USER_BEHAVIOR.schema, rows))
    scores = dict(collect_sorted_rows(scored_df, "user_id", "score"))
    assert scores[20] > scores[21]


def test_forecast_warns_without_training_data(spark):
    views_df = make_df(spark, "item_id BIGINT, t BIGINT", [(1, 5)]).withColumnRenamed(
        "t", "event_time"
    )
    with pytest.warns(UntrainedModelWarning):
        assert collect_sorted_rows(
            forecast.forecast_last_day(views_df), "predicted_views"
        ) == [(1.0,)]


def test_forecast_outperforms_persistence_and_constant_baselines(spark, sample_dir):
    forecast_df = forecast.item_view_forecast(spark, sample_dir)
    cutoff = get_last_day_start(sample_dir)
    sql = f"""
        WITH hourly AS (
            SELECT item_id, ts_s // 3600 * 3600 AS first, count(*) AS n
            FROM {PAGE_VIEWS_SQL} AND item_id IS NOT NULL GROUP BY ALL
        )
        SELECT a.first + 3600 AS target, a.item_id, a.n, coalesce(b.n, 0)
        FROM hourly a LEFT JOIN hourly b ON b.item_id = a.item_id AND b.first = a.first + 3600
        WHERE target >= {cutoff} AND target < {cutoff + DAY_S}
    """
    assert collect_sorted_rows(
        forecast_df.drop("predicted_views")
    ) == collect_sorted_rows(run_sql(sql, sample_dir))
    counts = collect_sorted_rows(
        forecast_df, "previous_views", "actual_views", "predicted_views"
    )
    previous, actual, predicted = np.log1p(counts).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    mse = ((predicted - actual) ** 2).mean()
    assert mse < 0.9 * min(((previous - actual) ** 2).mean(), actual.var())


def test_forecast_has_no_leakage_from_target_hour_or_later(spark, sample_dir):
    views_df = load_views(spark, sample_dir, "item_id")
    noon = get_last_day_start(sample_dir) + DAY_S // 2

    def forecast_until_noon(df):
        rows = collect_sorted_rows(forecast.forecast_last_day(df))
        return {
            (start, item): predicted
            for start, item, _, _, predicted in rows
            if start <= noon
        }

    assert forecast_until_noon(views_df.where(col("ts_s") < noon)) == pytest.approx(
        forecast_until_noon(views_df)
    )


def test_model_outputs_are_in_range_for_edge_case_data(spark, awkward_dir):
    scores = collect_sorted_rows(
        propensity.purchase_propensity(spark, awkward_dir), "score"
    )
    assert scores and all(0 <= score <= 1 for (score,) in scores)
    predictions = collect_sorted_rows(
        forecast.item_view_forecast(spark, awkward_dir), "predicted_views"
    )
    assert predictions and all(0 <= views < float("inf") for (views,) in predictions)

"""Test that event-time jobs match batch results for out-of-order input within the watermark delay.

The jobs run with the CLI's default Spark settings.
"""

import os
import random
from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from eventweir.jobs.clicks import plain_sql as clicks_sql
from eventweir.jobs.clicks.sessions import stream_click_sessions
from eventweir.jobs.listings import plain_sql as listings_sql
from eventweir.jobs.listings.live_prices import stream_listing_prices
from eventweir.jobs.logins import plain_sql as logins_sql
from eventweir.jobs.logins.live_failures import (
    stream_failure_episodes,
    stream_failure_pairs,
)
from eventweir.jobs.marketing import plain_sql as marketing_sql
from eventweir.jobs.marketing.channels import stream_channel_counts
from eventweir.jobs.payments import plain_sql as payments_sql
from eventweir.jobs.payments.live_receipts import stream_reconciliation
from eventweir.jobs.payments.orders import ORDER_STATUSES, stream_order_decisions
from eventweir.jobs.payments.receipts import MATCH_STATUSES
from eventweir.jobs.sensors import plain_sql as sensors_sql
from eventweir.jobs.sensors.alerts import stream_rise_alerts
from eventweir.jobs.sensors.silence import stream_silence_alerts
from eventweir.jobs.sensors.windows import stream_outliers, stream_window_stats
from eventweir.session import SHUFFLE_PARTITIONS_KEY, SQL_DEFAULTS
from eventweir.sinks.folders import read_output
from eventweir.sources import feeds
from tests.support import (
    StreamingJobHarness,
    assert_matches_sql,
    run_cases_concurrently,
)

# The sample data spans three days. Jitter displaces a row by up to 10% of the feed's length.
JITTER = 0.1
WATERMARK_DELAY = timedelta(hours=18)


class StreamCase(NamedTuple):
    job: Callable
    inputs: tuple[feeds.Feed, ...]
    outputs: tuple[str, ...]
    sql: str


LOGINS = (feeds.LOGIN_LOG,)
SENSORS = (feeds.SENSOR_READINGS,)
LISTINGS = (feeds.SHOP_LISTINGS,)
PAYMENTS = (feeds.ORDER_LOG, feeds.RECEIPT_LOG)

CASES = [
    StreamCase(
        stream_channel_counts,
        (feeds.MARKET_ACTIONS,),
        ("counts",),
        marketing_sql.CHANNEL_COUNTS,
    ),
    StreamCase(
        stream_failure_pairs, LOGINS, ("warnings",), logins_sql.CONSECUTIVE_FAILURES
    ),
    StreamCase(
        stream_failure_episodes, LOGINS, ("warnings",), logins_sql.FAILURE_EPISODES
    ),
    StreamCase(
        stream_order_decisions,
        (feeds.ORDER_LOG,),
        ORDER_STATUSES,
        payments_sql.ORDER_TIMEOUTS,
    ),
    StreamCase(
        stream_reconciliation,
        PAYMENTS,
        MATCH_STATUSES,
        payments_sql.RECONCILED_PAYMENTS_IN_ORDER,
    ),
    StreamCase(
        stream_click_sessions, (feeds.USER_CLICKS,), ("sessions",), clicks_sql.SESSIONS
    ),
    StreamCase(
        stream_listing_prices,
        LISTINGS,
        ("listings",),
        listings_sql.MAX_PRICE_OVER_PERIOD,
    ),
    StreamCase(stream_rise_alerts, SENSORS, ("alerts",), sensors_sql.SUSTAINED_RISES),
    StreamCase(stream_silence_alerts, SENSORS, ("alerts",), sensors_sql.SILENCES),
    StreamCase(stream_window_stats, SENSORS, ("stats",), sensors_sql.TUMBLING_STATS),
    StreamCase(stream_outliers, SENSORS, ("outliers",), sensors_sql.OUTLIERS),
]


def split_into_overlapping_batches(source):
    """Split a feed's rows into three batches with overlapping event-time ranges."""
    rng = random.Random(8)
    rows = pq.read_table(source).sort_by("seq").to_pylist()
    batches = [], [], []
    for index, row in enumerate(rows):
        position = index / len(rows) + rng.uniform(0, JITTER)
        batches[min(int(3 * position), 2)].append(tuple(row.values()))
    return batches


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def published(request, spark, data_dir, tmp_path_factory):
    def run_case(case):
        session = spark.newSession()
        session.conf.set(SHUFFLE_PARTITIONS_KEY, 2)
        for key in filter(session.conf.isModifiable, SQL_DEFAULTS):
            session.conf.set(key, SQL_DEFAULTS[key])
        work_dir = tmp_path_factory.mktemp(case.job.__name__)
        harness = StreamingJobHarness(
            session, work_dir, case.job, *case.inputs, delay=WATERMARK_DELAY
        )
        *initial_batches, final_batch = zip(
            *(
                split_into_overlapping_batches(feed.path_in(data_dir))
                for feed in case.inputs
            )
        )
        for batch in initial_batches:
            harness.deliver(*batch)
        harness.finish(*final_batch)
        return read_output(
            session, *(f"{harness.output}/{name}" for name in case.outputs)
        ).toArrow()

    yield from run_cases_concurrently(request, run_case)


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.job.__name__)
def test_out_of_order_stream_matches_batch_result_across_restarts(
    published, data_dir, case
):
    assert assert_matches_sql(published[case].result(), case.sql, data_dir) > 0

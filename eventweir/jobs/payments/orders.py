"""Payment timeout detection and receipt settlement status for created orders."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, unix_seconds, when

from eventweir.functions.times import shift_timestamp
from eventweir.jobs.payments.receipts import RECEIPT_TOLERANCE, validate_receipts
from eventweir.operators.joins import with_first_match_in_interval
from eventweir.operators.patterns import match_followed_by
from eventweir.operators.routing import split_by
from eventweir.operators.screening import Screened, require_non_null, validate_events
from eventweir.plans.staging import cached
from eventweir.sinks.folders import read_output, overwrite_outputs
from eventweir.sources.feeds import ORDER_LOG, RECEIPT_LOG
from eventweir.streaming.clocks import EventClock
from eventweir.streaming.incremental import MicroBatch, run_incrementally
from eventweir.streaming.replay import replay
from eventweir.streaming.run import StreamRun

PAYMENT_TIMEOUT = timedelta(minutes=15)
ORDER_STATUSES = ("paid", "timeout")


def validate_orders(events: DataFrame) -> Screened:
    """Reject batch or streaming order events with a null order id or an invalid timestamp."""
    return validate_events(events, require_non_null("order_id"))


def match_creates_to_payments(
    events: DataFrame, limit: timedelta, fields: Sequence[str] = ()
) -> DataFrame:
    """Return ``create`` events with the order's next ``payment``, or null if not within ``limit``."""
    is_create = col("order_type") == "create"
    is_pay = col("order_type") == "pay"
    creates = match_followed_by(
        events, ["order_id"], "event_time", is_create, is_pay, limit, fields
    )
    return creates.withColumnRenamed("follower", "payment")


def resolve_order_statuses(creates: DataFrame, limit: timedelta) -> DataFrame:
    """Mark each create event as ``paid`` at its payment time or ``timeout`` at its deadline."""
    decided_at = coalesce("payment.event_time", shift_timestamp("event_time", limit))
    return creates.select(
        col("seq").alias("create_seq"),
        "order_id",
        unix_seconds("event_time").alias("create_ts_s"),
        when(isnull("payment"), "timeout").otherwise("paid").alias("status"),
        unix_seconds(decided_at).alias("decided_ts_s"),
    )


def resolve_settlements(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Mark each create event as ``timeout``, ``settled`` or ``unconfirmed`` (paid, no receipt)."""
    order_payments = match_creates_to_payments(
        events, PAYMENT_TIMEOUT, ["tx_id"]
    ).select(
        col("seq").alias("create_seq"),
        "order_id",
        "payment.tx_id",
        col("payment.event_time").alias("paid_at"),
    )
    receipts = receipts.select("tx_id", "event_time", "seq", "channel")
    joined = with_first_match_in_interval(
        order_payments, receipts, "tx_id", "paid_at", "event_time", RECEIPT_TOLERANCE
    )
    status = (
        when(isnull("paid_at"), "timeout")
        .when(isnull("partner"), "unconfirmed")
        .otherwise("settled")
    )
    return joined.select(
        "create_seq",
        "order_id",
        status.alias("status"),
        "tx_id",
        unix_seconds("paid_at").alias("pay_ts_s"),
        "partner.channel",
    )


def decide_orders(
    spark: SparkSession, source: str, output: str, limit: timedelta = PAYMENT_TIMEOUT
) -> None:
    """Write the orders paid within the limit and those that timed out to separate outputs."""
    events = validate_orders(ORDER_LOG.read(spark, source))
    with cached(
        resolve_order_statuses(match_creates_to_payments(events.kept, limit), limit)
    ) as statuses:
        overwrite_outputs(
            output,
            **split_by(statuses, "status", ORDER_STATUSES),
            rejected=events.rejected,
        )


def stream_order_decisions(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    limit: timedelta = PAYMENT_TIMEOUT,
    delay: timedelta = timedelta(0),
) -> None:
    """Emit each order's status when it is paid, or when the watermark passes its deadline.

    Only pending create events are kept in state.
    """
    events = validate_orders(run.read(spark, ORDER_LOG, source))

    def process_batch(batch: MicroBatch) -> None:
        finalized_rows = batch.settle("event_time").drop("tx_id", "ts_s")
        creates = batch.reuse(
            match_creates_to_payments(batch.with_carried("open", finalized_rows), limit)
        )
        is_pending = isnull("payment") & (
            shift_timestamp("event_time", limit) > batch.watermark
        )
        batch.append(
            **split_by(
                resolve_order_statuses(creates.filter(~is_pending), limit),
                "status",
                ORDER_STATUSES,
            )
        )
        batch.carry("open", creates.filter(is_pending).drop("payment"))

    run_incrementally(
        run, events, process_batch, output, EventClock("event_time", delay)
    )


def order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each created order was paid within fifteen minutes."""
    events = validate_orders(ORDER_LOG.load(spark, data_dir)).kept
    return resolve_order_statuses(
        match_creates_to_payments(events, PAYMENT_TIMEOUT), PAYMENT_TIMEOUT
    )


def order_timeouts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored feed through ``stream_order_decisions`` and return both status outputs."""
    output = replay(
        spark, stream_order_decisions, data_dir, [ORDER_LOG], ["ts_s", "seq"]
    )
    return read_output(spark, *(f"{output}/{status}" for status in ORDER_STATUSES))


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each created order's settlement status, based on its payment and provider receipt."""
    events = validate_orders(ORDER_LOG.load(spark, data_dir)).kept
    return resolve_settlements(
        events, validate_receipts(RECEIPT_LOG.load(spark, data_dir)).kept
    )

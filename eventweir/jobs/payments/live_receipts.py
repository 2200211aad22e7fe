"""Streaming reconciliation and interval join of payments with provider receipts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from eventweir.jobs.payments.receipts import (
    MATCH_STATUSES,
    RECEIPT_TOLERANCE,
    outcomes,
    filter_payments,
    join_payments_to_receipts,
    validate_payments,
    validate_receipts,
)
from eventweir.operators.joins import JoinInterval, reconcile_in_order, union_sides
from eventweir.operators.routing import split_by
from eventweir.sinks.folders import append_stream, read_output
from eventweir.sources.feeds import ORDER_LOG, RECEIPT_LOG
from eventweir.streaming.clocks import EventClock
from eventweir.streaming.incremental import MicroBatch, run_incrementally
from eventweir.streaming.replay import replay
from eventweir.streaming.run import DISABLE_NO_DATA_BATCHES, StreamRun
from eventweir.streaming.watermarks import clamp_after_epoch

_FEEDS = [ORDER_LOG, RECEIPT_LOG]


def stream_reconciliation(
    spark: SparkSession,
    run: StreamRun,
    orders: str,
    receipts: str,
    output: str,
    payment_wait: timedelta = RECEIPT_TOLERANCE.after,
    receipt_wait: timedelta = RECEIPT_TOLERANCE.before,
    delay: timedelta = timedelta(0),
) -> None:
    """Match payments and receipts one-to-one, and report those that time out unmatched.

    The watermark follows the slower stream, so a lagging provider delays results but does not
    cause false mismatches. Only pending rows are kept in state.
    """
    payments = filter_payments(run.read(spark, ORDER_LOG, orders))
    combined = validate_receipts(
        union_sides(payments, run.read(spark, RECEIPT_LOG, receipts))
    )
    interval = JoinInterval(before=receipt_wait, after=payment_wait)

    def process_batch(batch: MicroBatch) -> None:
        candidates = batch.with_carried(
            "waiting", batch.settle("event_time").drop("ts_s")
        )
        reconciled = batch.reuse(
            reconcile_in_order(candidates, "tx_id", "event_time", interval)
        )
        is_pending = (col("waits_until") >= batch.watermark).eqNullSafe(True)
        batch.append(
            **split_by(
                outcomes(reconciled.filter(~is_pending)), "status", MATCH_STATUSES
            )
        )
        pending = reconciled.filter(is_pending).withColumn(
            "row", coalesce("left", "right")
        )
        batch.carry("waiting", pending.select("tx_id", "row.*"))

    clock = EventClock("event_time", delay, feeds=["NOT is_right", "is_right"])
    run_incrementally(run, combined, process_batch, output, clock)


def stream_payment_pairs(
    spark: SparkSession,
    run: StreamRun,
    orders: str,
    receipts: str,
    output: str,
    before: timedelta = RECEIPT_TOLERANCE.before,
    after: timedelta = RECEIPT_TOLERANCE.after,
    delay: timedelta = timedelta(0),
) -> None:
    """Interval-join payments to receipts, appending each pair as soon as both sides have arrived.

    Spark evicts a row from the join state once the watermark rules out any further match.
    """

    def apply_watermark(events: DataFrame) -> DataFrame:
        clamped = events.withColumn("event_time", clamp_after_epoch("event_time"))
        return run.watermarked(clamped, "event_time", delay)

    payment_events = validate_payments(run.read(spark, ORDER_LOG, orders))
    receipt_events = validate_receipts(run.read(spark, RECEIPT_LOG, receipts))
    pairs = join_payments_to_receipts(
        apply_watermark(payment_events.kept),
        apply_watermark(receipt_events.kept),
        JoinInterval(before, after),
    )
    run.execute(
        spark,
        DISABLE_NO_DATA_BATCHES,
        pairs=append_stream(pairs, f"{output}/pairs"),
        rejected_payments=append_stream(
            payment_events.rejected, f"{output}/rejected_payments"
        ),
        rejected_receipts=append_stream(
            receipt_events.rejected, f"{output}/rejected_receipts"
        ),
    )


def payment_reconcile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both logs through ``stream_reconciliation`` and return its three status outputs."""
    output = replay(spark, stream_reconciliation, data_dir, _FEEDS, ["ts_s", "seq"])
    return read_output(spark, *(f"{output}/{status}" for status in MATCH_STATUSES))


def payment_interval_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both logs through ``stream_payment_pairs`` and return the matched pairs."""
    output = replay(spark, stream_payment_pairs, data_dir, _FEEDS, ["ts_s", "seq"])
    return read_output(spark, f"{output}/pairs")

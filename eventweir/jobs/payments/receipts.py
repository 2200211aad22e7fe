"""Batch reconciliation of payments against provider receipts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, unix_seconds, when

from eventweir.operators.joins import (
    JoinInterval,
    interval_join,
    reconcile_latest,
    union_sides,
)
from eventweir.operators.routing import split_by
from eventweir.operators.screening import Screened, validate_events
from eventweir.plans.staging import cached
from eventweir.sinks.folders import overwrite_outputs
from eventweir.sources.feeds import ORDER_LOG, RECEIPT_LOG

# A receipt is expected from three seconds before its payment to five seconds after it.
RECEIPT_TOLERANCE = JoinInterval(
    before=timedelta(seconds=3), after=timedelta(seconds=5)
)
MATCH_STATUSES = ("matched", "unmatched_pay", "unmatched_receipt")


def validate_receipts(receipts: DataFrame) -> Screened:
    """Reject batch or streaming rows with a missing transaction id or an invalid timestamp."""
    return validate_events(receipts, {"missing tx_id": col("tx_id") != ""})


def filter_payments(order_events: DataFrame) -> DataFrame:
    """Return the ``pay`` events from the order log."""
    return order_events.filter(col("order_type") == "pay").drop("order_type")


def validate_payments(order_events: DataFrame) -> Screened:
    """Validate the payments in the order log using the same rules as receipts."""
    return validate_receipts(filter_payments(order_events))


def outcomes(reconciled: DataFrame) -> DataFrame:
    """Flatten a reconciliation result and add a ``status`` from ``MATCH_STATUSES``."""
    status = (
        when(isnull("right"), "unmatched_pay")
        .when(isnull("left"), "unmatched_receipt")
        .otherwise("matched")
    )
    return reconciled.select(
        "tx_id",
        status.alias("status"),
        col("left.seq").alias("pay_seq"),
        "left.order_id",
        unix_seconds("left.event_time").alias("pay_ts_s"),
        col("right.seq").alias("receipt_seq"),
        "right.channel",
        unix_seconds("right.event_time").alias("receipt_ts_s"),
    )


def latest_outcomes(
    payments: DataFrame, receipts: DataFrame, band: JoinInterval | None
) -> DataFrame:
    """Match each transaction's latest payment with its latest receipt, within ``band`` if given."""
    combined = union_sides(payments, receipts).drop("ts_s")
    reconciled = reconcile_latest(combined, "tx_id", "event_time", band)
    return outcomes(reconciled).drop("pay_seq", "receipt_seq")


def join_payments_to_receipts(
    payments: DataFrame, receipts: DataFrame, band: JoinInterval = RECEIPT_TOLERANCE
) -> DataFrame:
    """Interval-join batch or streaming payments to receipts on ``tx_id`` within ``band``."""
    left = payments.withColumnsRenamed(
        {"seq": "pay_seq", "ts_s": "pay_ts_s", "event_time": "paid"}
    )
    right = receipts.withColumnsRenamed(
        {"seq": "receipt_seq", "ts_s": "receipt_ts_s", "event_time": "booked"}
    )
    return interval_join(left, right, "tx_id", "paid", "booked", band).select(
        "pay_seq",
        "receipt_seq",
        "tx_id",
        "order_id",
        "pay_ts_s",
        "channel",
        "receipt_ts_s",
    )


def reconcile_payments(
    spark: SparkSession,
    orders: str,
    receipts: str,
    output: str,
    ignore_time: bool = False,
) -> None:
    """Write matches, unmatched payments and unmatched receipts to three outputs.

    With ``ignore_time``, rows are matched on transaction id only.
    """
    validated_payments = validate_payments(ORDER_LOG.read(spark, orders))
    validated_receipts = validate_receipts(RECEIPT_LOG.read(spark, receipts))
    tolerance = None if ignore_time else RECEIPT_TOLERANCE
    with cached(
        latest_outcomes(validated_payments.kept, validated_receipts.kept, tolerance)
    ) as reconciled:
        overwrite_outputs(
            output,
            **split_by(reconciled, "status", MATCH_STATUSES),
            rejected_payments=validated_payments.rejected,
            rejected_receipts=validated_receipts.rejected,
        )


def pair_payments(
    spark: SparkSession,
    orders: str,
    receipts: str,
    output: str,
    before: timedelta = RECEIPT_TOLERANCE.before,
    after: timedelta = RECEIPT_TOLERANCE.after,
) -> None:
    """Write all payment-receipt pairs with the same transaction id within the time bounds."""
    validated_payments = validate_payments(ORDER_LOG.read(spark, orders))
    validated_receipts = validate_receipts(RECEIPT_LOG.read(spark, receipts))
    overwrite_outputs(
        output,
        pairs=join_payments_to_receipts(
            validated_payments.kept,
            validated_receipts.kept,
            JoinInterval(before, after),
        ),
        rejected_payments=validated_payments.rejected,
        rejected_receipts=validated_receipts.rejected,
    )


def payment_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments one-to-one with receipts within tolerance, keeping unmatched rows of both."""
    return latest_outcomes(
        *_load_payments_and_receipts(spark, data_dir), RECEIPT_TOLERANCE
    )


def payment_reconcile_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments to receipts on transaction id only, adding ``delay_s`` to spot slow receipts."""
    reconciled = latest_outcomes(
        *_load_payments_and_receipts(spark, data_dir), band=None
    )
    return reconciled.withColumn("delay_s", col("receipt_ts_s") - col("pay_ts_s"))


def payment_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payment-receipt pairs with the same transaction id within the time tolerance."""
    return join_payments_to_receipts(*_load_payments_and_receipts(spark, data_dir))


def _load_payments_and_receipts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        validate_payments(ORDER_LOG.load(spark, data_dir)).kept,
        validate_receipts(RECEIPT_LOG.load(spark, data_dir)).kept,
    )

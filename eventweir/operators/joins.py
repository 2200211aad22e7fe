"""Interval joins and reconciliation of two inputs by join key and event time."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from eventweir.functions.numbers import floor_div
from eventweir.functions.times import to_micros, shift_timestamp
from eventweir.operators.ordered import KeyedOrder, running_max
from eventweir.plans.lookups import attach

# Wider buckets replicate fewer rows to a second bucket; narrower ones compare fewer non-matches.
INTERVALS_PER_BUCKET = 4


@dataclass(frozen=True)
class JoinInterval:
    """Inclusive bounds on a right event's time: ``[left - before, left + after]``."""

    before: timedelta
    after: timedelta

    def __post_init__(self) -> None:
        if self.before + self.after < timedelta(0):
            raise ValueError(f"the band is empty: {self}")

    def holds(self, left_time: Column, right_time: Column) -> Column:
        """Return the range condition, in a form from which Spark can derive state retention."""
        return right_time.between(
            left_time - lit(self.before), left_time + lit(self.after)
        )

    def bucket(self, right_time: Column | str) -> Column:
        """Return the time bucket of a right event."""
        bucket_width = INTERVALS_PER_BUCKET * max(
            to_micros(self.before + self.after), 1
        )
        return floor_div(unix_micros(right_time), bucket_width)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    interval: JoinInterval,
) -> DataFrame:
    """Inner join two batch DataFrames or watermarked streams on ``key`` within ``interval``.

    The join key includes a time bucket. This spreads a hot key over many tasks and compares its
    rows only with those close in time.
    """
    candidate_buckets = sequence(
        interval.bucket(shift_timestamp(left_time, -interval.before)),
        interval.bucket(shift_timestamp(left_time, interval.after)),
    )
    joined = left.withColumn("_bucket", explode(candidate_buckets)).join(
        right.withColumn("_bucket", interval.bucket(right_time)), [key, "_bucket"]
    )
    return joined.filter(interval.holds(col(left_time), col(right_time))).drop(
        "_bucket"
    )


def with_first_match_in_interval(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    interval: JoinInterval,
) -> DataFrame:
    """Add ``partner`` to every left row: its earliest right row within ``interval``, or null.

    Right rows are deduplicated to the first arrival per key and time, then collected per bucket,
    so each left row joins to one short array however often a key repeats on either side.
    """
    value_cols = [name for name in right.columns if name not in (key, right_time)]
    first_row = min_by(struct(right_time, *value_cols), "seq").alias("row")
    deduplicated_right = (
        right.filter(isnotnull(key)).groupBy(key, right_time).agg(first_row)
    )
    candidate_buckets = sequence(
        interval.bucket(shift_timestamp(right_time, -interval.after)),
        interval.bucket(shift_timestamp(right_time, interval.before)),
    )
    bucketed_right = (
        deduplicated_right.withColumn("_bucket", explode(candidate_buckets))
        .groupBy(key, "_bucket")
        .agg(collect_list("row").alias("_nearby"))
    )
    # Rows with a null time never match; salt their bucket so they don't all land in one task.
    bucket = coalesce(interval.bucket(left_time), xxhash64(*left.columns))
    matches = F.filter(
        "_nearby", lambda row: interval.holds(col(left_time), row[right_time])
    )
    joined = attach(
        left.withColumn("_bucket", bucket), bucketed_right, [key, "_bucket"], "left"
    )
    return joined.withColumn("partner", array_min(matches)).drop("_bucket", "_nearby")


def union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union both inputs with an ``is_right`` flag, as the ``reconcile_*`` functions expect."""
    return left.withColumn("is_right", lit(False)).unionByName(
        right.withColumn("is_right", lit(True)), allowMissingColumns=True
    )


def reconcile_latest(
    events: DataFrame, key: str, time_col: str, interval: JoinInterval | None
) -> DataFrame:
    """Match the last-arriving left event of each key with its last-arriving right event.

    Returns ``key`` and the structs ``left`` and ``right``, one of which is null in an unmatched
    row. A pair outside ``interval`` yields two unmatched rows; if it is None, time is ignored.
    """
    event = _event_struct(events, key)
    is_right = col("is_right")
    seq = col("seq")
    latest = events.groupBy(key).agg(
        max_by(event, when(~is_right, seq)).alias("left"),
        max_by(event, when(is_right, seq)).alias("right"),
    )
    if interval is None:
        return latest
    left = col("left")
    right = col("right")
    output_side = col("shown")
    is_outside_interval = ~interval.holds(left[time_col], right[time_col])
    output_sides = when(is_outside_interval, lit(["left", "right"])).otherwise(
        lit(["both"])
    )
    return latest.withColumn("shown", explode(output_sides)).select(
        key,
        when(output_side != "right", left).alias("left"),
        when(output_side != "left", right).alias("right"),
    )


def reconcile_in_order(
    events: DataFrame, key: str, time_col: str, interval: JoinInterval
) -> DataFrame:
    """Match each key's events one-to-one in time order, left before right on ties.

    An event stays pending for as long as ``interval`` allows. It is matched by the next event
    from the other side, or silently superseded by the next from its own side. Returns the same
    columns as ``reconcile_latest``, plus ``waits_until``, the deadline of an unmatched row.

    Only the immediately preceding event can be pending. Events therefore form chains of
    alternating sides, in which each event from the side that did not start the chain completes
    a match.
    """
    event = _event_struct(events, key)
    is_right = col("is_right")
    previous_event = col("previous")
    next_event = col("following")

    def build_neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous": lag(event).over(window),
            "following": lead(event).over(window),
        }

    def get_deadline(row: Column) -> Column:
        left_deadline = shift_timestamp(row[time_col], interval.after)
        right_deadline = shift_timestamp(row[time_col], interval.before)
        return when(row["is_right"], right_deadline).otherwise(left_deadline)

    continues_chain = (previous_event["is_right"] != is_right) & (
        col(time_col) <= get_deadline(previous_event)
    )
    order = [time_col, "is_right", "seq"]
    chained = (
        KeyedOrder.of(events, [key], order)
        .with_neighbours(build_neighbour_columns, before=1, after=1)
        .with_running(
            chain_start=running_max(
                when(~continues_chain.eqNullSafe(True), struct(*order))
            )
        )
    )
    completes_match = is_right != col("chain_start.is_right")
    is_expired = next_event.isNull() | (next_event[time_col] > get_deadline(event))
    return chained.rows.filter(completes_match | is_expired).select(
        key,
        when(~is_right, event).when(completes_match, previous_event).alias("left"),
        when(is_right, event).when(completes_match, previous_event).alias("right"),
        when(~completes_match, get_deadline(event)).alias("waits_until"),
    )


def _event_struct(events: DataFrame, key: str) -> Column:
    return struct(*(name for name in events.columns if name != key))

"""Pattern matching over each key's events, ordered by event time and then arrival."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    get,
    inline,
    lag,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from eventweir.functions.numbers import floor_div
from eventweir.functions.times import is_within, to_micros
from eventweir.operators.ordered import KeyedOrder
from eventweir.plans.lookups import attach

# Timers are evaluated over blocks of distinct timestamps spanning at most this many horizons.
HORIZONS_PER_BLOCK = 1024


def match_consecutive(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    steps: Mapping[str, Column],
    within: timedelta,
) -> DataFrame:
    """Find consecutive events that satisfy the conditions in ``steps`` in order.

    The last event must occur less than ``within`` after the first, and matches may overlap. Each
    match has the keys and, under each step's name, a struct of that event's other columns.
    """
    if not steps:
        raise ValueError("a pattern needs at least one step")
    step_names = list(steps)
    lag_offsets = {
        name: len(step_names) - 1 - index for index, name in enumerate(step_names)
    }
    event = struct(*(column for column in rows.columns if column not in keys))

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        events = [
            lag(event, lag_offsets[name]).over(window).alias(name)
            for name in step_names
        ]
        is_match = lit(True)
        for name in step_names:
            is_match &= lag(steps[name], lag_offsets[name]).over(window)
        return {"_events": struct(*events), "_met": is_match}

    max_lag = len(step_names) - 1
    ordered = KeyedOrder.of(rows, keys, [time_col, "seq"], max_lag)
    candidates = ordered.with_neighbours(build_lag_columns, before=max_lag).rows.filter(
        "_met"
    )
    is_within_limit = is_within(
        col(step_names[0])[time_col], col(step_names[-1])[time_col], within
    )
    return candidates.select(*keys, "_events.*").filter(is_within_limit)


def match_followed_by(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    first: Column,
    then: Column,
    within: timedelta,
    fields: Sequence[str] = (),
) -> DataFrame:
    """Match each ``first`` event with its key's next ``then`` event, skipping all other events.

    ``follower`` holds that event's time, ``seq`` and ``fields``. It is null if no such event
    occurs less than ``within`` later. The two conditions must be mutually exclusive.
    """
    ordered = KeyedOrder.of(rows.filter(first | then), keys, [time_col, "seq"])
    start_events = ordered.with_next("follower", then, *fields).rows.filter(first)
    follower = col("follower")
    return start_events.withColumn(
        "follower", when(is_within(time_col, follower[time_col], within), follower)
    )


def find_expired_timers(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start_condition: Column,
    cancel_condition: Column,
    horizon: timedelta,
    fields: Sequence[str] = (),
    materialize_fn: Callable[[DataFrame], DataFrame] = lambda blocks: blocks,
) -> DataFrame:
    """Find the timers that expire without being cancelled.

    An event matching ``start_condition`` starts a timer of length ``horizon``. If one is already
    running, the event is only counted towards it. An event matching ``cancel_condition`` before
    the deadline discards the timer and its events. Returns the keys, ``first_seq``,
    ``first_time``, ``last_time``, ``deadline``, ``cnt`` and the starting event's ``fields``.

    Each deadline depends on the previous one, which no window function can express. Events are
    therefore aggregated to one row per timestamp, split into segments at cancellations and
    grouped into time blocks. Each block is folded as an array once the deadline pending at its
    start is known. This reads the blocks twice; pass ``materialize_fn`` to avoid recomputing them.
    """
    length = to_micros(horizon)
    events = rows.filter(start_condition | cancel_condition).select(
        *keys,
        "seq",
        *fields,
        unix_micros(time_col).alias("at"),
        start_condition.eqNullSafe(True).alias("arms"),
    )
    ordered = KeyedOrder.of(events, keys, ["at", "seq"]).with_next(
        "cancel", ~col("arms")
    )
    segment = [*keys, "cancel"]
    value_cols = ["seq", *fields]
    blocks = (
        ordered.rows.filter("arms")
        .groupBy(*segment, "at")
        .agg(
            count("*").alias("cnt"),
            *(min_by(name, "seq").alias(name) for name in value_cols),
        )
        .groupBy(
            *segment,
            floor_div(col("at"), HORIZONS_PER_BLOCK * length + 1).alias("block"),
        )
        .agg(
            sort_array(collect_list(struct("at", "cnt", *value_cols))).alias("instants")
        )
    )
    seeded_blocks = _with_pending_deadline(materialize_fn(blocks), segment, length)
    timer_groups = seeded_blocks.select(*segment, inline(_split_at_deadlines(length)))
    return (
        timer_groups.filter(
            col("cancel").isNull() | (col("cancel.at") >= col("deadline"))
        )
        .select(
            *keys, timestamp_micros("deadline").alias("deadline"), inline("members")
        )
        .groupBy(*keys, "deadline")
        .agg(
            min_by("seq", "at").alias("first_seq"),
            timestamp_micros(F.min("at")).alias("first_time"),
            timestamp_micros(F.max("at")).alias("last_time"),
            F.sum("cnt").alias("cnt"),
            *(min_by(name, "at").alias(name) for name in fields),
        )
    )


def _with_pending_deadline(
    blocks: DataFrame, segment: Sequence[str], length: int
) -> DataFrame:
    """Add ``pending``: the last deadline set by preceding blocks, if it can affect this block.

    Each block is summarized independently by mapping every possible start time of its first timer
    to the resulting final deadline. Only these summaries are shuffled to a single task, where
    they are folded along each chain of blocks. A chain ends at a gap of at least one horizon,
    because no timer can span it.
    """
    times = col("times")

    def advance_deadline(deadline: Column, event_time: Column) -> Column:
        return when(event_time < deadline, deadline).otherwise(event_time + length)

    def compute_outcome(start: Column) -> Column:
        return struct(
            start.alias("start"),
            aggregate(times, start, advance_deadline).alias("last"),
        )

    def apply_block_summary(deadline: Column, outcomes: Column) -> Column:
        eligible_outcomes = F.filter(
            outcomes, lambda outcome: deadline.isNull() | (outcome["start"] >= deadline)
        )
        return coalesce(get(eligible_outcomes, 0)["last"], deadline)

    candidate_starts = F.filter(
        times,
        lambda _, index: (index == 0) | (get(times, index - 1) < times[0] + length),
    )
    summaries = blocks.withColumn("times", col("instants.at")).select(
        *segment,
        "block",
        array_min(times).alias("first"),
        array_max(times).alias("last"),
        transform(candidate_starts, compute_outcome).alias("outcomes"),
    )
    segment_window = Window.partitionBy(*segment).orderBy("block")
    with_gaps = summaries.withColumn(
        "gap", col("first") - lag("last").over(segment_window)
    )
    with_chain_ids = with_gaps.withColumn(
        "chain", count_if(col("gap") >= length).over(segment_window)
    )
    preceding_frame = segment_window.partitionBy(*segment, "chain").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_prior_outcomes = with_chain_ids.withColumn(
        "earlier", collect_list("outcomes").over(preceding_frame)
    )
    continuation_blocks = with_prior_outcomes.filter(col("gap") < length)
    pending_deadline = aggregate(
        "earlier", lit(None).cast("long"), apply_block_summary
    ).alias("pending")
    return attach(
        blocks,
        continuation_blocks.select(*segment, "block", pending_deadline),
        [*segment, "block"],
        "left",
    )


def _split_at_deadlines(length: int) -> Column:
    """Group a block's ``instants`` by timer into an array of (``deadline``, ``members``)."""
    instants = col("instants")

    def make_timer(first: Column, deadline: Column) -> Column:
        return struct(first.alias("first"), deadline.alias("deadline"))

    def update_timers(timers: Column, index: Column) -> Column:
        event_time = instants[index]["at"]
        with_new_timer = array_append(timers, make_timer(index, event_time + length))
        return when(event_time < element_at(timers, -1)["deadline"], timers).otherwise(
            with_new_timer
        )

    def group_by_timer(timers: Column) -> Column:
        def build_group(timer: Column, timer_index: Column) -> Column:
            end_index = coalesce(get(timers, timer_index + 1)["first"], size(instants))
            members = F.slice(instants, timer["first"] + 1, end_index - timer["first"])
            return struct(timer["deadline"].alias("deadline"), members.alias("members"))

        return transform(timers, build_group)

    indexes = sequence(lit(0), size(instants) - 1)
    return aggregate(
        indexes,
        array(make_timer(lit(0), col("pending"))),
        update_timers,
        group_by_timer,
    )

"""Streaming hot item rankings, emitted once per closed window or as a changelog."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from eventweir.functions.times import format_interval
from eventweir.jobs.shop.item_rankings import ITEM_WINDOWS, TOP_N_ITEMS
from eventweir.jobs.shop.messages import BEHAVIOR_TOPIC
from eventweir.jobs.shop.views import VIEW, validate_views
from eventweir.operators.changelog import apply_changes, diff_snapshots
from eventweir.operators.lateness import is_late_for_all_windows
from eventweir.operators.ranking import format_leaderboard
from eventweir.operators.screening import Screened, validate_events
from eventweir.operators.sliding import window_top_n
from eventweir.sinks.folders import read_output
from eventweir.sources.feeds import TOPIC_MESSAGES, USER_BEHAVIOR
from eventweir.sources.lines import select_lines_with_file_metadata
from eventweir.sources.records import BEHAVIOR_LAYOUT
from eventweir.sources.topics import make_message_deduplicator, read_topic
from eventweir.streaming.clocks import EventClock
from eventweir.streaming.incremental import MicroBatch, run_incrementally
from eventweir.streaming.replay import replay
from eventweir.streaming.run import StreamRun
from eventweir.streaming.sliding import rank_top_n_in_closed_windows, open_spans

RANKING_COLUMNS = ["item_id", "window_start", "window_end", "cnt", "rn"]

_IS_VIEW = f"behavior = '{VIEW}'"

_COUNT_STEPS_SQL = """
    SELECT item_id, window.start AS step, count(*) AS cnt
    FROM {views}
    GROUP BY item_id, window(event_time, :slide)
"""

_RANK_CANDIDATES_SQL = """
    SELECT *
    FROM (
        SELECT item_id, window_start, window_end, max(cnt) AS cnt,
               row_number() OVER (PARTITION BY window_end ORDER BY max(cnt) DESC, item_id) AS rn
        FROM {contenders}
        GROUP BY item_id, window_start, window_end
    )
    WHERE rn <= :top
"""


def stream_item_rankings(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    topic: str = BEHAVIOR_TOPIC,
    top: int = TOP_N_ITEMS,
    delay: timedelta = timedelta(0),
    options: Mapping[str, str] | None = None,
) -> None:
    """Rank items from a topic of behavior records, emitting each window once when it closes.

    A late view counts toward its windows that are still open. If all of them have closed, it is
    written to the late output.
    """
    records = _decode_timed_events(
        read_topic(spark, run, source, topic, options), "payload"
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.append(rankings=_rank_closed_windows(batch, top))

    clock = EventClock("event_time", delay, [_IS_VIEW])
    run_incrementally(
        run,
        records,
        process_batch,
        output,
        clock,
        admit=make_message_deduplicator(source),
    )


def stream_item_boards(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    top: int = TOP_N_ITEMS,
    delay: timedelta = timedelta(0),
) -> None:
    """Stream a directory of raw behavior files and emit a text leaderboard per closed window.

    A late view counts toward its windows that are still open. If all of them have closed, it is
    written to the late output.
    """
    lines = select_lines_with_file_metadata(run.read_lines(spark, source)).select(
        "file_name", "line"
    )

    def process_batch(batch: MicroBatch) -> None:
        ranking = _rank_closed_windows(batch, top)
        batch.append(boards=format_leaderboard(ranking, "item_id", "item", "views"))

    clock = EventClock("event_time", delay, [_IS_VIEW])
    run_incrementally(
        run, _decode_timed_events(lines, "line"), process_batch, output, clock
    )


def _decode_timed_events(df: DataFrame, text_col: str) -> Screened:
    records = BEHAVIOR_LAYOUT.decode(df, text_col)
    return validate_events(records.rows, records.requirements)


def _rank_closed_windows(batch: MicroBatch, top: int) -> DataFrame:
    views = batch.divert(_is_late(batch), batch.rows.filter(_IS_VIEW))
    return rank_top_n_in_closed_windows(
        batch, views, "item_id", "event_time", ITEM_WINDOWS, top
    )


def _is_late(batch: MicroBatch) -> Column:
    return is_late_for_all_windows("event_time", batch.previous_watermark, ITEM_WINDOWS)


def stream_ranking_changes(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    top: int = TOP_N_ITEMS,
    delay: timedelta = timedelta(0),
) -> None:
    """Maintain the item ranking in SQL and emit a changelog of inserts and retractions.

    Consumers apply the changelog in ``batch`` order, retractions first. Counts only increase, so a
    new ranking can contain only items that were already ranked or were viewed in this micro-batch.
    Page views are registered as the temp view ``live_item_views``. Those that are late for all of
    their windows are written to the late output.
    """
    behavior = run.read(spark, USER_BEHAVIOR, source)
    view_stream = validate_views(behavior, "item_id").as_view("live_item_views")

    def process_batch(batch: MicroBatch) -> None:
        views = batch.divert(_is_late(batch))
        sql = batch.rows.sparkSession.sql
        step_counts = sql(
            _COUNT_STEPS_SQL,
            {"slide": format_interval(ITEM_WINDOWS.slide)},
            views=views,
        )
        spans = open_spans(
            batch, step_counts, ["item_id"], "step", ITEM_WINDOWS, weight="cnt"
        )
        updated_spans = spans.join(
            views.select("item_id").distinct(), "item_id", "left_semi"
        )
        new_candidates = window_top_n(
            updated_spans, "item_id", ITEM_WINDOWS, top
        ).select(RANKING_COLUMNS)
        previous_ranking = batch.carried("ranking", like=new_candidates)
        candidates = previous_ranking.union(new_candidates)
        current_ranking = batch.reuse(
            sql(_RANK_CANDIDATES_SQL, {"top": top}, contenders=candidates)
        )
        batch.append(changes=diff_snapshots(previous_ranking, current_ranking))
        batch.carry(
            "ranking", current_ranking.filter(col("window_end") > batch.watermark)
        )

    run_incrementally(
        run, view_stream, process_batch, output, EventClock("event_time", delay)
    )


def hot_items_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored messages through ``stream_item_rankings`` and return the rankings."""
    order_by = [BEHAVIOR_LAYOUT.value_of("ts_s", "payload"), "seq"]
    output = replay(spark, stream_item_rankings, data_dir, [TOPIC_MESSAGES], order_by)
    return read_output(spark, f"{output}/rankings")


def hot_items_sql_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final ranking after applying the changelog from ``stream_ranking_changes``."""
    output = replay(
        spark, stream_ranking_changes, data_dir, [USER_BEHAVIOR], ["ts_s", "seq"]
    )
    return apply_changes(read_output(spark, f"{output}/changes"), RANKING_COLUMNS)

"""Streaming hot page rankings, updated for late requests within the allowed lateness."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventweir.functions.times import shift_timestamp
from eventweir.jobs.traffic.pages import (
    WATERMARK_DELAY,
    ALLOWED_LATENESS,
    PAGE_WINDOWS,
    TOP_N_PAGES,
    with_accepted_spans,
    get_dropped_late_views,
)
from eventweir.jobs.traffic.requests import (
    is_page,
    is_page_view,
    parse_log,
    exclude_static_assets,
)
from eventweir.operators import sliding
from eventweir.operators.lateness import LatenessPolicy
from eventweir.operators.ranking import format_leaderboard
from eventweir.sinks.keyed_tables import FolderTable
from eventweir.sources.feeds import ACCESS_LOG
from eventweir.sources.lines import select_lines_with_file_metadata, number_new_lines
from eventweir.streaming.clocks import EventClock
from eventweir.streaming.incremental import MicroBatch, run_incrementally
from eventweir.streaming.ordered import with_running_watermark
from eventweir.streaming.replay import replay
from eventweir.streaming.run import StreamRun


def get_ranking_table(output: str) -> FolderTable:
    """Return the table maintained by ``stream_page_rankings``, keyed by window and rank."""
    return FolderTable(f"{output}/rankings", ["window_end", "rn"])


def get_leaderboard_table(output: str) -> FolderTable:
    """Return the table written by ``stream_page_boards``; each window's latest row is current."""
    return FolderTable(f"{output}/boards", ["window_end"])


def stream_page_rankings(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    top: int = TOP_N_PAGES,
    zone: str = "UTC",
    delay: timedelta = WATERMARK_DELAY,
    lateness: timedelta = ALLOWED_LATENESS,
) -> None:
    """Emit each window's top pages when it ends, and upsert changes within the allowed lateness.

    Each request is checked against the watermark at its own position in the log, so the result
    does not depend on micro-batch boundaries.
    """
    parsed = parse_log(run.read(spark, ACCESS_LOG, source), zone)
    table = get_ranking_table(output)

    def process_batch(batch: MicroBatch) -> None:
        _, changed_rows = _update_rankings(batch, top, LatenessPolicy(delay, lateness))
        table.upsert(changed_rows)

    run_incrementally(
        run, parsed, process_batch, output, EventClock("event_time", delay, [is_page()])
    )


def stream_page_boards(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    top: int = TOP_N_PAGES,
    zone: str = "UTC",
    delay: timedelta = WATERMARK_DELAY,
    lateness: timedelta = ALLOWED_LATENESS,
) -> None:
    """Stream a directory of raw logs and emit each window's top pages as a text leaderboard.

    A leaderboard is re-emitted whenever its ranking changes. Files that arrive together are read
    in file name order.
    """
    parsed = parse_log(
        select_lines_with_file_metadata(run.read_lines(spark, source)), zone
    )

    def process_batch(batch: MicroBatch) -> None:
        ranking, changed_rows = _update_rankings(
            batch, top, LatenessPolicy(delay, lateness)
        )
        updated_rankings = ranking.join(changed_rows, "window_end", "left_semi")
        batch.append(boards=format_leaderboard(updated_rankings, "url", "url", "views"))

    clock = EventClock("event_time", delay, [is_page()])
    run_incrementally(run, parsed, process_batch, output, clock, admit=number_new_lines)


def _update_rankings(
    batch: MicroBatch, top: int, policy: LatenessPolicy
) -> tuple[DataFrame, DataFrame]:
    """Return the ranking of ended windows that could still change, and its new or changed rows."""
    requests = exclude_static_assets(batch.rows)
    watermarked = with_running_watermark(batch, "event_time", policy.delay, requests)
    views = batch.reuse(watermarked.filter(is_page_view()))
    batch.append(late=get_dropped_late_views(views, policy.lateness))
    batch_spans = sliding.count_spans(
        with_accepted_spans(views, policy.lateness), ["url"]
    )
    spans = batch.with_carried("spans", batch_spans)

    lateness_cutoff = shift_timestamp(batch.watermark, -policy.lateness)
    updatable_spans = sliding.clip_spans_after(spans, lateness_cutoff, PAGE_WINDOWS)
    batch.carry("spans", sliding.count_spans(updatable_spans, ["url"], weight="cnt"))
    ended_spans = sliding.clip_spans_until(spans, batch.watermark, PAGE_WINDOWS)
    ranking = batch.reuse(sliding.window_top_n(ended_spans, "url", PAGE_WINDOWS, top))
    batch.carry("published", ranking.filter(col("window_end") > lateness_cutoff))
    previous_ranking = batch.carried("published", like=ranking)
    return ranking, ranking.join(previous_ranking, ranking.columns, "left_anti")


def hot_pages_revising_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored log through ``stream_page_rankings`` and return the final ranking table."""
    output = replay(spark, stream_page_rankings, data_dir, [ACCESS_LOG], ["seq"])
    return get_ranking_table(output).read(spark)

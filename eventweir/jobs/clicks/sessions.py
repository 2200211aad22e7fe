"""Per-user click sessionization with a 30-second inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from eventweir.jobs.clicks.feed import (
    CLICK_WATERMARK_DELAY,
    register_clicks_view,
    get_event_order,
    load_clicks,
)
from eventweir.operators.sessions import MERGE_BEFORE_SHUFFLE_CONF, count_per_session
from eventweir.sinks.folders import append_stream, read_output, overwrite_outputs
from eventweir.sources.feeds import USER_CLICKS
from eventweir.streaming.replay import replay
from eventweir.streaming.run import StreamRun

SESSION_GAP = timedelta(seconds=30)


def user_sessions(clicks: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count non-null URLs per user session. A click with a null URL still extends the session."""
    return count_per_session(
        clicks, ["username"], "event_time", gap, counted="click_url"
    )


def sessionize_clicks(
    spark: SparkSession, source: str, output: str, gap: timedelta = SESSION_GAP
) -> None:
    """Write each user's click sessions."""
    clicks = register_clicks_view(USER_CLICKS.read(spark, source))
    overwrite_outputs(
        output, sessions=user_sessions(clicks.kept, gap), rejected=clicks.rejected
    )


def stream_click_sessions(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    gap: timedelta = SESSION_GAP,
    delay: timedelta = CLICK_WATERMARK_DELAY,
) -> None:
    """Append each session once it closes. An out-of-order click can merge two open sessions."""
    clicks = register_clicks_view(run.read(spark, USER_CLICKS, source))
    sessions = user_sessions(run.watermarked(clicks.kept, "event_time", delay), gap)
    run.execute(
        spark,
        MERGE_BEFORE_SHUFFLE_CONF,
        sessions=append_stream(sessions, f"{output}/sessions"),
        rejected=append_stream(clicks.rejected, f"{output}/rejected"),
    )


def click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sessions in the stored feed."""
    return user_sessions(load_clicks(spark, data_dir))


def click_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored feed through ``stream_click_sessions`` and return the sessions."""
    output = replay(
        spark, stream_click_sessions, data_dir, [USER_CLICKS], get_event_order()
    )
    return read_output(spark, f"{output}/sessions")

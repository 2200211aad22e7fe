"""Streaming sliding-window counts, with one state row per key and slide interval."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventweir.operators.sliding import (
    SlidingWindows,
    count_spans,
    clip_spans_after,
    clip_spans_until,
    count_per_window,
    window_top_n,
    with_window_span,
)
from eventweir.streaming.incremental import MicroBatch


def count_closed_windows(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    windows: SlidingWindows,
) -> DataFrame:
    """Add ``df`` to the open windows and return the counts for windows closed by this batch.

    A late row is still counted in any of its windows that remain open.
    """
    counts = count_per_window(
        _get_closed_spans(batch, df, keys, time_col, windows), keys, windows
    )
    return counts.select("window_start", "window_end", *keys, "cnt")


def rank_top_n_in_closed_windows(
    batch: MicroBatch,
    df: DataFrame,
    key: str,
    time_col: str,
    windows: SlidingWindows,
    n: int,
) -> DataFrame:
    """Like ``count_closed_windows``, but return only the top ``n`` keys by count per window."""
    return window_top_n(
        _get_closed_spans(batch, df, [key], time_col, windows), key, windows, n
    )


def open_spans(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    windows: SlidingWindows,
    weight: str | None = None,
) -> DataFrame:
    """Add ``df`` to the state and return span counts for windows that were open before this batch."""
    new_spans = clip_spans_after(
        with_window_span(df, time_col, windows), batch.previous_watermark, windows
    )
    spans = batch.with_carried("open_spans", count_spans(new_spans, keys, weight))
    still_open = clip_spans_after(spans, batch.watermark, windows)
    batch.carry("open_spans", count_spans(still_open, keys, weight="cnt"))
    return spans


def _get_closed_spans(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    windows: SlidingWindows,
) -> DataFrame:
    return clip_spans_until(
        open_spans(batch, df, keys, time_col, windows), batch.watermark, windows
    )

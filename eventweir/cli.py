"""Command-line interface: one subcommand per entry point, with its parameters as options."""

import argparse
import dataclasses
import importlib
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from enum import Enum
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from eventweir.jobs.clicks import counts, csv_files, sessions
from eventweir.jobs.ingest import live_sql, text
from eventweir.jobs.listings import live_prices, prices
from eventweir.jobs.logins import failures, live_failures
from eventweir.jobs.marketing import ads, attribution, channels, gate
from eventweir.jobs.payments import live_receipts, orders, receipts
from eventweir.jobs.quality import delays
from eventweir.jobs.residents import ages
from eventweir.jobs.sensors import (
    alerts,
    arrivals,
    disorder,
    exports,
    live_rolling,
    readings,
    revisions,
    routing,
    silence,
    stores,
    topics,
    windows,
)
from eventweir.jobs.shop import item_rankings, live_rankings, messages, visitors
from eventweir.jobs.traffic import live_pages, pages, requests
from eventweir.jobs.words import totals
from eventweir.session import build_session
from eventweir.sinks.folders import overwrite_outputs
from eventweir.streaming.run import StreamRun


def resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Import a query function by its dotted path relative to ``eventweir.jobs``."""
    module_name, _, function_name = f"eventweir.jobs.{name}".rpartition(".")
    return getattr(importlib.import_module(module_name), function_name)


def export_query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Write the result of a query given its dotted name, e.g. shop.funnel.view_to_buy_funnel."""
    query = resolve_query(name)
    overwrite_outputs(output, **{query.__name__: query(spark, data_dir)})


ENTRY_POINTS: tuple[Callable[..., None], ...] = (
    export_query,
    text.import_text,
    text.capture_socket,
    text.publish_text,
    text.watch_topic,
    live_sql.stream_csv_query,
    item_rankings.rank_items,
    live_rankings.stream_item_rankings,
    live_rankings.stream_item_boards,
    live_rankings.stream_ranking_changes,
    messages.decode_behavior,
    messages.publish_behavior,
    visitors.count_visitors,
    visitors.sketch_visitors,
    visitors.stream_visitors,
    requests.ingest_access_log,
    pages.rank_pages,
    live_pages.stream_page_rankings,
    live_pages.stream_page_boards,
    channels.stream_channel_counts,
    ads.cap_ad_clicks,
    ads.stream_province_counts,
    gate.stream_click_gate,
    attribution.attribute_purchases,
    failures.detect_failure_windows,
    failures.detect_failure_pairs,
    failures.detect_failure_episodes,
    failures.detect_login_pattern,
    live_failures.stream_failure_windows,
    live_failures.stream_failure_pairs,
    live_failures.stream_failure_episodes,
    orders.decide_orders,
    orders.stream_order_decisions,
    receipts.reconcile_payments,
    receipts.pair_payments,
    live_receipts.stream_reconciliation,
    live_receipts.stream_payment_pairs,
    counts.count_clicks,
    counts.stream_click_counts,
    counts.stream_wall_clock_counts,
    csv_files.stream_click_files,
    sessions.sessionize_clicks,
    sessions.stream_click_sessions,
    delays.compare_click_delays,
    prices.price_listings,
    live_prices.stream_listing_prices,
    readings.query_sensors,
    routing.split_readings,
    routing.stream_routed_readings,
    disorder.report_window_spans,
    disorder.stream_window_spans,
    revisions.stream_window_revisions,
    windows.stream_window_minima,
    windows.stream_window_stats,
    windows.stream_outliers,
    live_rolling.stream_rolling_statistic,
    live_rolling.stream_moving_average,
    alerts.stream_jump_alerts,
    alerts.stream_rise_alerts,
    arrivals.stream_arrival_monitor,
    silence.stream_silence_alerts,
    exports.export_sorted_readings,
    exports.insert_readings,
    exports.stream_reading_files,
    stores.stream_latest_to_table,
    stores.stream_counts_to_table,
    stores.stream_counts_to_index,
    stores.store_latest_in_hash,
    stores.index_readings,
    topics.stream_topic_to_table,
    topics.stream_counts_to_topic,
    ages.stream_youngest,
    totals.count_words,
    totals.stream_word_counts,
    totals.stream_running_totals,
)


def build_parser(
    entry_points: Sequence[Callable] = ENTRY_POINTS,
) -> argparse.ArgumentParser:
    """Build the subcommands and their options from the entry point signatures."""
    parser = argparse.ArgumentParser(
        "eventweir", description="Event analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in entry_points:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Sequence[Callable] = ENTRY_POINTS
) -> None:
    """Parse ``argv`` and run the selected job from ``jobs``."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    job = arguments.pop("job")
    if "run" in inspect.signature(job).parameters:
        field_names = [field.name for field in dataclasses.fields(StreamRun)]
        arguments["run"] = StreamRun(
            **{name: arguments.pop(name) for name in field_names}
        )
    job(build_session(_to_kebab_case(job.__name__)), **arguments)


class _StoreMapping(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE pairs")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.annotation is StreamRun:
            _add_options(parser, StreamRun)
        elif parameter.annotation is not SparkSession:
            kwargs = {
                **_get_type_kwargs(parameter.annotation),
                **_get_default_kwargs(parameter),
            }
            parser.add_argument(f"--{_to_kebab_case(name)}", **kwargs)


def _get_type_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` kwargs for parsing a value of the annotated type."""
    if isinstance(annotation, UnionType):
        return _get_type_kwargs(get_args(annotation)[0])
    if get_origin(annotation) is Mapping:
        return {"action": _StoreMapping, "nargs": "+", "metavar": "NAME=VALUE"}
    if get_origin(annotation) is Sequence:
        return {"type": get_args(annotation)[0], "nargs": "+"}
    if annotation is bool:
        return {"action": "store_true"}
    if annotation is timedelta:
        return {"type": _seconds, "metavar": "SECONDS"}
    if issubclass(annotation, Enum):
        return {
            "type": annotation,
            "metavar": "|".join(member.value for member in annotation),
        }
    return {"type": annotation}


def _get_default_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    default = display_value = parameter.default
    if default is parameter.empty:
        return {"required": True}
    if isinstance(default, timedelta):
        display_value = f"{default.total_seconds():g}"
    elif isinstance(default, Enum):
        display_value = default.value
    return {"default": default, "help": f"default: {display_value}"}


def _seconds(value: str) -> timedelta:
    return timedelta(seconds=float(value))


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")

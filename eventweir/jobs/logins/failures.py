"""Batch detectors for repeated login failures and possible account takeovers."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, unix_seconds

from eventweir.operators.patterns import match_consecutive, find_expired_timers
from eventweir.operators.screening import Screened, require_non_null, validate_events
from eventweir.operators.windows import aggregate_windows
from eventweir.sinks.folders import overwrite_outputs
from eventweir.sources.feeds import LOGIN_LOG

BURST_WINDOW = timedelta(seconds=2)
BURST_SLIDE = timedelta(seconds=1)
MIN_FAILURES = 2
TAKEOVER_WINDOW = timedelta(seconds=10)


def is_failure() -> Column:
    """Return a predicate matching login attempts that failed due to wrong credentials."""
    return col("event_type") == "fail"


def is_success() -> Column:
    """Return a predicate matching successful login attempts."""
    return col("event_type") == "success"


def validate_logins(logins: DataFrame) -> Screened:
    """Validate batch or streaming logins, rejecting null user IDs and invalid timestamps."""
    return validate_events(logins, require_non_null("user_id"))


def load_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the login attempts that have a user ID and a valid timestamp."""
    return validate_logins(LOGIN_LOG.load(spark, data_dir)).kept


def find_failure_windows(logins: DataFrame, threshold: int = MIN_FAILURES) -> DataFrame:
    """Find two-second sliding windows per account with ``threshold``+ attempts and no success."""
    windows = aggregate_windows(
        logins,
        ["user_id"],
        "event_time",
        BURST_WINDOW,
        BURST_SLIDE,
        first_ts_s=F.min("ts_s"),
        last_ts_s=F.max("ts_s"),
        fail_count=count("*"),
        successes=count_if(is_success()),
    )
    return windows.filter(
        (col("fail_count") >= threshold) & (col("successes") == 0)
    ).select(
        "user_id", "window_start", "window_end", "first_ts_s", "last_ts_s", "fail_count"
    )


def find_failure_pairs(
    logins: DataFrame, within: timedelta = BURST_WINDOW
) -> DataFrame:
    """Find pairs of strictly consecutive failures per account less than ``within`` apart."""
    steps = {"first": is_failure(), "last": is_failure()}
    attempts = logins.select("user_id", "seq", "event_time", "event_type")
    return match_consecutive(attempts, ["user_id"], "event_time", steps, within).select(
        "user_id",
        col("first.seq").alias("first_seq"),
        col("last.seq").alias("last_seq"),
        unix_seconds("first.event_time").alias("first_ts_s"),
        unix_seconds("last.event_time").alias("last_ts_s"),
        lit("login fail").alias("message"),
    )


def build_episode_warnings(
    episodes: DataFrame, threshold: int = MIN_FAILURES
) -> DataFrame:
    """Build a warning for each timer episode with at least ``threshold`` failures."""
    return episodes.filter(col("cnt") >= threshold).select(
        "user_id",
        "first_seq",
        unix_seconds("first_time").alias("first_ts_s"),
        unix_seconds("last_time").alias("last_ts_s"),
        col("cnt").alias("fail_count"),
    )


def find_failure_episodes(
    logins: DataFrame, threshold: int = MIN_FAILURES, horizon: timedelta = BURST_WINDOW
) -> DataFrame:
    """Find episodes of ``threshold``+ failures and no success within ``horizon`` of the first."""
    episodes = find_expired_timers(
        logins, ["user_id"], "event_time", is_failure(), is_success(), horizon
    )
    return build_episode_warnings(episodes, threshold)


def detect_takeovers(
    logins: DataFrame, within: timedelta = TAKEOVER_WINDOW
) -> DataFrame:
    """Find two failures immediately followed by a success, which suggests a guessed password."""
    steps = {"first": is_failure(), "second": is_failure(), "success": is_success()}
    return match_consecutive(logins, ["user_id"], "event_time", steps, within).select(
        "user_id",
        col("first.seq").alias("first_seq"),
        col("first.ts_s").alias("first_ts_s"),
        col("success.seq").alias("success_seq"),
        col("success.ts_s").alias("success_ts_s"),
        col("success.ip").alias("success_ip"),
    )


def detect_failure_windows(
    spark: SparkSession, source: str, output: str, threshold: int = MIN_FAILURES
) -> None:
    """Write warnings for accounts with repeated failures and no success in a two-second window."""
    logins = validate_logins(LOGIN_LOG.read(spark, source))
    warnings = find_failure_windows(logins.kept, threshold)
    overwrite_outputs(output, warnings=warnings, rejected=logins.rejected)


def detect_failure_pairs(
    spark: SparkSession, source: str, output: str, within: timedelta = BURST_WINDOW
) -> None:
    """Write a warning for each pair of consecutive failed logins."""
    logins = validate_logins(LOGIN_LOG.read(spark, source))
    overwrite_outputs(
        output,
        warnings=find_failure_pairs(logins.kept, within),
        rejected=logins.rejected,
    )


def detect_failure_episodes(
    spark: SparkSession,
    source: str,
    output: str,
    threshold: int = MIN_FAILURES,
    horizon: timedelta = BURST_WINDOW,
) -> None:
    """Write a warning when failures reach the threshold before the first one's timer expires."""
    logins = validate_logins(LOGIN_LOG.read(spark, source))
    warnings = find_failure_episodes(logins.kept, threshold, horizon)
    overwrite_outputs(output, warnings=warnings, rejected=logins.rejected)


def detect_login_pattern(
    spark: SparkSession,
    source: str,
    output: str,
    steps: Sequence[str],
    within: timedelta,
) -> None:
    """Write consecutive attempts per account that match the SQL predicates ``steps`` in order."""
    logins = validate_logins(LOGIN_LOG.read(spark, source))
    conditions = {
        f"step_{number}": expr(step) for number, step in enumerate(steps, start=1)
    }
    matches = match_consecutive(
        logins.kept, ["user_id"], "event_time", conditions, within
    )
    overwrite_outputs(output, matches=matches, rejected=logins.rejected)


def login_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two-second windows in which an account has at least two attempts and no success."""
    return find_failure_windows(load_logins(spark, data_dir))


def login_consecutive_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of consecutive failures less than two seconds apart."""
    return find_failure_pairs(load_logins(spark, data_dir))


def login_failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes whose two-second timer expired with at least two failures."""
    return find_failure_episodes(load_logins(spark, data_dir))


def login_takeover_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consecutive failure, failure, success sequences that occur within ten seconds."""
    return detect_takeovers(load_logins(spark, data_dir))

"""Parse raw web server access logs into typed request records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from eventweir.functions.text import has_extension
from eventweir.operators.screening import Screened
from eventweir.plans.staging import spread
from eventweir.sinks.folders import overwrite_outputs
from eventweir.sources.feeds import ACCESS_LOG
from eventweir.sources.records import build_access_log_layout

# File extensions of static assets, which do not count as pages.
STATIC_EXTENSIONS = ("css", "js", "ico", "png", "gif", "svg", "html", "ttf", "jpg")

REQUEST_COLUMNS = ["seq", "ip", "user_id", "event_time", "method", "url"]


def parse_log(lines: DataFrame, zone: str = "UTC") -> Screened:
    """Parse a batch or streaming DataFrame of log lines with timestamps in time zone ``zone``."""
    return build_access_log_layout(zone).decode(lines, "line")


def exclude_static_assets(requests: DataFrame) -> DataFrame:
    """Filter out static asset requests, keeping page requests of any HTTP method."""
    return requests.filter(is_page()).select(REQUEST_COLUMNS)


def is_page() -> Column:
    """Return a predicate matching page requests. Only the suffix of the full URL is checked."""
    return ~has_extension(col("url"), STATIC_EXTENSIONS)


def is_page_view() -> Column:
    """Return a predicate matching the page requests that count as views (GET requests)."""
    return col("method") == "GET"


def load_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid page requests from the stored access log."""
    return exclude_static_assets(
        parse_log(spread(ACCESS_LOG.load(spark, data_dir))).kept
    )


def ingest_access_log(
    spark: SparkSession, source: str, output: str, zone: str = "UTC"
) -> None:
    """Write the requests in an access log as a typed table, and quarantine malformed lines."""
    parsed = parse_log(ACCESS_LOG.read(spark, source), zone)
    overwrite_outputs(
        output, requests=parsed.kept.select(REQUEST_COLUMNS), rejected=parsed.rejected
    )


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every stored log line into typed columns with an ``is_valid`` flag."""
    return (
        build_access_log_layout()
        .mark(spread(ACCESS_LOG.load(spark, data_dir)), "line")
        .drop("line")
    )

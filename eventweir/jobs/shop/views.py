"""Load and validate page views, the subset of the behavior feed that most shop jobs read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventweir.operators.screening import Screened, require_non_null, validate_events
from eventweir.sources.feeds import USER_BEHAVIOR

# The values of the feed's behavior column.
VIEW = "pv"
CART = "cart"
FAVOURITE = "fav"
BUY = "buy"


def validate_views(behavior: DataFrame, key_col: str) -> Screened:
    """Filter a batch or streaming DataFrame to page views and validate them.

    Views with a null ``key_col`` or an invalid timestamp are rejected.
    """
    return validate_events(
        behavior.filter(col("behavior") == VIEW), require_non_null(key_col)
    )


def load_views(spark: SparkSession, data_dir: str, key_col: str) -> DataFrame:
    """Load the stored page views that have a non-null ``key_col`` and a valid timestamp."""
    return validate_views(USER_BEHAVIOR.load(spark, data_dir), key_col).kept

"""Top-N rankings, latest-row deduplication, leaderboards and rank changes."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    format_string,
    length,
    lit,
    posexplode,
    repeat,
    sort_array,
    struct,
    when,
)

from eventweir.functions.times import format_utc, shift_timestamp

LEADERBOARD_KEY_WIDTH = 11


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str = "rn",
) -> DataFrame:
    """Return the first ``n`` rows of each key by ``order_by``, numbered from 1.

    Spark applies the limit in each task before the shuffle, so a hot key contributes ``n`` rows
    per task. This holds for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).
    """
    if n < 1:
        raise ValueError(f"a ranking needs at least one place, got {n}")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row by ``order``."""
    return top_n(df, keys, [desc(name) for name in order], 1, rank="_latest").drop(
        "_latest"
    )


def format_leaderboard(
    ranking: DataFrame, key: str, key_label: str, count_label: str
) -> DataFrame:
    """Render a ranking (``window_end``, ``rn``, key, ``cnt``) as one text block per window."""
    key_text = col(key).cast("string")
    padded_key = concat(
        key_text, repeat(lit(" "), LEADERBOARD_KEY_WIDTH - length(key_text))
    )
    line = format_string(
        f"NO%d: \t{key_label} = %s\t{count_label} = %d", "rn", padded_key, "cnt"
    )
    lines = sort_array(collect_list(struct("rn", line.alias("line"))))["line"]
    heading = concat(lit("Window end: "), format_utc("window_end"))
    return ranking.groupBy("window_end").agg(
        concat_ws("\n", heading, lines).alias("report")
    )


def compute_rank_changes(ranking: DataFrame, key: str, slide: timedelta) -> DataFrame:
    """Return the keys that entered, left or changed rank between windows ``slide`` apart.

    Each row is exploded into its own window and, as the previous rank, into the next one. This
    scans the ranking only once and covers windows whose own ranking is empty.
    """
    window_ends = array("window_end", shift_timestamp("window_end", slide))
    exploded = ranking.select(
        key, "rn", posexplode(window_ends).alias("age", "window_end")
    )
    rank_pairs = exploded.groupBy("window_end", key).agg(
        F.max(when(col("age") == 1, col("rn"))).alias("previous_rn"),
        F.max(when(col("age") == 0, col("rn"))).alias("rn"),
    )
    previous_rank = col("previous_rn")
    current_rank = col("rn")
    movement = (
        when(previous_rank.isNull(), "entered")
        .when(current_rank.isNull(), "left")
        .when(current_rank < previous_rank, "up")
        .otherwise("down")
    )
    return rank_pairs.filter(~previous_rank.eqNullSafe(current_rank)).withColumn(
        "movement", movement
    )

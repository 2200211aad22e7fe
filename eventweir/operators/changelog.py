"""Changelogs of row additions and retractions, for consumers that cannot update in place."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lead, lit, struct, when

from eventweir.operators.ordered import KeyedOrder


def versions_to_changelog(
    versions: KeyedOrder, columns: Sequence[Column | str], is_new: Column
) -> DataFrame:
    """Emit an addition at each version's ``seq`` and a retraction at the key's next ``seq``.

    Both entries come from the same row, so a retraction's values exactly match its addition's.
    Versions that are not ``is_new`` were added by an earlier changelog and can only be retracted.
    """
    with_next_seq = versions.with_neighbours(
        lambda window: {"_next": lead("seq").over(window)}, after=1
    )
    entries = array(
        struct(when(is_new, col("seq")).alias("seq"), lit(True).alias("is_add")),
        struct(col("_next").alias("seq"), lit(False).alias("is_add")),
    )
    return with_next_seq.rows.select(inline(entries), *columns).filter(isnotnull("seq"))


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the retractions and additions between two snapshots of distinct rows."""
    changelog = before.withColumn("is_add", lit(False)).unionByName(
        after.withColumn("is_add", lit(True))
    )
    changed_df = _compute_net_counts(changelog, after.columns).filter(
        col("balance") != 0
    )
    return changed_df.select((col("balance") > 0).alias("is_add"), *after.columns)


def apply_changes(changelog: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct rows that remain after applying every entry in ``changelog``."""
    return (
        _compute_net_counts(changelog, columns)
        .filter(col("balance") > 0)
        .drop("balance")
    )


def _compute_net_counts(changelog: DataFrame, columns: Sequence[str]) -> DataFrame:
    sign = when(col("is_add"), 1).otherwise(-1)
    return changelog.groupBy(*columns).agg(F.sum(sign).alias("balance"))

"""User-defined table aggregates, which can emit any number of rows per key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, collect_list, inline, shiftright

# Each level of the tree aggregation collects at most 2 ** 16 values or accumulators per group.
_FAN_IN_BITS = 16


@dataclass(frozen=True)
class TableAggregate:
    """A mergeable aggregate, defined with column expressions so that it runs entirely in the JVM.

    ``empty`` is the initial accumulator and determines its type. ``add`` adds a value to an
    accumulator and ``merge`` combines two accumulators; both must be independent of input order.
    ``rows`` converts an accumulator to an array of structs, whose fields are the output columns.
    """

    empty: Column
    add: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    rows: Callable[[Column], Column]

    def per_key(
        self,
        table: DataFrame,
        keys: Sequence[str],
        value: Column | str,
        seq_col: str = "seq",
    ) -> DataFrame:
        """Aggregate each key's non-null values and return the keys with the emitted rows.

        ``seq_col`` is a column of distinct integers. Values are pre-aggregated by ``seq_col``
        range and then merged over progressively wider ranges, so a hot key never overloads a task.
        """

        def aggregate_with(
            items: Column | str, combine: Callable[[Column, Column], Column]
        ) -> Column:
            return aggregate(collect_list(items), self.empty, combine).alias("_summary")

        def range_bucket(col_name: str) -> Column:
            return shiftright(col_name, _FAN_IN_BITS).alias("_range")

        partial_df = table.groupBy(*keys, range_bucket(seq_col)).agg(
            aggregate_with(value, self.add)
        )
        for _ in range(64 // _FAN_IN_BITS - 2):
            partial_df = partial_df.groupBy(*keys, range_bucket("_range")).agg(
                aggregate_with("_summary", self.merge)
            )
        merged_df = partial_df.groupBy(*keys).agg(
            aggregate_with("_summary", self.merge)
        )
        return merged_df.select(*keys, inline(self.rows(col("_summary"))))

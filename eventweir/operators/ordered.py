"""Running aggregates and lag/lead window functions that stay parallel under key skew.

A plain SQL window sends all rows of a key through one task. ``KeyedOrder`` range-partitions hot
keys into slices, evaluates the window per slice and corrects the results across slice boundaries
using a few rows per slice. If no key is hot, the plan is the plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from eventweir.operators.ranking import top_n
from eventweir.plans.slicing import SAMPLES_PER_SLICE, SplitPoints, find_split_points
from eventweir.plans.staging import materialize

SLICE_COLUMN = "slice_no"
IS_COPY_COLUMN = "is_copy"


class RunningAggregate(NamedTuple):
    """An aggregate whose partial results can be merged. Nulls are ignored."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def lowest(value: Column) -> RunningAggregate:
    """Return a running minimum. For a struct, this yields the whole smallest struct."""
    return RunningAggregate(value, F.min, least)


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum. For a struct, this yields the whole largest struct."""
    return RunningAggregate(value, F.max, greatest)


def total(value: Column) -> RunningAggregate:
    """Return a running sum of a BIGINT or DOUBLE value."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_count() -> RunningAggregate:
    """Return a running row count, equivalent to a 1-based row number."""
    return total(lit(1).cast("bigint"))


@dataclass(frozen=True)
class KeyedOrder:
    """Rows that are totally ordered within each key, with skew-aware window operations.

    Chained steps share one full shuffle, but each recomputes the preceding steps for the hot
    keys. Call ``stored`` to truncate the lineage.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cuts: SplitPoints
    reach: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        reach: int = SAMPLES_PER_SLICE,
    ) -> "KeyedOrder":
        """Detect and slice hot keys, running two lightweight jobs on the key and order columns.

        ``order`` must be unique within a key. ``reach`` is the maximum row offset that a later
        ``with_neighbours`` call may use.
        """
        split_points = find_split_points(rows, keys, order, min_rows=reach)
        return cls(
            split_points.with_slice_number(rows, SLICE_COLUMN),
            keys,
            order,
            split_points,
            reach,
        )

    def over(self, df: DataFrame) -> "KeyedOrder":
        """Reuse the split points for a similarly distributed DataFrame, to avoid sampling it.

        The resulting slices may be short, so ``with_neighbours`` is no longer available.
        """
        return replace(
            self, sliced=self.cuts.with_slice_number(df, SLICE_COLUMN), reach=0
        )

    def stored(self) -> "KeyedOrder":
        """Materialize the current result to scratch storage so later steps don't recompute it."""
        return replace(self, sliced=materialize(self.sliced, "slices"))

    @property
    def rows(self) -> DataFrame:
        """The input rows with every column added so far."""
        return self.sliced.drop(SLICE_COLUMN)

    def with_running(self, **aggregates: RunningAggregate) -> "KeyedOrder":
        """Add per-key aggregates from the first row through the current row."""
        return self._accumulate(aggregates, asc)

    def with_remaining(self, **aggregates: RunningAggregate) -> "KeyedOrder":
        """Add per-key aggregates from the current row through the last row."""
        return self._accumulate(aggregates, desc)

    def with_next(
        self, output_col: str, condition: Column, *fields: str
    ) -> "KeyedOrder":
        """Add the first row at or after the current row that satisfies ``condition``, or null.

        The new column is a struct of that row's order columns and ``fields``.
        """
        match = when(condition, struct(*self.order, *fields))
        return self.with_remaining(**{output_col: lowest(match)})

    def with_neighbours(
        self,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> "KeyedOrder":
        """Add window expressions that look at most ``before`` rows back and ``after`` ahead."""
        window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)
        windowed = self.overlapping(before, after).withColumns(
            dict(build_columns(window))
        )
        return replace(
            self, sliced=windowed.filter(~col(IS_COPY_COLUMN)).drop(IS_COPY_COLUMN)
        )

    def overlapping(self, before: int = 0, after: int = 0) -> DataFrame:
        """Return the rows with ``slice_no``, padding each slice with rows from adjacent slices.

        In SQL, partition by the keys and ``slice_no``, then filter out rows marked ``is_copy``.
        """
        if max(before, after) > self.reach:
            raise ValueError(
                f"slices were sized to look {self.reach} rows away at most"
            )
        padded = self.sliced.withColumn(IS_COPY_COLUMN, lit(False))
        if self.cuts and before:
            padded = padded.unionByName(self._edge_copies(before, desc, offset=1))
        if self.cuts and after:
            padded = padded.unionByName(self._edge_copies(after, asc, offset=-1))
        return padded

    def _hot_rows(self) -> DataFrame:
        return self.sliced.filter(self.cuts.is_hot())

    def _edge_copies(
        self, n: int, direction: Callable[[str], Column], offset: int
    ) -> DataFrame:
        order_by = [direction(name) for name in self.order]
        boundary_rows = top_n(
            self._hot_rows(), [*self.keys, SLICE_COLUMN], order_by, n, rank="_edge"
        ).drop("_edge")
        return boundary_rows.withColumns(
            {SLICE_COLUMN: col(SLICE_COLUMN) + offset, IS_COPY_COLUMN: lit(True)}
        )

    def _accumulate(
        self,
        aggregates: Mapping[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> "KeyedOrder":
        # Spark updates a growing frame incrementally but recomputes a shrinking one, so
        # forward-looking aggregates reverse the sort order instead.
        frame = (
            Window.partitionBy(*self.keys, SLICE_COLUMN)
            .orderBy(*map(direction, self.order))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        partial_results = self.sliced.withColumns(
            {
                name: spec.aggregate(spec.value).over(frame)
                for name, spec in aggregates.items()
            }
        )
        if not self.cuts:
            return replace(self, sliced=partial_results)

        # One row per slice of a hot key, so the broadcast size is bounded by the slice limit.
        prefix_aggregates = broadcast(self._earlier_slices(aggregates, direction))
        joined = partial_results.join(
            prefix_aggregates,
            struct(*self.keys, SLICE_COLUMN) == col("_slice_id"),
            "left",
        )
        combined_cols = {
            name: spec.combine(col("_earlier")[name], col(name))
            for name, spec in aggregates.items()
        }
        return replace(
            self, sliced=joined.withColumns(combined_cols).drop("_slice_id", "_earlier")
        )

    def _earlier_slices(
        self,
        aggregates: Mapping[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        """Return the aggregates over all preceding slices for each slice of a hot key."""
        specs = aggregates.items()
        slice_aggregates = (
            self._hot_rows()
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(*(spec.aggregate(spec.value).alias(name) for name, spec in specs))
        )
        preceding_frame = (
            Window.partitionBy(*self.keys)
            .orderBy(direction(SLICE_COLUMN))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_cols = [
            spec.aggregate(name).over(preceding_frame).alias(name)
            for name, spec in specs
        ]
        return slice_aggregates.select(
            struct(*self.keys, SLICE_COLUMN).alias("_slice_id"),
            struct(*prefix_cols).alias("_earlier"),
        )


class RunningAggregator(Protocol):
    """Either ``running`` or ``streaming.ordered.continue_running`` bound to a micro-batch."""

    def __call__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        **aggregates: RunningAggregate,
    ) -> DataFrame: ...


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    may_be_hot: bool = True,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add per-key aggregates from the first row through the current row.

    Set ``may_be_hot=False`` if the number of rows per key is bounded. This skips the scan for hot
    keys, so ``rows`` is evaluated only once.
    """
    if may_be_hot:
        ordered = KeyedOrder.of(rows, keys, order)
    else:
        ordered = KeyedOrder.of(rows.limit(0), keys, order).over(rows)
    return ordered.with_running(**aggregates).rows


def merge_totals(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Merge the values or partial totals in each aggregate's column into one row per key."""
    agg_exprs = [
        spec.aggregate(name).cast(df.schema[name].dataType).alias(name)
        for name, spec in aggregates.items()
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def resume_running_aggregates(
    df: DataFrame,
    previous_totals: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates over ``df``, seeded with an earlier ``merge_totals`` result."""
    # A key's totals row has null order columns, so it sorts before the key's new rows.
    seeded = df.unionByName(previous_totals, allowMissingColumns=True)
    resumed_aggregates = {
        name: spec._replace(value=col(name)) for name, spec in aggregates.items()
    }
    ordered = KeyedOrder.of(df, keys, order).over(seeded)
    return ordered.with_running(**resumed_aggregates).rows.filter(isnotnull(order[0]))

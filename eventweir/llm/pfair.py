"""Earliest-deadline-first (EDF) slot scheduling, computed in parallel over ranges of slots.

Streams of equal weight have the same release times and deadlines, so they are scheduled in a fixed
round-robin order and a single counter tracks their progress. They form a *cohort*. Integer weights
that sum to ``n`` yield fewer than ``sqrt(2 * n)`` cohorts, regardless of the number of streams.

Resuming mid-schedule only requires each cohort's backlog: its released but unscheduled blocks.
The total backlog has a closed form because no slot is idle, and a block is scheduled only once the
total backlog is too small to include both it and the blocks with later deadlines. The backlog
minima within a range therefore suffice to derive the per-cohort backlog at its end from its start.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

RANGE_SLOTS = 1 << 16


class SlotAssignment(NamedTuple):
    """The ``slot`` assigned to block number ``turn`` of a ``stream`` or cohort in one period."""

    stream: int
    turn: int
    release: int
    deadline: int
    slot: int


class CohortSchedule:
    """EDF schedule for cohorts of streams; each stream gets its cohort's weight in slots per period.

    Block ``j`` of the member with rank ``r`` is the cohort's turn ``j * members + r``. Deadline
    ties are broken by lowest cohort index, then by lowest rank.
    """

    def __init__(self, weights: Sequence[int], members: Sequence[int]):
        self.weights, self.members = weights, members
        self.period = sum(weight * count for weight, count in zip(weights, members))
        self.cohorts = range(len(weights))

    def turns(
        self, start: int, end: int, backlog: Sequence[int]
    ) -> Iterator[SlotAssignment]:
        """Yield assignments for ``[start, end)``, given each cohort's ``backlog`` at ``start``."""
        next_turns = [self._released(c, start) - backlog[c] for c in self.cohorts]
        unreleased = sorted((self._release(c, next_turns[c]), c) for c in self.cohorts)
        ready = []
        for slot in range(start, end):
            while unreleased and unreleased[0][0] <= slot:
                release, cohort = heapq.heappop(unreleased)
                heapq.heappush(
                    ready, (self._deadline(cohort, next_turns[cohort]), cohort, release)
                )
            deadline, cohort, release = heapq.heappop(ready)
            yield SlotAssignment(cohort, next_turns[cohort], release, deadline, slot)
            next_turns[cohort] += 1
            heapq.heappush(
                unreleased, (self._release(cohort, next_turns[cohort]), cohort)
            )

    def lows(self, start: int, end: int) -> list[int]:
        """Return the minimum end-of-slot backlog between consecutive ``_last_arrivals``."""
        deltas = np.full(end - start, -1, np.int64)
        deltas[0] += (
            sum(self._released(cohort, start) for cohort in self.cohorts) - start
        )
        for weight, count in zip(self.weights, self.members):
            scaled_releases = range(
                -start * weight % self.period, (end - start) * weight, self.period
            )
            deltas[np.fromiter(scaled_releases, np.int64) // weight] += count
        boundaries = [slot - start for slot, _ in self._last_arrivals(start, end)]
        return np.minimum.reduceat(deltas.cumsum(), boundaries).tolist()

    def advance(
        self, start: int, end: int, backlog: Sequence[int], lows: Sequence[int]
    ) -> list[int]:
        """Advance the per-cohort ``backlog`` from ``start`` to ``end`` using the minima ``lows``."""
        remaining, ready, total = list(backlog), [], 0
        for (_, arrivals), min_backlog in zip(self._last_arrivals(start, end), lows):
            for deadline, cohort in arrivals:
                if self._released(cohort, end) > self._released(cohort, start):
                    remaining[cohort] = self.members[cohort]
                heapq.heappush(ready, (deadline, cohort))
                total += remaining[cohort]
            while total > min_backlog:
                cohort = ready[0][1]
                served = min(remaining[cohort], total - min_backlog)
                remaining[cohort], total = remaining[cohort] - served, total - served
                if not remaining[cohort]:
                    heapq.heappop(ready)
        return remaining

    def _last_arrivals(
        self, start: int, end: int
    ) -> list[tuple[int, list[tuple[int, int]]]]:
        """Group ``(deadline, cohort)`` of each cohort's last release by slot, clamped to ``start``."""
        arrivals = defaultdict(list)
        for cohort in self.cohorts:
            turn = self._released(cohort, end) - 1
            slot = max(self._release(cohort, turn), start)
            arrivals[slot].append((self._deadline(cohort, turn), cohort))
        return sorted(arrivals.items())

    def _released(self, cohort: int, before: int) -> int:
        return -(-before * self.weights[cohort] // self.period) * self.members[cohort]

    def _release(self, cohort: int, turn: int) -> int:
        return turn // self.members[cohort] * self.period // self.weights[cohort]

    def _deadline(self, cohort: int, turn: int) -> int:
        return -(
            -(turn // self.members[cohort] + 1) * self.period // self.weights[cohort]
        )


def schedule_pfair_period(weights: Sequence[int]) -> Iterator[SlotAssignment]:
    """Schedule one period for positive weights, breaking deadline ties by lowest stream index."""
    return CohortSchedule(weights, [1] * len(weights)).turns(
        0, sum(weights), [0] * len(weights)
    )


def build_schedule_table(
    spark: SparkSession, rota: CohortSchedule, slots: int
) -> DataFrame:
    """Return the first ``slots`` assignments of a period, computed in ranges of ``RANGE_SLOTS``.

    At most one value per range and cohort is collected to the driver.
    """
    step = RANGE_SLOTS

    def compute_backlog_minima(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            yield pa.record_batch(
                {"start": [start], "lows": [rota.lows(start, start + step)]}
            )

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            assignments = rota.turns(
                row["start"], min(row["start"] + step, slots), row["waiting"]
            )
            yield pa.record_batch(
                dict(zip(SlotAssignment._fields, map(list, zip(*assignments))))
            )

    states = [(0, [0] * len(rota.cohorts))] if slots > 0 else []
    if slots > step:
        minima_df = spark.range(0, slots - step, step).mapInArrow(
            compute_backlog_minima, "start LONG, lows ARRAY<LONG>"
        )
        for start, minima in sorted(minima_df.collect()):
            states.append(
                (start + step, rota.advance(start, start + step, states[-1][1], minima))
            )
    ranges_df = spark.createDataFrame(states, "start LONG, waiting ARRAY<LONG>")
    return ranges_df.mapInArrow(
        assign_slots, ", ".join(f"{name} LONG" for name in SlotAssignment._fields)
    )

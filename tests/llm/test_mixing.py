"""Test source mixing for proportional fairness and against a slot-by-slot simulation."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from eventweir.llm import pfair
from eventweir.llm.mixing import (
    compute_document_sizes,
    mix_documents,
    schedule_pfair_period,
    schedule_mix,
    source_mix,
    compute_temperature_weights,
)
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import collect_sorted_rows


def simulate_schedule(shares, num_slots):
    """Yield (source, block, release, deadline) per slot, breaking ties by order in ``shares``."""
    block_counts = dict.fromkeys(shares, 0)
    for slot in range(num_slots):
        released = [
            source
            for source in shares
            if block_counts[source] // shares[source] <= slot
        ]
        deadlines = {
            source: math.ceil((block_counts[source] + 1) / shares[source])
            for source in released
        }
        source = min(deadlines, key=deadlines.get)
        yield source, block_counts[source], block_counts[source] // shares[
            source
        ], deadlines[source]
        block_counts[source] += 1


def assert_proportional_mix(sources, shares):
    block_counts = Counter()
    for elapsed, source in enumerate(sources, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - share * elapsed) < 1
            for name, share in shares.items()
        )


def test_pfair_lag_stays_below_one_block():
    rng = random.Random(1)
    for _ in range(100):
        weights = [rng.choice([1, 2, 7, 50]) for _ in range(rng.randint(1, 8))]
        schedule = list(schedule_pfair_period(weights))
        assert all(entry.release <= entry.slot < entry.deadline for entry in schedule)
        shares = {
            stream: Fraction(weight, sum(weights))
            for stream, weight in enumerate(weights)
        }
        assert_proportional_mix([entry.stream for entry in schedule] * 2, shares)


def test_schedule_matches_simulation_and_covers_every_character(spark):
    rng = random.Random(2)
    sources = rng.choices(
        ["hot", "small", "unnamed", None, "banned"], [70, 5, 10, 10, 5], k=400
    )
    rows = [
        (n, "x" * rng.randrange(60), None, source) for n, source in enumerate(sources)
    ]
    rows += [
        (500, "é" * 5000, None, "hot"),
        *((*row, None, None) for row in make_edge_case_rows(600)),
    ]
    docs = documents(spark, rows)
    weights = {"hot": 0.45, "small": 0.3, "banned": 0, None: 0.25}
    schedule = schedule_mix(
        compute_document_sizes(docs), weights | {"absent": 1}, 157, block_size=100
    )
    segments = schedule.collect()

    shares = {name: Fraction(str(weights[name])) for name in ("hot", "small", None)}
    slots = {}
    slot_lengths = Counter()
    covered_offsets = defaultdict(list)
    sizes = Counter()
    for segment in segments:
        if segment.slot is not None:
            stream = segment.source if segment.source in weights else None
            slots[segment.slot] = (
                stream,
                segment.block,
                segment.release,
                segment.deadline,
            )
            slot_lengths[segment.slot] += segment.length
        if segment.epoch == 0:
            covered_offsets[segment.doc_id] += range(
                segment.offset, segment.offset + segment.length
            )
    assert slots == dict(enumerate(simulate_schedule(shares, 157)))
    epochs = {
        (slots[segment.slot][0], segment.epoch)
        for segment in segments
        if segment.slot is not None
    }
    assert max(slot_lengths.values()) == 100 and sum(
        n < 100 for n in slot_lengths.values()
    ) < len(epochs)
    assert ("small", 2) in epochs and ("hot", 1) not in epochs
    for id_, text, *_ in rows:
        sizes[id_] += len(text or "") + 1
    assert {id_: sorted(offsets) for id_, offsets in covered_offsets.items()} == {
        id_: list(range(size)) for id_, size in sizes.items()
    }

    starts = sorted(
        (s.position, s.doc_id) for s in segments if s.offset == 0 and s.slot is not None
    )
    id_counts = Counter(row[0] for row in rows)
    mixed_df = mix_documents(docs, schedule)
    assert mixed_df.columns == docs.columns
    expected_ids = [id_ for _, id_ in starts for _ in range(id_counts[id_])]
    assert [row.doc_id for row in mixed_df.collect()] == expected_ids


def test_sample_mix_is_proportional_with_contiguous_slots(spark, sample_dir):
    segments = source_mix(spark, sample_dir).collect()
    slots = {
        segment.slot: segment.source for segment in segments if segment.slot is not None
    }
    assert len({segment.doc_id for segment in segments}) == 1000 and len(slots) > 300
    assert_proportional_mix(
        [slots[slot] for slot in range(len(slots))],
        {s.source: s.weight for s in segments},
    )


def test_temperature_weights_scale_by_root_of_size_and_cap_epochs(spark):
    lengths = {"a": 900, "b": 100, "c": 3, None: 1}
    rows = [
        (n, "x" * (size - 1), None, name)
        for n, (name, size) in enumerate(lengths.items())
    ]
    sizes = compute_document_sizes(documents(spark, rows))
    capped, uncapped = (
        dict(compute_temperature_weights(sizes, 2, epochs, 1).collect())
        for epochs in (4, 100)
    )
    assert capped == {"a": 741, "b": 247, "c": 12, None: 4}
    assert uncapped == {"a": 705, "b": 235, "c": 41, None: 23}
    with pytest.raises(ValueError, match="whole"):
        schedule_mix(sizes, sizes.selectExpr("source", "0.5 AS weight"))
    with pytest.raises(ValueError, match="round"):
        schedule_mix(sizes, {"a": math.pi, "b": 1})
    assert (
        collect_sorted_rows(schedule_mix(sizes, {}), "weight", "slot")
        == [(0, None)] * 4
    )


def test_concatenated_cohort_ranges_match_per_stream_schedule():
    rng = random.Random(3)
    for _ in range(300):
        weights = [
            rng.choice([1, 2, 3, 7, 31, 50, 200]) for _ in range(rng.randint(1, 6))
        ]
        cohort_sizes = [rng.choice([1, 1, 2, 9]) for _ in weights]
        schedule = pfair.CohortSchedule(weights, cohort_sizes)
        step = rng.choice([1, 3, 17, 100])
        backlog, actual = [0] * len(weights), []
        for start in range(0, schedule.period, step):
            end = min(start + step, schedule.period)
            for cohort, cohort_block, *times in schedule.turns(start, end, backlog):
                block, rank = divmod(cohort_block, cohort_sizes[cohort])
                actual.append((sum(cohort_sizes[:cohort]) + rank, block, *times))
            backlog = schedule.advance(start, end, backlog, schedule.lows(start, end))
        stream_weights = [
            weight for weight, count in zip(weights, cohort_sizes) for _ in range(count)
        ]
        assert actual == list(schedule_pfair_period(stream_weights))


def test_many_equal_sources_emit_each_document_once(spark):
    docs = documents(
        spark, [(n, "x", None, f"site {n}" if n else None) for n in range(10_000)]
    )
    sizes = compute_document_sizes(docs)
    schedule = schedule_mix(
        sizes, compute_temperature_weights(sizes, block_size=2), block_size=2
    )
    assert collect_sorted_rows(mix_documents(docs, schedule), "doc_id") == [
        (n,) for n in range(10_000)
    ]


def test_per_source_deadlines_hold_across_slot_ranges(spark, monkeypatch):
    monkeypatch.setattr(pfair, "RANGE_SLOTS", 37)
    lengths = [700, *random.Random(4).choices([1, 2, 5, 30], k=40)]
    rows = [
        (n, "x" * (size - 1), None, f"s{n}" if n else None)
        for n, size in enumerate(lengths)
    ]
    sizes = compute_document_sizes(documents(spark, rows))
    weights = compute_temperature_weights(sizes, block_size=1)
    shares = {
        source: Fraction(slots, sum(lengths)) for source, slots in weights.collect()
    }
    segments = (
        schedule_mix(sizes, weights, block_size=1)
        .dropna(subset="slot")
        .sort("slot")
        .collect()
    )
    assert [segment.slot for segment in segments] == list(range(sum(lengths)))
    for segment in segments:
        assert (
            segment.block // shares[segment.source] == segment.release <= segment.slot
        )
        assert (
            math.ceil((segment.block + 1) / shares[segment.source])
            == segment.deadline
            > segment.slot
        )
    assert_proportional_mix([segment.source for segment in segments], shares)


@pytest.mark.parametrize(("temperature", "slots"), [(2, 4), (0.5, 1)])
def test_tiny_source_gets_slots_under_extreme_size_skew(spark, temperature, slots):
    rows = [(1, "x" * 99_999, None, "huge"), (2, "", None, "tiny"), (3, "", None, None)]
    sizes = compute_document_sizes(documents(spark, rows))
    schedule = schedule_mix(
        sizes,
        compute_temperature_weights(sizes, temperature, block_size=1),
        block_size=1,
    )
    slot_counts = dict(
        schedule.dropna(subset="slot").groupBy("source").count().collect()
    )
    assert slot_counts == {"huge": 100_002 - 2 * slots, "tiny": slots, None: slots}

"""Weighted source interleaving using proportionate-fair scheduling (Baruah et al., 1996).

Each source's documents are shuffled, concatenated and split into blocks. The mix is a sequence of
slots holding one block each. Block ``j`` of a source with share ``w`` is released at slot
``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``, and each slot is assigned to the
released block with the earliest deadline. No deadline is ever missed, so after any ``t`` slots the
source's block count differs from ``w * t`` by less than one.

With integer weights the schedule is periodic, with a period equal to their sum. Only one period is
computed iteratively (see ``pfair``); each block's slot is then derived by arithmetic and a lookup.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from eventweir.llm.offsets import with_start_offset
from eventweir.llm.pfair import (
    CohortSchedule,
    SlotAssignment,
    schedule_pfair_period,
    build_schedule_table,
)
from eventweir.llm.tables import load_documents
from eventweir.plans.lookups import attach
from eventweir.plans.staging import materialize

BLOCK_SIZE = 8192
TEMPERATURE = 2.0
MAX_EPOCHS = 4.0
MAX_PERIOD = 1_000_000

# Weights by source. The None key covers all unlisted sources together, including the null source.
Weights = Mapping[str | None, int | float | Fraction]

# Each source is bucketed by the top 12 bits of its document hashes.
_BUCKET_SHIFT = 52


def compute_document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize the table of ``doc_id``, ``source`` and ``size`` used to plan a mix.

    The size defaults to the character count plus one for the end of the document; ``token_count``
    is an alternative. Sizes that are null or below 1 are treated as 1. Rows with the same id and
    source, including nulls, are summed into one document. Other columns are ignored.
    """
    row_size = greatest(
        (length("text") + 1 if size is None else size).cast("long"), lit(1)
    )
    grouped = docs.groupBy("doc_id", col("source").cast("string").alias("source"))
    return materialize(grouped.agg(F.sum(row_size).alias("size")), "sizes")


def compute_temperature_weights(
    sizes: DataFrame,
    temperature: float = TEMPERATURE,
    max_epochs: float = MAX_EPOCHS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Materialize a table of every ``source``, including null, and its integer ``weight`` in slots.

    The slots of a corpus-length mix are allocated in proportion to each source's block count raised
    to ``1 / temperature``, and rounded by the largest remainder method. Each source's share is
    capped at ``max_epochs`` epochs, except that every source gets at least one slot.

    Only distinct block counts are collected to the driver: under ``sqrt(2 * n)`` for ``n`` blocks.
    """
    sources = _count_blocks_by_key(sizes, "source", block_size)
    source_counts = dict(sources.groupBy("blocks").count().collect())
    quotas = _apportion_slots(source_counts, temperature, max_epochs)
    quota_lookup = _create_lookup_table(
        sizes.sparkSession, quotas, ("blocks", "slots", "rounded_up")
    )
    weight = col("slots") + (col("rank") < col("rounded_up")).cast("long")
    weighted = _rank_sources(sources, "blocks").join(quota_lookup, "blocks")
    return materialize(weighted.select("source", weight.alias("weight")), "weights")


def schedule_mix(
    sizes: DataFrame,
    weights: Weights | DataFrame,
    slots: int | None = None,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Schedule blocks into ``slots`` slots, by default the block count of the weighted sources.

    An exhausted source starts a new ``epoch``; only the last block of an epoch can be partial.
    Returns one row per document segment in a block: ``doc_id``, ``source``, its target ``weight``
    as a fraction, ``epoch``, the segment's ``offset`` and ``length`` in the document, its ``block``
    with that block's ``release``, ``deadline`` and ``slot``, and the segment's ``position`` in the
    mix. The last four are null for segments that do not fit in the mix, so every document appears
    in the output.

    Sources without a positive weight get no slots. Weighted sources without documents are skipped
    and the remaining weights are renormalized. Empty input returns no rows. Weights are met
    exactly. A DataFrame of ``source`` and integer ``weight`` may have any size and any sum. A
    mapping whose weights need a period above ``MAX_PERIOD`` is rejected and must be rounded.
    """
    build_plan = (
        _build_plan_from_table
        if isinstance(weights, DataFrame)
        else _build_plan_from_mapping
    )
    sizes_with_stream, plan = build_plan(sizes, weights, slots, block_size)

    shuffled = sizes_with_stream.withColumn(
        "draw", xxhash64(lit(seed), "doc_id", "source")
    )
    bucket = shiftright("draw", _BUCKET_SHIFT)
    order_by = ["draw", "doc_id", "source"]
    segments = _pieces(
        with_start_offset(shuffled, "size", bucket, order_by, ["stream"]), block_size
    )
    position = col("slot") * block_size + col("within")
    return plan.place(segments).select(
        *("doc_id", "source", "weight", "epoch", "offset", "length"),
        *("block", "release", "deadline", "slot", position.alias("position")),
    )


def mix_documents(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` in mix order, unsplit and with all columns.

    A document appears wherever its first segment is scheduled: once per epoch, or not at all.
    """
    join_key = struct("doc_id", col("source").cast("string").alias("source")).alias(
        "key"
    )
    starts = schedule.filter("offset = 0 AND position IS NOT NULL").select(
        join_key, "position"
    )
    joined = docs.select(join_key, struct("*").alias("row")).join(
        starts.hint("shuffle_hash"), "key"
    )
    return joined.select("position", "row").orderBy("position").select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule a corpus-length mix, weighting each source by the square root of its size."""
    sizes = compute_document_sizes(load_documents(spark, data_dir))
    return schedule_mix(sizes, compute_temperature_weights(sizes))


class _MixPlan(NamedTuple):
    """The weighted streams, their cohorts' schedule (``turns``) for one period, and the mix length.

    ``streams`` has one row per ``stream`` with its weight in slots per period (``parts``), its
    ``blocks`` per epoch, its ``cohort``, and its ``rank`` among that cohort's ``members``.
    """

    streams: DataFrame
    turns: DataFrame
    period: int
    slots: int

    def place(self, segments: DataFrame) -> DataFrame:
        """Replicate ``segments`` for each epoch and look up their slots."""
        period = max(self.period, 1)
        quota_sql = (
            f"(CAST(parts AS DECIMAL(19)) * {self.slots} + {period - 1}) div {period}"
        )
        last_epoch = greatest(expr(f"({quota_sql} - 1 - block) div blocks"), lit(0))
        replicated = (
            attach(segments, self.streams, ["stream"], "left")
            .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
            .withColumn("block", expr("block + epoch * coalesce(blocks, 0)"))
            .withColumn("turn", expr("block % parts * members + rank"))
            .join(
                self.turns.withColumnRenamed("stream", "cohort"),
                ["cohort", "turn"],
                "left",
            )
        )
        period_start = expr("block div parts") * period
        is_scheduled = period_start + col("slot") < self.slots
        slot_cols = {
            name: when(is_scheduled, period_start + col(name))
            for name in SlotAssignment._fields[2:]
        }
        weight = coalesce(try_divide("parts", lit(period)), lit(0.0))
        filtered = replicated.filter(is_scheduled | (col("epoch") == 0))
        return filtered.withColumns(slot_cols | {"weight": weight})


def _build_plan_from_table(
    sizes: DataFrame, weights: DataFrame, slots: int | None, block_size: int
) -> tuple[DataFrame, _MixPlan]:
    """Return ``sizes`` with one ``stream`` per source, and the plan, without collecting sources."""
    if not isinstance(weights.schema["weight"].dataType, IntegralType):
        raise ValueError("the weights in a table must be whole numbers")
    spark = sizes.sparkSession
    source = col("source").cast("string").alias("source")
    positive_weights = (
        weights.filter("weight > 0").groupBy(source).agg(F.sum("weight").alias("parts"))
    )
    sources = attach(
        _count_blocks_by_key(sizes, "source", block_size), positive_weights, ["source"]
    )
    ranked = materialize(
        _rank_sources(sources, "parts").withColumnRenamed("source", "stream"), "streams"
    )

    agg_exprs = F.count("*").alias("members"), F.sum("blocks").alias("blocks")
    cohorts = sorted(ranked.groupBy("parts").agg(*agg_exprs).collect())
    schedule = CohortSchedule(
        [row.parts for row in cohorts], [row.members for row in cohorts]
    )
    cohort_rows = list(zip(schedule.cohorts, schedule.weights, schedule.members))
    streams = ranked.join(
        _create_lookup_table(spark, cohort_rows, ("cohort", "parts", "members")),
        "parts",
    )
    slots = sum(row.blocks for row in cohorts) if slots is None else slots
    # The schedule table is expanded from a few rows, so Spark would broadcast it without the hint.
    schedule_df = build_schedule_table(
        spark, schedule, min(slots, schedule.period)
    ).hint("shuffle_hash")
    return sizes.withColumn("stream", col("source")), _MixPlan(
        streams, schedule_df, schedule.period, slots
    )


def _build_plan_from_mapping(
    sizes: DataFrame, weights: Weights, slots: int | None, block_size: int
) -> tuple[DataFrame, _MixPlan]:
    """Return ``sizes`` with one ``stream`` per listed source and one for the rest, and the plan."""
    spark = sizes.sparkSession
    names = [*sorted(name for name in weights if name is not None), None]
    stream_lookup = pa.table(
        {"source": pa.array(names, pa.string()), "stream": range(len(names))}
    )
    sizes_with_stream = sizes.join(
        broadcast(spark.createDataFrame(stream_lookup)), "source", "left"
    )
    sizes_with_stream = sizes_with_stream.fillna({"stream": len(names) - 1})

    block_counts = dict(
        sorted(_count_blocks_by_key(sizes_with_stream, "stream", block_size).collect())
    )
    int_weights = _to_integer_weights(
        {stream: weights.get(names[stream], 0) for stream in block_counts}
    )
    rows = [
        (stream, int_weights[stream], block_counts[stream], i, 1, 0)
        for i, stream in enumerate(int_weights)
    ]
    streams = _create_lookup_table(
        spark, rows, ("stream", "parts", "blocks", "cohort", "members", "rank")
    )
    schedule_df = _create_lookup_table(
        spark,
        list(schedule_pfair_period(list(int_weights.values()))),
        SlotAssignment._fields,
    )
    slots = sum(map(block_counts.get, int_weights)) if slots is None else slots
    return sizes_with_stream, _MixPlan(
        streams, schedule_df, sum(int_weights.values()), slots
    )


def _count_blocks_by_key(sizes: DataFrame, key: str, block_size: int) -> DataFrame:
    block_count = expr(f"(sum(size) + {block_size - 1}) div {block_size}")
    return sizes.groupBy(key).agg(block_count.alias("blocks"))


def _rank_sources(sources: DataFrame, key: str) -> DataFrame:
    """Add each source's zero-based ``rank`` among the sources with the same ``key``."""
    hashed = sources.withColumns({"draw": xxhash64("source"), "one": lit(1)})
    bucket = shiftright("draw", _BUCKET_SHIFT)
    ranked = with_start_offset(hashed, "one", bucket, ["draw", "source"], [key])
    return ranked.withColumnRenamed("start", "rank").drop("draw", "one")


def _apportion_slots(
    source_counts: Mapping[int, int], temperature: float, max_epochs: float
) -> list[tuple[int, int, int]]:
    """Return ``(blocks, slots per source, sources given one extra slot)`` for each block count."""
    raw_weights = {
        blocks: Fraction(blocks ** (1 / temperature)) for blocks in source_counts
    }
    remaining_weight = sum(
        raw_weights[blocks] * count for blocks, count in source_counts.items()
    )
    shares = {}
    remaining_slots = sum(blocks * count for blocks, count in source_counts.items())
    for blocks, count in sorted(source_counts.items()):
        fair_share = remaining_slots * raw_weights[blocks] / remaining_weight
        shares[blocks] = Fraction(max(min(fair_share, max_epochs * blocks), 1))
        remaining_slots = remaining_slots - shares[blocks] * count
        remaining_weight = remaining_weight - raw_weights[blocks] * count

    quotas = []
    extra_slots = round(
        sum(shares[blocks] % 1 * count for blocks, count in source_counts.items())
    )
    for blocks in sorted(shares, key=lambda blocks: -(shares[blocks] % 1)):
        n_rounded_up = min(extra_slots, source_counts[blocks])
        quotas.append((blocks, math.floor(shares[blocks]), n_rounded_up))
        extra_slots -= n_rounded_up
    return quotas


def _to_integer_weights(
    weights: Mapping[int, int | float | Fraction],
) -> dict[int, int]:
    """Scale the positive weights to integers in lowest terms. Floats are parsed via ``str``."""
    exact_weights = {
        stream: Fraction(str(weight))
        for stream, weight in weights.items()
        if weight > 0
    }
    total = sum(exact_weights.values())
    period = math.lcm(
        *((weight / total).denominator for weight in exact_weights.values())
    )
    if period > MAX_PERIOD:
        raise ValueError(f"these weights repeat only after {period} slots; round them")
    return {
        stream: int(weight / total * period) for stream, weight in exact_weights.items()
    }


def _pieces(df: DataFrame, block_size: int) -> DataFrame:
    """Split documents into segments at block boundaries, given their stream offset ``start``."""
    block_range = expr(
        f"sequence(start div {block_size}, (start + size - 1) div {block_size})"
    )
    block_start = col("block") * block_size
    segment_start = greatest("start", block_start)
    segment_end = least(col("start") + col("size"), block_start + block_size)
    return df.withColumn("block", explode(block_range)).withColumns(
        {
            "offset": segment_start - col("start"),
            "length": segment_end - segment_start,
            "within": segment_start - block_start,
        }
    )


def _create_lookup_table(
    spark: SparkSession, rows: Sequence[tuple], column_names: Sequence[str]
) -> DataFrame:
    """Build a broadcast table of longs: a row per distinct size or weight, or up to ``MAX_PERIOD``."""
    columns = [
        pa.array([row[i] for row in rows], pa.int64()) for i in range(len(column_names))
    ]
    return broadcast(spark.createDataFrame(pa.table(columns, list(column_names))))

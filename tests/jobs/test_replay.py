"""Tests for partition and batch sizing during replay."""

from eventweir.session import (
    SHUFFLE_PARTITIONS_KEY,
    scoped_settings,
    get_shuffle_partitions,
)
from eventweir.sources.feeds import SENSOR_READINGS
from eventweir.streaming import replay
from tests.support import collect_sorted_rows, write_feed


def test_larger_feed_uses_more_batches_with_same_partition_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "MIN_ROWS_PER_PARTITION", 1)
    monkeypatch.setattr(replay, "MAX_ROWS_PER_PARTITION", 20)

    def get_partitions_per_batch(num_rows):
        rows = [(seq,) for seq in range(num_rows)]
        runs = []
        data_dir = tmp_path / str(num_rows)
        write_feed(SENSOR_READINGS, data_dir / "sensor_readings.parquet", rows)

        def recording_job(spark, run, source, output):
            runs.append((get_shuffle_partitions(spark), source))

        with scoped_settings(spark, {SHUFFLE_PARTITIONS_KEY: "2000"}):
            replay.replay(spark, recording_job, str(data_dir), [SENSOR_READINGS])
        assert (
            collect_sorted_rows(SENSOR_READINGS.read(spark, runs[-1][1]), "seq") == rows
        )
        return [num_partitions for num_partitions, _ in runs]

    small_feed_counts = get_partitions_per_batch(500)
    large_feed_counts = get_partitions_per_batch(20_000)
    assert set(small_feed_counts) == set(large_feed_counts) and len(
        small_feed_counts
    ) < len(large_feed_counts)

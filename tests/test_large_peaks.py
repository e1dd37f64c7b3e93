"""Tests for how the peak concurrency calculation is partitioned across tasks."""

import re

from farehouse.operators.intervals import daily_peak_concurrency
from tests.event_log import recorded
from tests.samples import values


def test_partition_count_scales_with_interval_count(spark, tmp_path, monkeypatch):
    num_partitions = spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr("farehouse.session.ROWS_PER_TASK", 200)
    intervals_df = spark.range(100 * num_partitions).selectExpr(
        "timestamp_seconds(id) AS a", "timestamp_seconds(id + 90) AS b"
    )
    with recorded(spark, tmp_path) as metrics:
        assert values(daily_peak_concurrency(intervals_df, [], "a", "b"), "peak") == [
            90
        ]
    assert re.search(
        rf"hashpartitioning\(_minute[^)]*, {num_partitions}\), REPARTITION_BY_NUM",
        "\n".join(metrics.plans),
    )

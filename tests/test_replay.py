"""Tests for replaying historical data while other jobs share the SparkSession."""

from contextlib import ExitStack
from unittest.mock import Mock

from farehouse.services import YELLOW
from farehouse.sources.parquet import OPEN_FILES, concurrent_writers
from farehouse.streaming import replay


def test_replay_keeps_writer_conf_when_concurrent_write_ends(spark, monkeypatch):
    raw_df = spark.range(6).selectExpr("2022 AS file_year", "id % 3 + 1 AS file_month")
    observed_settings = []

    def fake_split(*_):
        other_write.close()
        observed_settings.append(
            spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )

    monkeypatch.setattr(replay, "_split", fake_split)
    with ExitStack() as other_write:
        other_write.enter_context(concurrent_writers(spark))
        replay.replay([(YELLOW, raw_df)], Mock())
    assert observed_settings == [str(OPEN_FILES)]

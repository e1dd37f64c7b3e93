"""Capture query plans and task metrics for a block of code from the Spark event log."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Physical plans of the executed queries, with input and shuffle totals across all tasks."""

    plans: list[str] = field(default_factory=list)
    read_rows: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Log the block's Spark events to a file in ``folder``. The yielded metrics are populated on exit."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_name = f"events-{uuid.uuid4().hex}"
    metrics = ExecutionMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / log_name).read_bytes().splitlines()):
        if event["Event"].endswith("SQLExecutionStart"):
            metrics.plans.append(event["physicalPlanDescription"])
        if input_metrics := event.get("Task Metrics", {}).get("Input Metrics"):
            metrics.read_rows += input_metrics["Records Read"]
        if shuffle_metrics := event.get("Task Metrics", {}).get(
            "Shuffle Write Metrics"
        ):
            metrics.shuffled_rows += shuffle_metrics["Shuffle Records Written"]
            metrics.shuffled_bytes += shuffle_metrics["Shuffle Bytes Written"]

"""Capture execution metrics for a block of code from the Spark event log."""

import io
import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """File I/O row counts, collected and shuffled bytes, and the physical plan of every batch or streaming query."""

    rows_read: int = 0
    rows_written: int = 0
    bytes_collected: int = 0
    bytes_shuffled: int = 0
    plans: list[str] = field(default_factory=list)


@contextmanager
def recorded_work(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Create ``folder`` and write an event log to it. The yielded metrics are populated when the block exits."""
    folder.mkdir()
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = ExecutionMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.rolling.enabled", "false")
        .set("spark.eventLog.compress", "true")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        sc.applicationAttemptId(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty(60_000)
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    for line in io.BufferedReader(
        pa.input_stream(folder / "events.zstd", compression="zstd")
    ):
        if line.startswith(b'{"Event":"SparkListenerTaskEnd"') and (
            task_metrics := json.loads(line).get("Task Metrics")
        ):
            metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            metrics.rows_written += task_metrics["Output Metrics"]["Records Written"]
            metrics.bytes_collected += task_metrics["Result Size"]
            metrics.bytes_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
        elif b"SQLExecutionStart" in line[:100]:
            metrics.plans.append(
                json.loads(line)["physicalPlanDescription"].partition("\n\n")[0]
            )

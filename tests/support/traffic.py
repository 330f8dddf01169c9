"""Helpers for collecting Spark read, shuffle and write metrics."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ScanMetrics:
    """Shuffle bytes, output bytes and input rows summed over all tasks, plus the number of cache scans."""

    shuffled: int = 0
    written: int = 0
    rows_read: int = 0
    cache_scans: int = 0


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[ScanMetrics]:
    """Collect I/O metrics for the enclosed block.

    The metrics are populated on exit from an event log written to ``folder``, which must not already exist.
    """
    folder.mkdir()
    jvm = spark._jvm
    sc = spark._jsc.sc()
    totals = ScanMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield totals
    finally:
        sc.listenerBus().waitUntilEmpty(120_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with open(folder / "events", encoding="utf-8") as event_log:
        for line in event_log:
            if '"SparkListenerTaskEnd"' in line[:40] and (
                task_metrics := json.loads(line).get("Task Metrics")
            ):
                totals.shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                totals.written += task_metrics["Output Metrics"]["Bytes Written"]
                totals.rows_read += task_metrics["Input Metrics"]["Records Read"]
            elif '"SparkListenerStageCompleted"' in line[:45]:
                rdds = json.loads(line)["Stage Info"]["RDD Info"]
                scopes = {
                    rdd["Scope"]
                    for rdd in rdds
                    if "InMemoryTableScan" in rdd.get("Scope", "")
                }
                totals.cache_scans += len(scopes)

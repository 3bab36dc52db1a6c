"""Measure the records read, shuffled and written by Spark tasks, using the event log."""

import json
import tempfile
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class IOMetrics(NamedTuple):
    read: int
    shuffled: int
    written: int


def measure_io(
    spark: SparkSession, tmp_dir: Path, action: Callable[[], object]
) -> IOMetrics:
    """Run ``action`` with an event log in ``tmp_dir`` and sum the metrics of all tasks, including probe and count jobs."""
    log_dir = Path(tempfile.mkdtemp(dir=tmp_dir))
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        context.applicationAttemptId(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open() as log_file:
        task_metrics = [
            event["Task Metrics"]
            for event in map(json.loads, log_file)
            if "Task Metrics" in event
        ]
    return IOMetrics(
        sum(task["Input Metrics"]["Records Read"] for task in task_metrics),
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        ),
        sum(task["Output Metrics"]["Records Written"] for task in task_metrics),
    )

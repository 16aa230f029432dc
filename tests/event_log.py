"""Execution metrics parsed from the Spark event log."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Physical plan operators and per-task shuffle read record counts, grouped by stage.

    ``bytes_read`` is the total read by all tasks from files, checkpoints and shuffles.
    """

    operators: set[str] = field(default_factory=set)
    fetched: dict[int, list[int]] = field(default_factory=lambda: defaultdict(list))
    bytes_read: int = 0

    def add(self, event: dict) -> None:
        if "sparkPlanInfo" in event:
            self._add_plan(event["sparkPlanInfo"])
        elif "Task Metrics" in event:
            metrics = event["Task Metrics"]
            input_metrics = metrics["Input Metrics"]
            shuffle_metrics = metrics["Shuffle Read Metrics"]
            self.fetched[event["Stage ID"]].append(
                shuffle_metrics["Total Records Read"]
            )
            self.bytes_read += (
                input_metrics["Bytes Read"] + shuffle_metrics["Local Bytes Read"]
            )

    def _add_plan(self, node: dict) -> None:
        self.operators.add(node["nodeName"])
        for child in node["children"]:
            self._add_plan(child)


class EventLog:
    """Event log reader for a session configured with ``EventLog.settings``."""

    def __init__(self, spark: SparkSession):
        (self._file,) = Path(spark.conf.get("spark.eventLog.dir")).glob("*.inprogress")
        self._bus = spark._jsc.sc().listenerBus()

    @staticmethod
    def settings(log_dir: Path) -> dict[str, str]:
        return {
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(log_dir),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.includeTaskMetricsAccumulators": "false",
            "spark.sql.ui.explainMode": "simple",
        }

    @contextmanager
    def recording(self) -> Iterator[ExecutionMetrics]:
        """Yield metrics for the jobs run in a ``with`` block, populated when the block exits."""
        metrics = ExecutionMetrics()
        self._bus.waitUntilEmpty()
        start_offset = self._file.stat().st_size
        yield metrics
        self._bus.waitUntilEmpty()
        with self._file.open("rb") as log:
            log.seek(start_offset)
            for line in log:
                # Skip partially written events at either end of the recorded range.
                if line.startswith(b'{"Event"') and line.endswith(b"\n"):
                    metrics.add(json.loads(line))

"""Collect task input, output and shuffle row counts from the Spark event log."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def measure_stage_rows(
    spark: SparkSession, action: Callable[[], object]
) -> list[Counter]:
    """Run `action` and return the `read`, `written`, `shuffled` and `fetched` row counts for each stage.

    Each stage also reports maximums across its tasks: `most_fetched` (shuffle rows read), `most_sent`
    (shuffle rows written) and `most_memory` (peak execution memory for sorts and hash tables, in bytes).
    """
    [log_path] = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local-*"
    )
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    stage_metrics = defaultdict(Counter)
    with log_path.open("rb") as event_log:
        event_log.seek(log_path.stat().st_size)
        action()
        listener_bus.waitUntilEmpty()
        for line in event_log:
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"'):
                task_event = json.loads(line)
                if metrics := task_event.get("Task Metrics"):
                    stage_metrics[task_event["Stage ID"]] |= Counter(
                        most_fetched=metrics["Shuffle Read Metrics"][
                            "Total Records Read"
                        ],
                        most_sent=metrics["Shuffle Write Metrics"][
                            "Shuffle Records Written"
                        ],
                        most_memory=metrics["Peak Execution Memory"],
                    )
                    stage_metrics[task_event["Stage ID"]].update(
                        read=metrics["Input Metrics"]["Records Read"],
                        written=metrics["Output Metrics"]["Records Written"],
                        shuffled=metrics["Shuffle Write Metrics"][
                            "Shuffle Records Written"
                        ],
                        fetched=metrics["Shuffle Read Metrics"]["Total Records Read"],
                    )
    return list(stage_metrics.values())

"""The behaviour roll-up computed by the streaming job over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pitwise.session import scratch_dir
from pitwise.streaming.rollup import latest_counts, run_rollup


def streaming_behaviour_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``behavior_log`` through the roll-up job and read the latest counts.

    The sink and the stream checkpoint go to a fresh folder under the shared
    checkpoint location.
    """
    work = scratch_dir(spark, "behaviour-stream")
    # A stream reads a folder or a pattern, and the table may be a folder or one file; this pattern fits both.
    run_rollup(spark, os.path.join(data_dir, "behavior_log.parque[t]"), os.path.join(work, "sink"), os.path.join(work, "checkpoint"))
    return latest_counts(spark, os.path.join(work, "sink"))

"""The streamed roll-up equals the batch roll-up, also when files arrive in turns."""

from __future__ import annotations

import os
import tempfile

from pitwise.plans import behaviour as B
from pitwise.plans.behaviour.streamed import streaming_behaviour_rollup
from pitwise.streaming.rollup import latest_counts, run_rollup


def test_stream_matches_batch(spark, odd):
    got = streaming_behaviour_rollup(spark, odd)
    want = B.behaviour_rollup(spark, odd)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_accumulates_across_runs(spark, odd):
    work = tempfile.mkdtemp(prefix="pitwise-stream-test-")
    src, sink, chk = (os.path.join(work, p) for p in ("in", "sink", "chk"))
    log = B.behaviour_log(spark, odd)
    first, second = log.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(os.path.join(src, "part1"))
    run_rollup(spark, os.path.join(src, "part1"), sink, chk)
    # A second run over the same stream sees only the newly appended files.
    second.write.mode("append").parquet(os.path.join(src, "part1"))
    run_rollup(spark, os.path.join(src, "part1"), sink, chk)
    got = latest_counts(spark, sink)
    want = B.rollup(first.unionByName(second))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

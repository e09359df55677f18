"""Jobs that number rows, range-partition or iterate must be deterministic under stage retries."""

from __future__ import annotations

import threading

import pytest

from tests.support import assert_same_rows, rows, run_sql
from tillroll import jobs
from tillroll.check_sql import load_check_sql

# Spark aborts a stage on its fourth failure.
NUM_EXECUTOR_LOSSES = 3


@pytest.fixture
def failing_executors(spark, settings):
    """Simulate executor loss by periodically unregistering all shuffle output."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        for _ in range(NUM_EXECUTOR_LOSSES):
            if not stop_event.wait(0.6):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.mark.parametrize(
    "job", [jobs.user_points_ledger, jobs.remove_reloaded_lines, jobs.load_brands]
)
def test_lost_shuffle_output_does_not_change_results(
    spark, sample_dir, failing_executors, job
):
    assert_same_rows(
        rows(job(spark, sample_dir)), run_sql(sample_dir, load_check_sql(job))
    )

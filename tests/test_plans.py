"""Tests for physical query plans: scans, shuffles and data skew handling."""

from __future__ import annotations

import inspect
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.plans import measure_shuffle_bytes, get_explain_output
from tillroll import jobs
from tillroll.operators.dedup import first_per_key
from tillroll.operators.itemsets import extend_prefixes
from tillroll.operators.joins import lookup
from tillroll.operators.running import running_total
from tillroll.operators.set_similarity import find_most_similar_sets
from tillroll.plans.repair.enriched_receipts import with_brand_ids
from tillroll.sources.tables import Tables

READ_ONLY_JOBS = [
    job
    for job in (getattr(jobs, name) for name in jobs.__all__)
    if re.search(r"\.(reports|quality)\.", job.__module__)
    and "warehouse_dir" not in inspect.signature(job).parameters
]

ROWS = 90_000


@pytest.fixture
def as_on_a_cluster(settings):
    """Simulate cluster-scale data by disabling auto-broadcast and lowering AQE size thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(0, ROWS, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 999) AS key"
    )


def get_largest_task_share(df) -> float:
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    return max(row[1] for row in partition_stats_df.collect()) / ROWS


def test_lookup_splits_skewed_key_unlike_plain_join(as_on_a_cluster, lopsided):
    counts_df = lopsided.groupBy("key").count()
    assert get_largest_task_share(lopsided.join(counts_df, "key", "left")) > 1 / 3
    assert get_largest_task_share(lookup(lopsided, counts_df, "key")) < 0.1


def test_running_total_splits_skewed_key(as_on_a_cluster, lopsided):
    assert (
        get_largest_task_share(
            running_total(lopsided, ["key"], ["id"], F.col("id"), "sum")
        )
        < 0.15
    )


def test_pair_generation_for_large_baskets_is_distributed_across_tasks(
    spark, as_on_a_cluster
):
    baskets_df = spark.range(0, 3, 1, 1).selectExpr(
        "id AS basket",
        "1 AS weight",
        "array(0L) AS prefix",
        "sequence(id, 999 + id) AS items",
    )
    rows_per_task = [
        n
        for _, n in extend_prefixes(baskets_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(rows_per_task) == 3 * 1000 * 999 / 2 and max(rows_per_task) < 0.15 * sum(
        rows_per_task
    )


def test_shuffle_is_bounded_when_matching_short_sets_with_small_vocabulary(
    spark, as_on_a_cluster
):
    rng, num_sets = random.Random(2), 10_000
    sides = (
        [rng.sample("abcdefghijklmnopqrstuvwxyz", 5) for _ in range(num_sets)]
        for _ in "qt"
    )
    set_dfs = [
        spark.createDataFrame(enumerate(side), "id int, words array<string>")
        for side in sides
    ]
    assert (
        measure_shuffle_bytes(
            spark, lambda: find_most_similar_sets(*set_dfs, 0.6).collect()
        )
        < 1_500 * num_sets
    )


def test_receipt_enrichment_uses_no_python_udfs(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    assert "Python" not in get_explain_output(
        with_brand_ids(tables.read("receipt_export"), tables.brands)
    )


def test_deduplication_partially_aggregates_before_shuffle(lopsided):
    plan = get_explain_output(first_per_key(lopsided, ["key"], "id"), "simple")
    assert plan.index("Exchange") < plan.index("partial_min_by")


@pytest.mark.parametrize("job", READ_ONLY_JOBS)
def test_reports_and_checks_use_only_equi_joins_and_no_python_udfs(
    spark, as_on_a_cluster, awkward_dir, job
):
    plan = get_explain_output(job(spark, awkward_dir), "simple")
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow", plan
    )
    if job is not jobs.user_points_ledger:
        assert "BroadcastExchange" not in plan


def test_monthly_ranking_scans_each_table_once_and_prunes_columns(spark, sample_dir):
    plan = get_explain_output(jobs.top_brands_latest_month(spark, sample_dir))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "_id:string,brand_id:string",
        "_id:string,date_scanned:timestamp_ntz",
        "_id:string,name:string",
        "receipt_id:string,item_id:string",
    ]


def test_status_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_explain_output(jobs.avg_spend_by_status(spark, sample_dir))
    assert "PushedFilters: [In(rewards_receipt_status, [FINISHED,REJECTED])]" in plan


@pytest.mark.parametrize(
    "job, exports",
    [
        (jobs.underreported_spend_by_month, 1),
        (jobs.barcode_conflicts, 1),
        (jobs.strict_load_check, 3),
        (jobs.check_domains, 3),
    ],
)
def test_filters_do_not_duplicate_json_parsing(spark, awkward_dir, job, exports):
    assert get_explain_output(job(spark, awkward_dir)).count("parseJson") == exports

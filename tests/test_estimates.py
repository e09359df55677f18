"""Tests that compare approximate aggregates with exact results."""

from __future__ import annotations

import math
from datetime import date

import pandas as pd
import pytest

from tests.support import read_table, run_sql
from tillroll import jobs
from tillroll.plans.reports.estimates import estimate_reach_between
from tillroll.sources.tables import Tables

DATED_BRANDED_LINES_SQL = """(
    SELECT brand_id, date_trunc('month', date_scanned)::DATE AS scan_month, receipt_id, user_id
    FROM fact_receipt_items l
    JOIN fact_receipts r ON r._id = l.receipt_id JOIN dim_items i ON i._id = l.item_id
    WHERE brand_id IS NOT NULL AND date_scanned IS NOT NULL)"""
REACH_AGGREGATES_SQL = """
    count(*) AS lines, count(DISTINCT receipt_id) AS receipts, count(DISTINCT user_id) AS users"""

MEASURE_VALUES_SQL = """
    SELECT status, measure, list(value) AS all_values
    FROM (
        SELECT rewards_receipt_status AS status, total_spent::DOUBLE AS total_spent,
            purchased_item_count::DOUBLE AS purchased_item_count,
            (date_scanned::DATE - purchase_date::DATE)::DOUBLE AS lag_days
        FROM fact_receipts
    ) UNPIVOT (value FOR measure IN (total_spent, purchased_item_count, lag_days))
    GROUP BY ALL"""


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_brand_reach_is_within_tolerance_per_month_and_overall(spark, data_dir):
    group_by_clause = "GROUP BY GROUPING SETS ((brand_id, scan_month), brand_id)"
    exact_rows = run_sql(
        data_dir,
        f"SELECT brand_id, scan_month, {REACH_AGGREGATES_SQL} FROM {DATED_BRANDED_LINES_SQL} {group_by_clause}",
    )
    estimates = {
        row[:2]: row for row in jobs.approx_brand_reach(spark, data_dir).collect()
    }

    assert len(estimates) == len(exact_rows)
    for expected in exact_rows:
        assert_close_reach(
            estimates[expected["brand_id"], expected["scan_month"]], expected
        )


def test_persisted_sketches_estimate_reach_for_month_range(
    spark, sample_dir, warehouse_dir
):
    month_filter = "scan_month BETWEEN '2024-01-01' AND '2024-03-01'"
    sql = f"SELECT brand_id, {REACH_AGGREGATES_SQL} FROM {DATED_BRANDED_LINES_SQL} WHERE {month_filter} GROUP BY ALL"
    exact_by_brand = {row["brand_id"]: row for row in run_sql(sample_dir, sql)}
    jobs.approx_brand_reach(spark, sample_dir, warehouse_dir)

    estimates_df = estimate_reach_between(
        Tables(spark, warehouse_dir), date(2024, 1, 1), date(2024, 3, 1)
    )
    assert all("brand_reach_sketches" in path for path in estimates_df.inputFiles())
    for estimate in estimates_df.collect():
        assert_close_reach(estimate, exact_by_brand.pop(estimate.brand_id))
    assert not exact_by_brand


def test_quantile_rank_error_is_within_tolerance(spark, data_dir):
    values_by_group = {
        (row["status"], row["measure"]): row["all_values"]
        for row in run_sql(data_dir, MEASURE_VALUES_SQL)
    }
    estimates = jobs.approx_receipt_quantiles(spark, data_dir).collect()

    assert {row[:3] for row in estimates} == {
        (*group, p) for group in values_by_group for p in (50, 90, 99)
    }
    for status, measure, percentile, count, estimate in estimates:
        values, quantile = values_by_group[status, measure], percentile / 100
        assert count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values) <= (quantile + 0.001) * count + 1
        )
        assert (
            sum(value <= estimate for value in values) >= (quantile - 0.001) * count - 1
        )


def test_sampled_null_rates_are_within_tolerance_and_deterministic(spark, data_dir):
    tables = {
        name: pd.DataFrame(read_table(data_dir, name))
        for name in ("fact_receipts", "fact_receipt_items")
    }
    audit_rows = jobs.sampled_missing_value_audit(spark, data_dir).collect()

    assert len(audit_rows) == 27
    assert audit_rows == jobs.sampled_missing_value_audit(spark, data_dir).collect()
    for table_name, column, sample_size, null_rate in audit_rows:
        table = tables[table_name]
        assert abs(sample_size - len(table) / 10) <= 1.5 * math.sqrt(len(table)) + 1
        if sample_size == 0:
            assert null_rate is None
        else:
            assert abs(null_rate - table[column].isna().mean()) <= 2.5 / math.sqrt(
                sample_size
            )


def assert_close_reach(estimate, expected):
    assert estimate.line_count == expected["lines"]
    assert estimate.approx_receipts == pytest.approx(
        expected["receipts"], rel=0.05, abs=1
    )
    assert estimate.approx_users == pytest.approx(expected["users"], rel=0.05, abs=1)

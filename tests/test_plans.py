"""Physical plans: pushed-down period filter, top-1 window limit, no Python in the hot path."""

from __future__ import annotations

import pytest

from ledgerline.plans import batch


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_reaches_the_scan(spark, sf001):
    p = plan(batch.order_lines(spark, sf001))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in p


def test_dedup_uses_window_group_limit(spark, sf001):
    p = batch.dedup_orders(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in p


def test_no_python_udfs(spark, sf001):
    for job in (batch.order_lines, batch.sales_summary, batch.funnel_conversion, batch.quality_gate):
        p = plan(job(spark, sf001))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_results_do_not_depend_on_partitioning(spark, sf001):
    a = batch.sales_summary(spark, sf001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = batch.sales_summary(spark, sf001)
        assert a.exceptAll(b).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.mark.parametrize(
    "job",
    [
        "period_comparison",
        "cumulative_margin",
        "monthly_margin_trend",
        "margin_by_channel",
        "rank_channels",
        "margin_reconciliation",
        "seller_margin_trend",
        "order_lines",
        "sort_export",
    ],
)
def test_lines_are_not_sorted_for_their_join(spark, sf001, job):
    # Only the versions are held in memory, so a task's memory doesn't follow the number of lines.
    p = plan(getattr(batch, job)(spark, sf001))
    assert "ShuffledHashJoin" in p and "BuildLeft" in p and "SortMergeJoin" not in p

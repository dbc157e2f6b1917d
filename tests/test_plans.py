"""Shape of the physical plans: no nested loops, products or Python, pruned scans."""

from __future__ import annotations

from attribly.plans.pipeline import ReportPipeline


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_nested_loop_product_or_python(spark, sf0001):
    p = ReportPipeline.from_dir(spark, sf0001)
    for df in (p.merge_sources, p.campaign_report, p.match_orders, p.exclude_migrated):
        plan = _plan(df)
        for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, bad


def test_invoice_scan_reads_only_needed_columns(spark, sf0001):
    p = ReportPipeline.from_dir(spark, sf0001)
    plan = _plan(p.stitch_sales)
    scan = [line for line in plan.splitlines() if "invoice_lines" in line and "FileScan" in line][0]
    for unused in ("material", "currency", "sold_to", "extracted_at", "line_item"):
        assert unused not in scan.split("ReadSchema")[1]
    assert "PushedFilters: [IsNotNull(qta), IsNotNull(accrual_dt)]" in scan

"""Physical-plan checks: pruned and pushed-down scans, no Python outside the
fetcher, no cartesian products."""

import re

import pytest

from fxloom.plans import extraction, rate_models


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["weekly_report", "daily_change", "weekly_last_value"])
def test_single_pair_models_read_at_most_four_columns(spark, small_dir, job):
    plan = _plan(getattr(rate_models, job)(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        fields = {f.split(":")[0] for f in schema.split(",")}
        assert "usdmxn" in fields and fields <= {"id", "date_val", "usdmxn", "updated_at"}


def test_process_filter_reaches_the_ledger_scan(spark, small_dir):
    plan = _plan(extraction.plan_work_items(spark, small_dir))
    assert "PushedFilters: [IsNotNull(process_name), EqualTo(process_name,Historical Exchange Data Reports for USD)" in plan


@pytest.mark.parametrize(
    "job",
    ["weekly_comparison_all_pairs", "daily_change_all_pairs", "ledger_update", "dates_by_status", "request_finalize"],
)
def test_no_python_and_no_cartesian_product(spark, small_dir, job):
    module = rate_models if hasattr(rate_models, job) else extraction
    plan = _plan(getattr(module, job)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan

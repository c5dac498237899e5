"""The physical plans have the shape the jobs are designed for."""

import re

from pricegrid.plans import releases


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_sheet_jobs(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    for job in (releases.long_panel, releases.latest_month, releases.series_catalog, releases.latest_per_group):
        plan = _plan(job(spark, data_dir))
        assert "Python" not in plan and "ArrowEvalPython" not in plan


def _shuffled(df) -> list[str]:
    """What each shuffle of the plan carries."""
    text = df._jdf.queryExecution().optimizedPlan().toString()
    return re.findall(r"(?:Aggregate|Join|RepartitionByExpression)[^\n]*\n[^\n]*", text)


def test_only_needed_columns_are_shuffled(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    for job in (releases.coded_rows, releases.code_levels, releases.hierarchy_orphans):
        df = job(spark, data_dir)
        assert _shuffled(df) and not any(re.search(r"Project \[[^]]*\bcells#\d+[],]", part) for part in _shuffled(df))


def test_sheet_filter_and_columns_reach_the_scan(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    text = releases.code_levels(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "In(sheet" in text

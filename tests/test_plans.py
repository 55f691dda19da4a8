"""Physical-plan checks: every job stays in JVM expressions (no row-at-a-time
Python UDF), windows are partitioned, and filters reach the Parquet scans."""

import re

import pytest

from postacq.plans import jobs
from support import data_dir

EAGER = {"driver_importance", "raw_driver_regression",
         "orphan_panel_names", "driver_zscores", "incomplete_driver_rows",
         "acquisition_effect"}
COMPOSED = {"panel_name_repairs"}  # Unicode composition needs Python
SMALL_RANKING = {"top_shortfalls"}  # numbers the 20 rows left after a top-k


def _job_names():
    import inspect
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
                  and n not in EAGER)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _unpartitioned_windows(plan):
    """Window lines whose definition starts with the order or the frame."""
    return [ln for ln in plan.splitlines() if re.search(
        r"\bWindow \[.*windowspecdefinition\(([^,(]* (ASC|DESC) NULLS|specifiedwindowframe)", ln)]


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.mark.parametrize("name", _job_names())
def test_no_python_udf_and_partitioned_windows(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert "BatchEvalPython" not in plan and ("ArrowEvalPython" in plan) == (name in COMPOSED)
    lonely = _unpartitioned_windows(plan)
    assert len(lonely) == (1 if name in SMALL_RANKING else 0), lonely


@pytest.fixture
def full_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_scorecard_grid_bounds_reach_the_scan(spark, folder, full_metadata):
    plan = _plan(jobs.scorecards(spark, folder))
    scan = [ln for ln in plan.splitlines() if "sheet_cells" in ln and "FileScan" in ln]
    assert scan and "GreaterThanOrEqual(row,9)" in scan[0] and "LessThanOrEqual(col,5)" in scan[0]


def test_units_row_filter_reaches_the_scan(spark, folder, full_metadata):
    plan = _plan(jobs.deal_master(spark, folder))
    scan = [ln for ln in plan.splitlines() if "deal_terms" in ln and "FileScan" in ln]
    assert scan and "Not(EqualTo(src_row,1))" in scan[0]
    assert "ReadSchema: struct<deal_id:bigint" in scan[0] and "source_file" not in scan[0]

"""Physical plans: no Python in the data path, no whole-table single-partition steps."""

import pytest

from helpers import data_dir
from strata.plans import jobs

LAYER_JOBS = ["dim_customers", "dim_products", "fact_sales", "check_fact_orphans", "sales_by_country_category",
              "order_totals", "report_customer_behavior", "customer_cohort_retention"]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAYER_JOBS + ["report_sales_trends", "quality_report", "extract_file_audit"])
def test_no_python_udf(spark, name):
    plan = executed_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


@pytest.mark.parametrize("name", LAYER_JOBS)
def test_no_single_partition_exchange(spark, name):
    plan = executed_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    df = jobs.check_raw_due_date(spark, data_dir("sf0.001"))
    plan = executed_plan(df)
    assert "ReadSchema: struct<sls_due_dt:int>" in plan

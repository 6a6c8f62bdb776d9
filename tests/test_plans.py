"""Plan shape: no Cartesian products, no row-at-a-time Python UDFs, and
date filters pushed into the Parquet scan."""

from __future__ import annotations

import pytest

from shelfwise.operators import candidates, metrics
from shelfwise.plans import recommend


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [recommend.top12_for_folder, candidates.run_repurchase_candidates, candidates.run_copurchase_candidates, metrics.run_map_at_k],
)
def test_plan_shape(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan


def test_date_filter_reaches_the_scan(spark, sf001):
    plan = recommend.top12_for_folder(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(t_dat), LessThanOrEqual(t_dat," in plan

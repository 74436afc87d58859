"""Summary statistics, accuracy by segment and drift against DuckDB reference SQL."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck_rows

from tabsmith.operators.monitoring_sql import QUERY_SQL
from tabsmith.plans import loans, run_reports

QUERIES = {"summary_statistics": loans.summary_statistics, "segment_performance": run_reports.segment_performance, "predictor_drift": loans.predictor_drift}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(QUERIES[name](spark, folder), *duck_rows(folder, QUERY_SQL[name]))


def test_evaluation_job_writes_rows_for_every_run(spark, sf001):
    rows = {(r["table_name"], r["run_id"]): r["n_rows"] for r in run_reports.evaluation_rows_by_run(spark, sf001).collect()}
    sweep = {r["run_id"]: r["count"] for r in run_reports.threshold_sweep(spark, sf001).groupBy("run_id").count().collect()}
    assert {run for table, run in rows if table == "threshold_sweep"} == set(sweep)
    for run, n in sweep.items():
        assert rows["threshold_sweep", run] == n and rows["pr_curve", run] == n + 1
    assert all(rows["leaderboard", run] == 1 for table, run in rows)

"""Each job with a reference SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from oracle import assert_same, run_sql, scale_folder
from simrec.plans import comparison_jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_method_comparison_matches_reference_sql(spark, folder):
    path = scale_folder(folder)
    report = comparison_jobs.cf_method_comparison(spark, path)
    row = report.first()
    assert (row["model_based_rmse"] is None) == (row["common"] == 0)
    assert_same(report.drop("model_based_rmse"), run_sql(path, comparison_jobs.CF_METHOD_COMPARISON_SQL))

"""Sketch-based tables stay within their stated error of the exact answers.

The exact answers come from DuckDB over the same feeds, using the study's
reference SQL for the scored rows and the clean table.
"""

from __future__ import annotations

import os

import pytest

from launchlens.plans import explore
from launchlens.plans.oracle import CLEAN_CTE, STUDY_CTE, _with
from tests.compare import duckdb_result

EXACT_SCORE_QUANTILES = _with(STUDY_CTE, """
SELECT count(*) AS n_scored, quantile_cont(score, 0.5) AS median, quantile_cont(score, 0.9) AS p90 FROM scored""")

EXACT_DISTINCT_STUDIOS = _with(CLEAN_CTE, """
SELECT genre, count(*) AS n_launches, count(DISTINCT studio_id) AS studios
FROM clean WHERE genre IS NOT NULL AND studio_id IS NOT NULL GROUP BY genre""")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approximate_quantiles_within_one_percent(spark, data_root, tables):
    data_dir = os.path.join(data_root, tables)
    got = explore.approx_score_quantiles(spark, data_dir).collect()[0]
    want = duckdb_result(data_dir, EXACT_SCORE_QUANTILES).iloc[0]
    assert got["n_scored"] == want["n_scored"]
    for name in ("median", "p90"):
        assert abs(got[name] - want[name]) <= 0.01 * abs(want[name])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approximate_distinct_studios_within_five_percent(spark, data_root, tables):
    data_dir = os.path.join(data_root, tables)
    got = {r["genre"]: r for r in explore.approx_distinct_studios(spark, data_dir).collect()}
    want = duckdb_result(data_dir, EXACT_DISTINCT_STUDIOS)
    assert set(got) == set(want["genre"])
    for _, row in want.iterrows():
        g = got[row["genre"]]
        assert g["n_launches"] == row["n_launches"]
        assert abs(g["approx_studios"] - row["studios"]) <= 0.05 * row["studios"]

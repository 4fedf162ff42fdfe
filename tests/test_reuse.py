"""Later sessions find finished tables, the fitted model and stream progress, and nothing half-written."""

from __future__ import annotations

import os

import pytest

from launchlens.plans import study as study_module
from launchlens.plans import streams
from launchlens.plans.study import LaunchStudy
from launchlens.sources.feeds import read_launches
from launchlens.sources.store import ResultStore
from launchlens.streaming.latest import LatestStreamJob

SMALL_MODEL = {"n_trees": 2, "max_depth": 2, "learning_rate": 0.2, "subsample": 1.0, "min_rows_per_leaf": 5, "seed": 1}


def rows(frame):
    return sorted(map(str, frame.collect()))


def test_a_second_session_builds_and_fits_nothing(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    monkeypatch.setattr(study_module, "_OPEN", {})
    first = LaunchStudy.open(spark, folder, SMALL_MODEL)
    names = ("clean", "analysis", "folds", "cohort_tests", "predictions", "oof_predictions", "backtest")
    want = {name: rows(getattr(first, name)) for name in names}

    def refuse(*_, **__):
        raise AssertionError("a finished result was built again")

    for step in ("fit_readiness_model", "cross_validated_predictions", "time_backtest", "latest_per_key", "rank_sum_test",
                 "exact_quantiles", "lookup_join", "quantile_strata"):
        monkeypatch.setattr(study_module, step, refuse)
    monkeypatch.setattr(study_module, "_OPEN", {})
    second = LaunchStudy.open(spark.newSession(), folder, SMALL_MODEL)
    assert second is not first and second.threshold == first.threshold
    assert {name: rows(getattr(second, name)) for name in names} == want
    monkeypatch.setattr(study_module, "_OPEN", {})
    with pytest.raises(AssertionError):  # other settings are another model
        LaunchStudy.open(spark, folder, {**SMALL_MODEL, "seed": 2}).clean


def test_a_half_written_result_is_never_read(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path))

    def stopped(path):
        spark.range(3).write.parquet(path)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        store.keep("numbers", stopped)
    assert os.listdir(tmp_path / "numbers") and store.find("numbers") is None
    assert store.table("numbers", lambda: spark.range(5)).count() == 5
    assert ResultStore(spark, str(tmp_path)).table("numbers", lambda: spark.range(9)).count() == 5


def test_a_stream_goes_on_from_saved_progress(spark, data_root, tmp_path, monkeypatch):
    feed = read_launches(spark, os.path.join(data_root, "sf0.001"))
    folder, whole = f"{tmp_path}/game_launches.parquet", None
    early, late = feed.where("hash(game_id) % 3 = 0").coalesce(1), feed.where("hash(game_id) % 3 <> 0").coalesce(1)
    early.write.parquet(folder)
    monkeypatch.setattr(streams, "_RUNS", {})
    n = streams.launch_stream_latest(spark, str(tmp_path)).count()
    batches = []
    whole = LatestStreamJob.process_batch
    monkeypatch.setattr(LatestStreamJob, "process_batch", lambda job, batch, k: (batches.append(batch.count()), whole(job, batch, k)))
    monkeypatch.setattr(streams, "_RUNS", {})  # as in a new session
    assert streams.launch_stream_latest(spark, str(tmp_path)).count() == n and batches == []
    late.write.mode("append").parquet(folder)
    monkeypatch.setattr(streams, "_RUNS", {})
    got = streams.launch_stream_latest(spark, str(tmp_path))
    assert batches == [late.count()]
    assert rows(got) == rows(streams.launch_stream_latest(spark, os.path.join(data_root, "sf0.001")))

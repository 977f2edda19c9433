"""The command line lists the jobs and runs one into a Parquet folder."""

from __future__ import annotations

import os

from conftest import data_dir
from valence.__main__ import available_jobs, main


def test_lists_only_dataframe_jobs():
    jobs = available_jobs()
    assert "english_polarity_windows" in jobs and "train_evaluate_binary" in jobs
    assert "binary_feature_set" not in jobs and "fit_corpus_models" not in jobs


def test_runs_a_job_into_parquet(spark, scratch):
    out = os.path.join(scratch, "cli_windows")
    assert main(["hourly_polarity_windows", data_dir("sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["window_start", "window_end", "polarity", "n"]
    assert written.count() > 0

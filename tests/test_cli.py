"""The command-line entry runs a job and writes its result."""

from playrank.__main__ import available_jobs, main


def test_every_job_is_offered():
    offered = available_jobs()
    assert "recommendation_feed" in offered and "rank_search" in offered
    assert not any(name.startswith("_") for name in offered)


def test_runs_a_job_and_writes_parquet(spark, tiny, tmp_path):
    out = str(tmp_path / "trending")
    assert main(["trending_items", tiny, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns[:3] == ["position", "rank", "app_id"]
    assert 0 < written.count() <= 10

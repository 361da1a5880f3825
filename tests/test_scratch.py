from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from threadtally.jobs.publish import publish_report
from threadtally.session import run_concurrently
from threadtally.sources.scratch import (
    CHECKPOINT_SETTING,
    ScratchSpace,
    job_space,
    materialize,
    shared_folder,
)


def fake_cluster_session(settings):
    """Return a stub SparkSession with a YARN master and the given settings."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    session = fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"})
    assert shared_folder(session) == "hdfs:///shared"


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(fake_cluster_session({}))


def test_materialize_writes_files_to_shared_dir(spark):
    materialized = materialize(spark.range(10))
    shared_dir = urlparse(shared_folder(spark)).path
    assert materialized.count() == 10
    files = [Path(urlparse(file).path) for file in materialized.inputFiles()]
    assert files and all(file.is_relative_to(shared_dir) for file in files)


def test_scratch_space_deletes_only_its_own_files_on_exit(spark):
    outer_df = materialize(spark.range(3))
    with ScratchSpace(spark) as scratch:
        scratch.keep(spark.range(5))
    assert not scratch.folder.exists()
    assert outer_df.count() == 3


def test_job_cleans_up_data_materialized_by_all_its_threads(
    spark, sample_dir, tmp_path, monkeypatch
):
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(
        "threadtally.sources.scratch.shared_folder", lambda _: str(shared_dir)
    )
    outer_df = materialize(spark.range(3))
    initial_dirs = set(shared_dir.iterdir())
    with job_space():
        run_concurrently(spark, lambda: materialize(spark.range(5)))
        assert set(shared_dir.iterdir()) > initial_dirs
    report = publish_report(spark, sample_dir, str(tmp_path / "report"))
    assert set(shared_dir.iterdir()) == initial_dirs
    assert report.count() and outer_df.count() == 3

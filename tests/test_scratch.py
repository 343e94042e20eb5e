"""Intermediate results must be written only to the cluster's shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from metropanel import scratch


def test_intermediate_results_use_shared_scratch_dir(spark):
    scratch_dir = spark.conf.get(scratch.SCRATCH_DIR_SETTING)
    assert all(
        scratch_dir in file for file in scratch.materialize(spark.range(3)).inputFiles()
    )
    assert scratch.checkpoint(spark.range(3)).count() == 3
    assert scratch_dir in spark.sparkContext.getCheckpointDir()


def test_staged_files_are_cleaned_up_on_error(spark):
    with pytest.raises(KeyError), scratch.staged(spark.range(3)) as staged_df:
        file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert file.exists()
        raise KeyError
    assert not file.parent.exists()
    assert Path(spark.conf.get(scratch.SCRATCH_DIR_SETTING)).exists()


def test_get_scratch_dir_raises_on_cluster_without_shared_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.SCRATCH_DIR_SETTING):
        scratch.get_scratch_dir(cluster_session)

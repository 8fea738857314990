"""Test the shared scratch directory."""

import pytest

from skytally import session
from skytally.sources.folders import exists


def test_staged_writes_to_shared_dir_and_cleans_up_on_exit(spark):
    with pytest.raises(KeyError), session.staged(spark.range(3)) as staged_df:
        staged_file = staged_df.inputFiles()[0]
        assert session.get_shared_dir(spark).removeprefix("file:") in staged_file
        assert exists(spark, staged_file)
        raise KeyError
    assert not exists(spark, staged_file)


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, name, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.scratch_folder(spark, "rows")

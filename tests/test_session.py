"""Test that intermediate tables are written to the cluster's configured checkpoint directory."""

from types import SimpleNamespace

import pytest

from dewline.session import CHECKPOINT_SETTING, cached, materialise, shared_folder


def test_materialise_writes_to_shared_folder(spark):
    materialised_df = materialise(spark.range(10), "numbers")
    assert materialised_df.count() == 10
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialised_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        shared_folder(fake_spark)


def test_only_outermost_cached_context_unpersists(spark):
    df = spark.range(10)
    with cached(df):
        with cached(df):
            pass
        assert df.is_cached
    assert not df.is_cached

"""Tests for Spark session configuration and staging of intermediate results."""

from types import SimpleNamespace
from unittest import mock

import pytest

from rideflow import configure
from rideflow.sources.scratch import create_scratch_folder, get_checkpoint_root, staged
from tests.support import to_local_path

AQE_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def cluster(spark):
    """Mock a new session on a 4,000-core cluster with no checkpoint directory."""
    conf = spark.newSession().conf
    conf.unset("spark.sql.shuffle.partitions")
    context = mock.Mock(
        master="yarn", defaultParallelism=4000, getCheckpointDir=lambda: None
    )

    def get_conf(key: str, *default):
        return None if key == "spark.checkpoint.dir" else conf.get(key, *default)

    return SimpleNamespace(
        conf=SimpleNamespace(get=get_conf, set=conf.set), sparkContext=context
    )


def test_initial_shuffle_partitions_scale_with_cluster_cores(cluster):
    assert configure(cluster).conf.get(AQE_INITIAL_PARTITIONS_KEY) == "32000"


def test_configure_preserves_deployment_tuning_but_forces_utc(cluster):
    cluster.conf.set("spark.sql.shuffle.partitions", "500")
    cluster.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    conf = configure(cluster).conf
    assert conf.get(AQE_INITIAL_PARTITIONS_KEY, None) is None
    assert conf.get("spark.sql.session.timeZone") == "UTC"


def test_cluster_does_not_fall_back_to_local_checkpoint_dir(cluster):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster)


def test_staging_uses_checkpoint_root_and_cleans_up_only_its_own_files(spark):
    sibling_dir = to_local_path(create_scratch_folder(spark).path)
    with staged(spark.range(2).selectExpr("id", "'all' AS kind"), "kind") as staged_df:
        files = [to_local_path(file) for file in staged_df.inputFiles()]
        assert files and all(
            file.is_relative_to(to_local_path(get_checkpoint_root(spark)))
            for file in files
        )
    assert sibling_dir.exists() and not any(file.exists() for file in files)

"""Session settings: cluster shuffle sizing and the shared folder."""

from __future__ import annotations

from reelsift.session import cluster_conf, shared_dir


def test_cluster_conf_sizes_partitions_from_largest_shuffle():
    conf = cluster_conf(40 << 40)
    assert conf["spark.sql.shuffle.partitions"] == str((40 << 40) // (256 << 20)) == "163840"
    assert conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == "163840"
    assert conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == str(256 << 20)
    assert conf["spark.sql.adaptive.coalescePartitions.parallelismFirst"] == "false"


def test_cluster_conf_rounds_up_and_keeps_a_floor():
    assert cluster_conf(1)["spark.sql.shuffle.partitions"] == "200"
    assert cluster_conf(1000 * (64 << 20) + 1, 64 << 20)["spark.sql.shuffle.partitions"] == "1001"
    assert cluster_conf(1 << 40, 1 << 30)["spark.sql.files.maxPartitionBytes"] == str(256 << 20)


def test_shared_dir_comes_from_the_session(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")

"""Tests for job isolation: scratch cleanup stays within its own directory and Spark settings are restored."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest

from spanlake.session import settings
from spanlake.sources.scratch import Scratch, checkpoint_root


def make_fake_cluster_session(**conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_shared_checkpoint_directory():
    assert (
        checkpoint_root(
            make_fake_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(make_fake_cluster_session())


def test_scratch_removes_only_its_own_directory(spark, tmp_path):
    sibling_dir = tmp_path / "neighbour"
    sibling_dir.mkdir()
    with Scratch(spark, str(tmp_path)) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        for outside_path in (
            str(sibling_dir),
            scratch.path("../neighbour"),
            str(tmp_path),
        ):
            with pytest.raises(ValueError):
                scratch.remove(outside_path)
    assert not Path(scratch.root).exists()
    assert sibling_dir.exists()


def test_settings_are_restored_after_failure(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with pytest.raises(KeyError), settings(
        spark, {"spark.sql.shuffle.partitions": "77", "spark.unheard.of": "1"}
    ):
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
    assert spark.conf.get("spark.unheard.of", None) is None


def test_overlapping_settings_do_not_leak(spark):
    with ExitStack() as outer_stack:
        outer_stack.enter_context(settings(spark, {"spark.unheard.of": "1"}))
        with settings(spark, {"spark.unheard.of": "2"}):
            outer_stack.close()
            assert spark.conf.get("spark.unheard.of") == "2"
    assert spark.conf.get("spark.unheard.of", None) is None

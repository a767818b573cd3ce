"""Tests for checkpoint directory resolution and scoped Spark configuration defaults."""

from unittest.mock import Mock

import pytest

from ticketlens.errors import TicketLensError
from ticketlens.runtime import default_settings, get_checkpoint_dir
from ticketlens.sources.workspace import Workspace


def mock_cluster_session(settings: dict) -> Mock:
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    return Mock(conf=settings, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(TicketLensError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session({}))


def test_cluster_checkpoint_dir_defaults_to_workspace():
    session = mock_cluster_session({})
    Workspace(session, "hdfs:///desk")
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///desk/checkpoints"
    )


def test_default_settings_respect_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None

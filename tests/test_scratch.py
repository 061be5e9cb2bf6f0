from pathlib import Path
from unittest import mock

import pytest

from jobledger import files, scratch
from jobledger.operators.components import connected_components


def make_fake_session(master, conf):
    """Return a mock SparkSession, since the checkpoint config cannot change in a running one."""
    spark_context = mock.Mock(master=master)
    spark_context.getCheckpointDir.return_value = None
    return mock.Mock(sparkContext=spark_context, conf=conf)


def test_configured_checkpoint_dir_takes_precedence_over_fallback():
    spark = make_fake_session("yarn", {scratch.CHECKPOINT_SETTING: "hdfs:///shared"})
    assert scratch.get_shared_dir(spark, fallback="hdfs:///other") == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_not_called()


def test_cluster_never_falls_back_to_local_dir():
    spark = make_fake_session("yarn", {})
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_dir(spark)
    scratch.get_shared_dir(spark, fallback="hdfs:///warehouse/_scratch")
    spark.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///warehouse/_scratch"
    )


def test_materialize_writes_to_shared_dir(spark):
    file, *_ = scratch.materialize(spark.range(3), "test").inputFiles()
    assert scratch.get_shared_dir(spark).removeprefix("file:") in file


def test_temporary_results_cleans_up_only_results_created_in_its_scope(spark):
    def get_output_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    persistent_dir = get_output_dir(scratch.materialize(spark.range(3), "test"))
    with scratch.temporary_results():
        temp_dir = get_output_dir(scratch.materialize(spark.range(3), "test"))
        assert temp_dir.exists()
    assert persistent_dir.exists() and not temp_dir.exists()


def test_connected_components_cleans_up_intermediate_results(spark):
    def list_edge_dirs() -> set[str]:
        return set(files.glob_paths(spark, f"{scratch.get_shared_dir(spark)}/links-*"))

    dirs_before = list_edge_dirs()
    with scratch.temporary_results():
        roots_df = connected_components(
            spark.range(40).selectExpr("id", "id + 1 AS next")
        )
        assert (
            roots_df.filter("root = 0").count() == 40
            and len(list_edge_dirs() - dirs_before) == 1
        )
    assert list_edge_dirs() == dirs_before

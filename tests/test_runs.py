"""Tests for atomic output commits and intermediate data storage in the shared folder."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import lines, write_text, read_output_lines
from tickertalk import workspace
from tickertalk.filesystem import make_temporary_folder
from tickertalk.jobs import tweets
from tickertalk.sinks.formats import write_counts
from tickertalk.sinks.runs import find_latest_run


def session(master: str, shared_folder: str | None) -> Mock:
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = shared_folder
    return spark


def test_failed_run_is_ignored_and_existing_files_are_preserved(
    spark, tmp_path, monkeypatch
):
    def write_then_fail(*args, **kwargs):
        write_counts(*args, **kwargs)
        raise OSError("made-up storage failure")

    output_dir = str(tmp_path)
    unrelated_path = write_text(tmp_path / "notes.txt", "keep me")
    with pytest.raises(FileNotFoundError):
        find_latest_run(spark, output_dir)

    tweets.raw_line_hashtags(lines(spark, ["#first"]), output_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(tweets, "write_counts", write_then_fail)
        tweets.raw_line_hashtags(lines(spark, ["#stopped"]), output_dir)
    assert read_output_lines(f"{find_latest_run(spark, output_dir)}/counts") == [
        "#first\t1"
    ]

    tweets.raw_line_hashtags(lines(spark, ["#third"]), output_dir)
    assert read_output_lines(f"{find_latest_run(spark, output_dir)}/counts") == [
        "#third\t1"
    ]
    assert Path(unrelated_path).read_text() == "keep me"


def test_cluster_uses_configured_shared_folder():
    spark = session("yarn", "hdfs:///shared")
    workspace.get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_shared_folder_raises(master):
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(session(master, None))


def test_shared_folder_setting_is_optional_in_local_mode():
    spark = session("local[2]", None)
    workspace.get_shared_folder(spark)
    assert Path(spark.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()


def test_make_temporary_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        make_temporary_folder(spark, str(tmp_path))


def test_scratch_table_collects_metrics_and_deletes_only_its_own_folder(spark):
    other_table = workspace.ScratchTable(spark.range(2))
    with workspace.ScratchTable(
        spark.range(5).repartition(2), total=F.sum("id")
    ) as scratch_table:
        folder = Path(urlparse(scratch_table.rows.inputFiles()[0]).path).parent
        assert (scratch_table.measured, scratch_table.rows.count()) == (
            {"total": 10},
            5,
        )
    assert not folder.exists() and other_table.rows.count() == 2
    assert spark.conf.get(workspace.SHUFFLE_CLEANUP_SETTING) == "false"

"""Tests for scratch table storage and per-DataFrame Spark settings."""

from types import SimpleNamespace

import pytest

from loanmart.session import with_settings
from loanmart.sources.folders import Folder
from loanmart.sources.scratch import (
    SHARED_FOLDER_SETTING,
    discard,
    materialize,
    materialized,
    get_shared_folder,
)


def make_stub_session(master: str) -> SimpleNamespace:
    """Return a stub SparkSession with no shared folder configured."""
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=spark_context)


def test_scratch_tables_are_written_to_configured_shared_folder(spark):
    df = materialize(spark.range(5))
    assert df.count() == 5
    assert {
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in df.inputFiles()
    } == {True}


def test_only_local_mode_falls_back_to_local_disk():
    assert get_shared_folder(make_stub_session("local[2]")).startswith("file://")
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_stub_session("yarn"))


def test_only_scratch_tables_can_be_discarded(spark, tmp_path):
    df = materialize(spark.range(5))
    file = Folder(spark, df.inputFiles()[0])
    discard(df)
    assert not file.exists()
    with pytest.raises(PermissionError):
        Folder(spark, tmp_path).remove_temporary()


def test_materialized_step_cleans_up_only_its_own_intermediate_tables(spark):
    files = {}

    def track_file(name, df):
        files[name] = Folder(spark, df.inputFiles()[0])
        return df

    @materialized
    def inner(df):
        discard(materialize(df))
        return track_file("inner work", materialize(df)).filter("id > 0")

    @materialized
    def outer(df):
        return track_file("inner result", inner(df)).filter("id > 1")

    result_df = track_file(
        "result", outer(track_file("input", materialize(spark.range(5))))
    )
    assert result_df.count() == 3
    assert {name for name, file in files.items() if file.exists()} == {
        "input",
        "result",
    }


def test_per_dataframe_settings_do_not_modify_original_session(spark, configure):
    configure({"spark.sql.pivotMaxValues": "77"})
    df = with_settings(spark.range(5), {"spark.sql.shuffle.partitions": "3"})
    conf_keys = ["spark.sql.shuffle.partitions", "spark.sql.pivotMaxValues"]
    assert [df.sparkSession.conf.get(key) for key in conf_keys] == ["3", "77"]
    assert [spark.conf.get(key) for key in conf_keys] == ["8", "77"]
    assert df.count() == 5

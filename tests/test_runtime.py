"""Tests for job work directories, concurrent actions and cluster safeguards."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tillstar.runtime import CHECKPOINT_SETTING, run_concurrently, new_work_dir
from tillstar.scratch import ScratchSpace
from tillstar.sinks.database import create_schema


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_each_run_gets_unique_work_dir_under_checkpoint_dir():
    session = make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    first_dir = new_work_dir(session, "load")
    second_dir = new_work_dir(session, "load")
    assert first_dir != second_dir and first_dir.startswith(
        "hdfs:///shared/tillstar/load-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_work_dir(make_stub_session(master, {}), "load")


def test_cluster_does_not_fall_back_to_embedded_database(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="Set spark"):
        create_schema(spark)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]


def test_scratch_space_deletes_temp_tables_and_keeps_results(spark):
    with ScratchSpace(spark) as scratch:
        released_df = scratch.table(spark.range(1))
        retained_df = scratch.table(spark.range(2))
        files = [
            Path(df.inputFiles()[0].removeprefix("file://"))
            for df in (released_df, retained_df)
        ]
        scratch.release(released_df)
        assert [file.exists() for file in files] == [False, True]
        result = scratch.result(retained_df)
    assert not files[1].exists() and result.count() == 2

import threading
from pathlib import Path
from types import SimpleNamespace

import pytest

from starload.errors import StarloadError
from starload.runtime import checkpoint_dir, run_concurrently
from starload.sources.folders import work_folder
from tests.support import Stop, stop


def make_stub_session(master: str, checkpoint_dirs: list[str]):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first = work_folder(spark)
    second = work_folder(spark)
    assert first != second
    assert first.path.startswith(checkpoint_dir(spark))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    with pytest.raises(StarloadError, match="spark.checkpoint.dir"):
        checkpoint_dir(make_stub_session(master, []))


def test_local_mode_creates_temp_checkpoint_dir_once():
    checkpoint_dirs = []
    session = make_stub_session("local[2]", checkpoint_dirs)
    assert checkpoint_dir(session) == checkpoint_dir(session)
    assert len(checkpoint_dirs) == 1 and Path(checkpoint_dirs[0]).is_dir()


def test_actions_run_concurrently_and_preserve_result_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def wait_and_return(value):
        barrier.wait()
        return value

    assert run_concurrently(
        spark, lambda: wait_and_return("a"), lambda: wait_and_return("b")
    ) == ["a", "b"]


def test_failure_propagates_only_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(Stop):
        run_concurrently(spark, stop, lambda: counts.append(spark.range(5).count()))
    assert counts == [5]

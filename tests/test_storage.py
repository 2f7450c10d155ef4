from pathlib import Path
from unittest.mock import Mock

import pytest

from ridetally.sources import storage
from ridetally.sources.periods import with_adjacent_months


def mock_session(master: str, shared_folder: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = shared_folder
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_shared_folder():
    assert (
        storage.get_shared_folder(mock_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match=storage.SHARED_FOLDER_SETTING):
        storage.get_shared_folder(mock_session(master, None))


def test_scratch_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("keep")
    with storage.scratch_folder(spark, "work", str(tmp_path)) as scratch_dir:
        storage.write_text(spark, f"{scratch_dir}/note", "Åby")
        assert storage.read_text(spark, f"{scratch_dir}/note") == "Åby"
    assert not Path(scratch_dir).exists()
    assert (tmp_path / "mine.txt").exists()


def test_adjacent_months_are_included_and_wrap_within_the_year():
    assert with_adjacent_months({201106, 0}) == {0, 201105, 201106, 201107}
    assert with_adjacent_months({201112}) == {201101, 201111, 201112}

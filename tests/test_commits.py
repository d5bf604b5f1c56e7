import pytest

from landfall.operators.tables import BatchCommitter, Output
from landfall.session import HadoopFS


def test_failed_rename_is_an_error(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(HadoopFS, "rename", lambda self, src, dst: False)
    committer = BatchCommitter(spark, str(tmp_path / "commits"))
    with pytest.raises(OSError, match="could not be renamed"):
        committer.commit("1", [Output(spark.range(3), str(tmp_path / "table"))])
    assert not committer.is_done("1")
    monkeypatch.undo()
    committer.commit("1", [Output(spark.range(3), str(tmp_path / "table"))])
    assert committer.is_done("1") and spark.read.parquet(str(tmp_path / "table")).count() == 3

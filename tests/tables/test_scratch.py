import pytest
from pyspark.sql.functions import current_timestamp

from smeltery.session import setting
from smeltery.tables.folders import Folder
from smeltery.tables.scratch import materialize, pinned
from tests.comparing import collect_sorted_rows


@pytest.fixture
def shared(spark, tmp_path):
    """Yield a shared checkpoint directory, configured as it would be on a cluster."""
    with (
        setting(spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", False),
        setting(spark, "spark.checkpoint.dir", tmp_path),
    ):
        yield tmp_path


def test_materialize_computes_once_and_writes_to_checkpoint_dir(spark, shared):
    df = materialize(spark.range(5).select(current_timestamp().alias("now")), "clock")
    assert all(str(shared) in file for file in df.inputFiles())
    assert collect_sorted_rows(df) == collect_sorted_rows(df.select("now"))


def test_pinned_cleans_up_own_files_on_exception(spark, shared):
    (shared / "foreign.parquet").touch()
    with pytest.raises(ZeroDivisionError), pinned(spark.range(5), "numbers") as (
        df,
        row_count,
    ):
        assert df.count() == row_count == 5
        raise ZeroDivisionError
    assert [file.name for file in shared.rglob("*.parquet")] == ["foreign.parquet"]


def test_folder_does_not_remove_unowned_paths(spark, tmp_path):
    (tmp_path / "foreign").mkdir()
    folder = Folder(spark, tmp_path)
    owned_dir = folder.new_subfolder("own-")
    assert not any(
        map(folder.remove_own, ["foreign", f"{owned_dir}/../foreign", "", "."])
    )
    assert (tmp_path / "foreign").exists()


@pytest.mark.parametrize("name", ["", None, "../outside", "a/b", "*"])
def test_rejects_invalid_table_names_and_path_traversal(lake, name):
    with pytest.raises(ValueError, match="table name"):
        lake.bronze(name)

import pytest

from smeltery.errors import FolderNotEmptyError, VersionNotFoundError
from smeltery.jobs.bronze import store_orders
from smeltery.jobs.exports import publish_table
from tests.builders import order, orders
from tests.comparing import collect_sorted_rows


def test_plain_parquet_read_matches_published_version(spark, lake, tmp_path):
    table = lake.bronze("orders")
    store_orders(
        lake, orders(spark, order("replaced"), order("other day", "2017-05-02"))
    )
    store_orders(lake, orders(spark, order("new"), order("new")))
    table.overwrite(table.read().limit(0))
    for version in (0, 1, None):
        path = str(tmp_path / f"version {version}")
        publish_table(table, path, version)
        expected_df = table.read(version)
        assert collect_sorted_rows(
            spark.read.parquet(path), *expected_df.columns
        ) == collect_sorted_rows(expected_df)
    assert (tmp_path / "version 1" / "purchase_date=2017-05-02").is_dir()


def test_publish_rejects_unknown_version_and_non_empty_directory(spark, table, inbox):
    table.overwrite(spark.range(3))
    with pytest.raises(VersionNotFoundError):
        publish_table(table, str(inbox), version=1)
    assert publish_table(table, str(inbox)).rows == 3
    with pytest.raises(FolderNotEmptyError):
        publish_table(table, str(inbox))
    assert spark.read.parquet(str(inbox)).count() == 3
